"""Writers that publish results atomically, and working directories on shared storage."""
