"""Entry point for ``python -m attribution_audit`` and for ``spark-submit``."""

from attribution_audit.cli import main

if __name__ == "__main__":
    main()
