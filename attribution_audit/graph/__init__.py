"""Graph analyses of the links between devices, handsets, accounts and publisher sites."""
