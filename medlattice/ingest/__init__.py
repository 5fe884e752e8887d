"""Jobs that load and update the graph store."""
