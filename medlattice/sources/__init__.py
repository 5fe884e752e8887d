"""Readers and writers for source files, input tables, the graph store and result folders."""
