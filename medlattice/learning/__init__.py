"""Models trained on the graph and on historical trial outcomes."""
