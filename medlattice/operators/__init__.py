"""Domain-agnostic operators for node and edge DataFrames."""
