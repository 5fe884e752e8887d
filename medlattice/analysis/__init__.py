"""Analyses of compounds, diseases, genes and anatomies."""
