"""Load, maintain and analyse typed biomedical graphs with Spark DataFrames."""

from medlattice.graph import Graph
from medlattice.sources.store import GraphStore
from medlattice.sources.tables import Tables

__all__ = ["Graph", "GraphStore", "Tables"]
