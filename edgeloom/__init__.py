"""Property-graph and Markov-chain analytics on Spark DataFrames."""

from edgeloom.graph import Graph, GraphError

__all__ = ["Graph", "GraphError"]
