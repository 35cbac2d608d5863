"""Analyses of the transfer graph, where nodes are accounts and edges are transfers."""
