"""Algorithms on undirected graphs, given as edge lists with node ID columns ``a`` and ``b``."""
