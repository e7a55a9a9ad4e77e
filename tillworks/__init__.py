"""Spark jobs that turn an online shop's product, cart and user feeds into tables and reports."""

__version__ = "0.1.0"
