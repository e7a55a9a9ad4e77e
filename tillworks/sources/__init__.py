"""Readers and writers for landed feeds, JSON pages, CSV files and warehouses."""
