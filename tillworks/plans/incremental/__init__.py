"""Incremental loads that update tables from refetched records without a full reload."""
