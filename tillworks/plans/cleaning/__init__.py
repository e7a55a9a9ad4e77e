"""Transformations from raw product, cart and user records to clean warehouse tables."""
