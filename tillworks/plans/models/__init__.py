"""Models trained on the catalog and the order history."""
