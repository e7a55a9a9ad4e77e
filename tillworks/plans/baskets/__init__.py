"""Market basket analysis: co-purchases, bundles, product centrality and communities."""
