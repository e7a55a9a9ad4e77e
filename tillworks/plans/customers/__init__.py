"""Customer analytics: RFM scores, retention, reorder intervals and linked accounts."""
