"""Cleaning and display rules run in isolation, to trace unexpected values to source records."""
