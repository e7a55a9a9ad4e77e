"""Approximate reports that use fixed-size sketches to avoid shuffling every cart line."""
