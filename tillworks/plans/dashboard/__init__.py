"""Datasets for the shop's dashboard: four KPIs, five charts and a listing."""
