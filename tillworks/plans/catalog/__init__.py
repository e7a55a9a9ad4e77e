"""Product catalog reports: assortment, prices and duplicate listings."""
