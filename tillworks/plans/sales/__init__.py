"""Sales reports: orders, units and revenue by cart, day, city and product."""
