"""Analytics beyond the marts: revenue, customers, products and sketch-based estimates."""
