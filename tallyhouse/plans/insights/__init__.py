"""Product, customer and market basket analytics built on clean lines."""
