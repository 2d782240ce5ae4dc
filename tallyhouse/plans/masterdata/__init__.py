"""Product and customer master data: history, current state and sales enrichment."""
