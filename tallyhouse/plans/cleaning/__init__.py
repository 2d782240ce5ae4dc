"""Clean raw invoice lines: parse, validate, deduplicate, then flag outliers."""
