"""Models trained on historical sales and the product catalogue.

Each model trains only on data before its cutoff and returns the actual outcome, where known,
alongside the prediction so that accuracy can be evaluated. Results are deterministic.
"""
