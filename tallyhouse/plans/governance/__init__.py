"""Data governance: upstream reconciliation, customer id masking and data retention."""
