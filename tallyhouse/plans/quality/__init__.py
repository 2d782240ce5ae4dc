"""Quality checks on a load, their history, reports and alerts, and audits of stored tables."""
