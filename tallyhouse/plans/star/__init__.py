"""The star schema: four dimensions derived from invoice lines, the fact table, the daily summary and the export."""
