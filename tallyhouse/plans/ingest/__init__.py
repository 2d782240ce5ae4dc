"""Source file ingestion: validation, versioning, archiving and parsing."""
