"""Claims I/O: table storage, CSV ingestion and export, data quality checks and cleaning."""
