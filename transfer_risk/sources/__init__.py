"""Log ingestion and storage for tables, documents and intermediate results."""
