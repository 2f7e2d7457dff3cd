"""DataFrame operators: ingestion, dimensions, selection, quality and reports."""
