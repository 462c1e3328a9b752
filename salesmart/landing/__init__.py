"""CSV ingestion: validate records against the source schemas, then clean and load them."""
