"""Input readers and storage for tables, CSV exports and intermediate results."""
