"""Sources: N-Triples lines, CSV/Parquet tables, ground-truth mappings and numeric vectors."""
