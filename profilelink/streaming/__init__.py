"""Incremental jobs: stream ingest of N-Triples lines, per-subject profile upserts, incremental linking."""
