"""Writers: N-Triples lines, raw triple lines, pairs and prefixed tables, as folders of part files."""
