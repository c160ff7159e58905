"""Jobs that ingest raw CSV, NPY and IDX files into tables."""
