"""Readers and writers: input tables, the raw zone, Parquet tables, the catalog and exports."""
