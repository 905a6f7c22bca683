"""Readers and writers: archive folders, Parquet snapshots, the store and databases."""
