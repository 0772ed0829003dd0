"""Readers for input tables and writers for results, backed by Parquet or a relational database."""
