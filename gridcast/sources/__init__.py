"""Readers and writers: Parquet tables, market XML, CSV exchange files, JSON and keyed tables."""
