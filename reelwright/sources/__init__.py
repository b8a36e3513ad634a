"""Readers and writers for Parquet folders, warehouses, text dumps and relational databases."""
