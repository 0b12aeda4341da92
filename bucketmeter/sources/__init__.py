"""Readers for log folders, listing exports, network ranges and Parquet tables."""
