"""Outputs of a load: bucketed Parquet tables with add-only schemas and high-water marks."""
