"""Data sources and sinks: Parquet, catalog tables, SQL databases, CSV and landing directories."""
