"""Data sources and sinks: CSV feeds, Parquet directories, the warehouse and databases."""
