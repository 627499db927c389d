"""Data sources and sinks: Parquet directories, stores, landing directories and databases."""
