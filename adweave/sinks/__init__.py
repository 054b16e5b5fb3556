"""Output sinks: Parquet tables with atomic writes, and shared scratch directories."""
