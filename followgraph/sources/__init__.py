"""Reading and writing: text formats, Parquet tables, scratch space and restart-safe outputs."""
