"""Reading and writing tables: declared-schema reads, Parquet and CSV sinks, star publishing."""
