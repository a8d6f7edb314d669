"""Writers for plain Parquet tables: date-partitioned tables, replaceable snapshots and per-batch logs."""
