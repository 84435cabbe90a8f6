"""strata: a Spark-native warehouse loader.

It snapshots relational tables into Parquet staging directories in parallel key
ranges, stacks extracts with differing columns into one partitioned ORC or
Parquet table, deletes rows by key while rewriting only the partitions a key
set names, exports staged rows back to a database with row-count validation,
and keeps a queryable audit table of what every job did.

Every operation is a DataFrame plan; Spark's optimizer and shuffle do the work.
"""

__version__ = "0.1.0"
