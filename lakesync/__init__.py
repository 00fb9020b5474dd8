"""lakesync: reconcile, migrate and audit lakehouse catalog metadata with Spark.

Catalogs, nested namespaces, tables, views, policies, principals, roles and
grants are handled as DataFrames.  Every operator is a function from
DataFrames to DataFrames built from Spark's own joins, aggregations, windows
and higher-order functions, so the same code runs on a laptop and on a
cluster holding millions of catalog entries.
"""

__version__ = "0.1.0"
