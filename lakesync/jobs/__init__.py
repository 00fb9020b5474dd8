"""Ready-to-run jobs over a folder of catalog listings.

Each job takes ``(spark, base_dir)``: ``base_dir`` holds one Parquet
directory per listing (``deploy_tables.parquet`` and so on).  A job reads
what it needs, calls the operators and returns a DataFrame; jobs that
publish state write it under the session's shared checkpoint folder.
"""
