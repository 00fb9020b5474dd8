"""Compare a Spark result with DuckDB rows as multisets."""

import datetime
import math

import duckdb

TABLES = ["deploy_catalogs", "deploy_namespaces", "deploy_tables", "deploy_views", "catalog_policies",
          "access_entities", "access_links", "access_grants", "property_commits", "request_log",
          "sync_tags", "identifier_lines", "source_listings"]


def norm(v, digits=6):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x, digits)) for k, x in v.items()), key=repr))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(base_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def multiset(rows):
    from collections import Counter
    return Counter(tuple(norm(x) for x in r) for r in rows)
