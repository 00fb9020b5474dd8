"""Generate a catalog inventory of known shape, for load tests and for checking a sync end to end.

A dataset has ``catalogs`` catalogs ``C_0`` … and, in ``C_0`` alone, a
complete tree of namespaces ``NS_k`` of a given width and depth, where node
k's parent is ``(k - 1) div width``.  Every leaf holds ``tables_per_leaf``
tables and ``views_per_leaf`` views.  Rows come from ``spark.range`` and are
computed per row (a node's path is folded from its own number), so the
2,097,152-table tree is generated in parallel with nothing built on the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def tree_size(width: int, depth: int) -> int:
    """Nodes of a complete tree: ``(width^depth - 1) / (width - 1)``, or ``depth`` when width is 1."""
    return depth if width == 1 else (width ** depth - 1) // (width - 1)


def first_leaf(width: int, depth: int) -> int:
    """Number of the first leaf (all nodes above the last level come first)."""
    return tree_size(width, depth - 1)


def _properties(prefix: str, count: int) -> Column:
    """``{prefix}j -> j`` for j from 0."""
    if count <= 0:
        return F.create_map().cast("map<string,string>")
    return F.map_from_entries(F.transform(F.sequence(F.lit(0), F.lit(count - 1)),
                                          lambda j: F.struct(F.concat(F.lit(prefix), j.cast("string")),
                                                             j.cast("string"))))


def _path(node: Column, width: int, depth: int) -> Column:
    """Names from the root down to ``node``, folding ``(k - 1) div width`` up the tree."""
    up = F.aggregate(F.sequence(F.lit(1), F.lit(max(depth - 1, 1))), F.array(node),
                     lambda acc, _: F.when(F.element_at(acc, -1) > 0,
                                           F.concat(acc, F.array(F.floor((F.element_at(acc, -1) - 1) / width)
                                                                 .cast("long"))))
                     .otherwise(acc))
    return F.transform(F.reverse(up), lambda k: F.concat(F.lit("NS_"), k.cast("string")))


def generate_catalogs(spark: SparkSession, catalogs: int, base_location: str,
                      properties: int = 10) -> DataFrame:
    """Catalogs ``C_i`` with their base location and ``InitialAttribute_j`` properties."""
    name = F.concat(F.lit("C_"), F.col("id").cast("string"))
    return spark.range(catalogs).select(
        name.alias("name"), F.lit("INTERNAL").alias("type"),
        F.map_concat(F.create_map(F.lit("default-base-location"), F.concat(F.lit(base_location + "/"), name)),
                     _properties("InitialAttribute_", properties)).alias("properties"))


def generate_hierarchy(spark: SparkSession, width: int, depth: int, properties: int = 10) -> DataFrame:
    """The namespaces of ``C_0``: ``catalog, node, namespace, properties``."""
    if width < 1 or depth < 1:
        raise ValueError("width and depth must be positive")
    nodes = spark.range(tree_size(width, depth)).withColumnRenamed("id", "node")
    if width == 1:
        path = F.transform(F.sequence(F.lit(0), F.col("node")), lambda k: F.concat(F.lit("NS_"), k.cast("string")))
    else:
        path = _path(F.col("node"), width, depth)
    return nodes.select(F.lit("C_0").alias("catalog"), "node", path.alias("namespace"),
                        _properties("InitialAttribute_", properties).alias("properties"))


def _leaf_items(spark, width, depth, per_leaf, step, cap, letter):
    leaves = tree_size(width, depth) - first_leaf(width, depth)
    total = leaves * per_leaf
    n = total if not cap else min(total, cap)
    items = spark.range(n).select(
        (F.col("id") / per_leaf).cast("long").alias("leaf_pos"), (F.col("id") % per_leaf).alias("j"))
    items = items.select("*", (F.col("leaf_pos") * step + F.col("j")).alias("number"),
                         (F.col("leaf_pos") + first_leaf(width, depth)).alias("node"))
    path = (F.transform(F.sequence(F.lit(0), F.col("node")), lambda k: F.concat(F.lit("NS_"), k.cast("string")))
            if width == 1 else _path(F.col("node"), width, depth))
    return items.select("node", "number", path.alias("namespace"),
                        F.concat(F.lit(letter + "_"), F.col("number").cast("string")).alias("name"))


def generate_tables(spark: SparkSession, width: int, depth: int, tables_per_leaf: int, base_location: str,
                    max_tables: int = 0, columns: int = 10, properties: int = 10) -> DataFrame:
    """``tables_per_leaf`` tables ``T_(leaf position × T + j)`` per leaf, at most ``max_tables`` (0: no cap).

    Each has ``columns`` required ``int`` columns ``column1`` … and identifier field 1.
    """
    t = _leaf_items(spark, width, depth, tables_per_leaf, tables_per_leaf, max_tables, "T")
    fields = F.transform(F.sequence(F.lit(1), F.lit(max(columns, 1))), lambda i: F.struct(
        i.cast("int").alias("id"), F.concat(F.lit("column"), i.cast("string")).alias("name"),
        F.lit("int").alias("type"), F.lit(True).alias("required")))
    location = F.concat_ws("/", F.lit(base_location), F.lit("C_0"), F.array_join("namespace", "/"), "name")
    return t.select(F.lit("C_0").alias("catalog"), "namespace", "name", location.alias("location"),
                    fields.alias("fields"), F.array(F.lit(1)).alias("identifier_field_ids"),
                    _properties("InitialAttribute_", properties).alias("properties"))


def generate_views(spark: SparkSession, width: int, depth: int, views_per_leaf: int, tables_per_leaf: int,
                   base_location: str, timestamp_ms: int, max_views: int = 0) -> DataFrame:
    """``views_per_leaf`` views ``V_(leaf position × T + j)`` per leaf, each ``SELECT * FROM T_<same number>``.

    Numbers step by the tables per leaf, so with more views than tables
    per leaf names repeat across leaves; a cap of 0 means no cap.
    """
    v = _leaf_items(spark, width, depth, views_per_leaf, tables_per_leaf, max_views, "V")
    sql = F.concat(F.lit("SELECT * FROM T_"), F.col("number").cast("string"))
    location = F.concat_ws("/", F.lit(base_location), F.lit("C_0"), F.array_join("namespace", "/"), "name")
    return v.select(F.lit("C_0").alias("catalog"), "namespace", "name", location.alias("location"),
                    F.lit(1).alias("version_id"), F.lit(timestamp_ms).cast("long").alias("timestamp_ms"),
                    F.array(F.struct(F.lit("sql").alias("type"), sql.alias("sql"),
                                     F.lit("spark").alias("dialect"))).alias("representations"))
