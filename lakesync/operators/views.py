"""What views read, and whether it exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIEW = ["side", "catalog", "namespace", "name"]


def relation_of(sql: Column) -> Column:
    """The relation a statement reads: what follows the first ``FROM``, up to a ``WHERE``, a comment or the end.

    Null when the statement names none.
    """
    rest = F.substr(sql, F.locate("FROM ", sql) + 5)
    name = F.trim(F.substring_index(F.substring_index(rest, " WHERE ", 1), " -- ", 1))
    return F.when((F.locate("FROM ", sql) > 0) & (name != ""), name)


def view_relations(views: DataFrame) -> DataFrame:
    """Each view's distinct relations, over all its representations."""
    read = views.select(*VIEW, F.explode("representations").alias("r"))
    return read.select(*VIEW, relation_of(F.col("r.sql")).alias("relation")).where("relation IS NOT NULL").distinct()


def identifier(*parts: Column) -> Column:
    """Catalog, namespace parts and name joined by dots."""
    catalog, namespace, name = parts
    return F.array_join(F.concat(F.array(catalog), namespace, F.array(name)), ".")


def resolved(relations: DataFrame, objects: DataFrame, how: str) -> DataFrame:
    """``relations`` joined with the tables and views they name (``objects``: ``VIEW`` columns), by ``how``.

    A name with a dot is a full identifier; any other lies beside the view.
    With an ``inner`` join the object's columns come back as ``object``.
    """
    dotted = F.contains(F.col("relation"), F.lit("."))
    found = objects.select(F.struct(*VIEW).alias("object"))
    o = F.col("object")
    full = relations.where(dotted).join(found, (F.col("side") == o["side"]) & (
        F.col("relation") == identifier(o["catalog"], o["namespace"], o["name"])), how)
    beside = relations.where(~dotted).join(found, (F.col("side") == o["side"]) & (F.col("catalog") == o["catalog"]) & (
        F.col("namespace") == o["namespace"]) & (F.col("relation") == o["name"]), how)
    return full.unionByName(beside)


def broken_views(views: DataFrame, tables: DataFrame) -> DataFrame:
    """Each view's relations that its deployment has neither as a table nor as a view."""
    objects = tables.select(*VIEW).unionByName(views.select(*VIEW)).distinct()
    return resolved(view_relations(views), objects, "left_anti")
