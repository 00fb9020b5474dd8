"""Selection, protection and validation of catalog rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions import dotted, full_match, map_has_key, validate_regex

# Property key that marks an administrative service identity.
OMNIPOTENT_MARKER = "IS_OMNIPOTENT_PRINCIPAL"

# Reserved administrative names per entity kind, and the action a sync uses instead.
RESERVED = {
    "principal": ("root", "SKIP_AND_SKIP_CHILDREN"),
    "principal_role": ("service_admin", "SKIP"),
    "catalog_role": ("catalog_admin", "SKIP_AND_SKIP_CHILDREN"),
}

# Privileges allowed per securable type.
CATALOG_PRIVILEGES = [
    "CATALOG_MANAGE_ACCESS", "CATALOG_MANAGE_CONTENT", "CATALOG_MANAGE_METADATA",
    "CATALOG_READ_PROPERTIES", "CATALOG_WRITE_PROPERTIES",
    "NAMESPACE_CREATE", "NAMESPACE_DROP", "NAMESPACE_LIST", "NAMESPACE_READ_PROPERTIES",
    "NAMESPACE_WRITE_PROPERTIES", "NAMESPACE_FULL_METADATA",
    "TABLE_CREATE", "TABLE_DROP", "TABLE_LIST", "TABLE_READ_PROPERTIES",
    "TABLE_WRITE_PROPERTIES", "TABLE_FULL_METADATA",
    "VIEW_CREATE", "VIEW_DROP", "VIEW_LIST", "VIEW_READ_PROPERTIES",
    "VIEW_WRITE_PROPERTIES", "VIEW_FULL_METADATA",
    "TABLE_READ_DATA", "TABLE_WRITE_DATA",
]
NAMESPACE_PRIVILEGES = [p for p in CATALOG_PRIVILEGES
                        if p not in ("CATALOG_READ_PROPERTIES", "CATALOG_WRITE_PROPERTIES")]
TABLE_PRIVILEGES = [
    "CATALOG_MANAGE_ACCESS", "TABLE_DROP", "TABLE_LIST", "TABLE_READ_PROPERTIES",
    "TABLE_WRITE_PROPERTIES", "TABLE_READ_DATA", "TABLE_WRITE_DATA", "TABLE_FULL_METADATA",
]
VIEW_PRIVILEGES = [
    "CATALOG_MANAGE_ACCESS", "VIEW_DROP", "VIEW_LIST", "VIEW_READ_PROPERTIES",
    "VIEW_WRITE_PROPERTIES", "VIEW_FULL_METADATA",
]
PRIVILEGES = {
    "catalog": CATALOG_PRIVILEGES, "namespace": NAMESPACE_PRIVILEGES,
    "table": TABLE_PRIVILEGES, "view": VIEW_PRIVILEGES,
}

CATALOG_TYPES = ("INTERNAL", "EXTERNAL")
STORAGE_TYPES = ("S3", "GCS", "AZURE", "FILE")


def select_tables(tables: DataFrame, regex: str | None) -> DataFrame:
    """Tables whose dotted identifier (no catalog) fully matches ``regex``; ``None`` keeps all.

    Adds ``identifier``.  A blank or invalid pattern raises ``ValueError``.
    """
    regex = validate_regex(regex)
    out = tables.withColumn("identifier", dotted(F.col("namespace"), F.col("name")))
    return out if regex is None else out.where(full_match(F.col("identifier"), regex))


def in_scope(name: Column, regex: str | None) -> Column:
    """The catalog-name scope of a sync: true when ``regex`` matches the whole name."""
    regex = validate_regex(regex)
    return F.lit(True) if regex is None else full_match(name, regex)


def marked(properties: Column) -> Column:
    """True when a properties map carries the administrative marker, whatever its value."""
    return map_has_key(properties, OMNIPOTENT_MARKER)


def protection(kind: str | Column, name: Column, source_props: Column, target_props: Column) -> Column:
    """The action a sync uses for an administrative entity, null for other entities.

    Either side's marker protects the key, so a marked row is never removed
    because only its twin carries the marker.
    """
    mark = marked(source_props) | marked(target_props)
    if isinstance(kind, str):
        reserved, action = RESERVED[kind]
        return F.when((name == reserved) | mark, F.lit(action))
    out = None
    for k, (reserved, action) in RESERVED.items():
        cond = (kind == k) & ((name == reserved) | mark)
        out = F.when(cond, F.lit(action)) if out is None else out.when(cond, F.lit(action))
    return out


def protect_entities(entities: DataFrame) -> DataFrame:
    """Administrative principals and roles, one row per protected key with action and reason.

    ``entities`` holds ``side, kind, catalog, name, properties`` for both sides.
    """
    reserved = None
    for k, (name, _) in RESERVED.items():
        c = (F.col("kind") == k) & (F.col("name") == name)
        reserved = c if reserved is None else reserved | c
    per_key = entities.groupBy("kind", "catalog", "name").agg(
        F.max(F.coalesce(marked(F.col("properties")), F.lit(False))).alias("_mark"))
    is_reserved = F.coalesce(reserved, F.lit(False))
    action = F.lit(None).cast("string")
    for k, (_, act) in RESERVED.items():
        action = F.when(F.col("kind") == k, F.lit(act)).otherwise(action)
    return (per_key.where(is_reserved | F.col("_mark"))
            .select("kind", "catalog", "name", action.alias("action"),
                    F.when(is_reserved, F.lit("reserved_name")).otherwise(F.lit("marker")).alias("reason")))


def validate_catalogs(catalogs: DataFrame) -> DataFrame:
    """One row per catalog row and broken rule (``side, name, rule``)."""
    st = F.col("storage.storage_type")
    checks = [
        ("name_length", (F.char_length(F.coalesce(F.col("name"), F.lit(""))) < 1)
         | (F.char_length(F.col("name")) > 256)),
        ("reserved_name", F.lower(F.col("name")).startswith("system$")),
        ("type", ~F.coalesce(F.col("type").isin(*CATALOG_TYPES), F.lit(False))),
        ("base_location", ~map_has_key(F.col("properties"), "default-base-location")),
        ("storage_type", F.col("storage").isNull() | ~F.coalesce(st.isin(*STORAGE_TYPES), F.lit(False))),
        ("role_arn", (st == "S3") & F.col("storage.role_arn").isNull()),
        ("tenant_id", (st == "AZURE") & F.col("storage.tenant_id").isNull()),
    ]
    broken = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]))
    return (catalogs.select("side", "name", F.explode(broken).alias("rule")).distinct())


def privilege_allowed(type_col: Column, privilege: Column) -> Column:
    """True when ``privilege`` may be granted on a securable of type ``type_col``."""
    out = F.lit(False)
    for t, privs in PRIVILEGES.items():
        out = F.when(type_col == t, privilege.isin(*privs)).otherwise(out)
    return F.coalesce(out, F.lit(False))


def validate_grants(grants: DataFrame) -> DataFrame:
    """Grants with a privilege not allowed on their type, or missing a path part.

    Adds ``problem``: ``privilege`` or ``path``; one row per distinct grant and problem.
    """
    t = F.col("type")
    bad_path = (((t == "namespace") & (F.col("namespace").isNull() | (F.size("namespace") == 0)))
                | (t.isin("table", "view") & (F.col("namespace").isNull() | F.col("object_name").isNull())))
    problems = F.array_compact(F.array(
        F.when(~privilege_allowed(t, F.col("privilege")), F.lit("privilege")),
        F.when(F.coalesce(bad_path, F.lit(False)), F.lit("path"))))
    return grants.select("*", F.explode(problems).alias("problem")).distinct()
