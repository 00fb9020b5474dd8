"""Declared schemas.

Catalog listings arrive as flat Parquet tables whose nested values are JSON
text.  ``RAW`` declares those flat columns so that readers never infer a
schema; ``NESTED`` declares the shape of each JSON column once it is parsed.
"""

from pyspark.sql import types as T

STRING_MAP = T.MapType(T.StringType(), T.StringType())
PATH = T.ArrayType(T.StringType())

STORAGE = T.StructType([
    T.StructField("storage_type", T.StringType()),
    T.StructField("allowed_locations", T.ArrayType(T.StringType())),
    T.StructField("role_arn", T.StringType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("user_arn", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("multi_tenant_app_name", T.StringType()),
    T.StructField("consent_url", T.StringType()),
    T.StructField("gcs_service_account", T.StringType()),
])

CONNECTION = T.StructType([
    T.StructField("connection_type", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("remote_catalog_name", T.StringType()),
    T.StructField("auth", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("token_uri", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("scopes", T.ArrayType(T.StringType())),
    ])),
])

FIELD = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("required", T.BooleanType()),
])
FIELDS = T.ArrayType(FIELD)

REPRESENTATION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("sql", T.StringType()),
    T.StructField("dialect", T.StringType()),
])

ATTACHMENT = T.StructType([
    T.StructField("target_type", T.StringType()),
    T.StructField("target_path", PATH),
    T.StructField("parameters", STRING_MAP),
])

# Parsed type of every JSON text column, by column name.
NESTED = {
    "namespace": PATH,
    "properties": STRING_MAP,
    "storage": STORAGE,
    "connection": CONNECTION,
    "fields": FIELDS,
    "identifier_field_ids": T.ArrayType(T.IntegerType()),
    "representations": T.ArrayType(REPRESENTATION),
    "attachments": T.ArrayType(ATTACHMENT),
    "updates": STRING_MAP,
    "removals": T.ArrayType(T.StringType()),
    "headers": STRING_MAP,
}


def _flat(spec):
    kinds = {
        "string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(),
        "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    }
    return T.StructType([T.StructField(n, kinds[k]) for n, k in spec])


# The flat schema of every listing as it is stored.
RAW = {
    "deploy_catalogs": _flat([
        ("side", "string"), ("name", "string"), ("type", "string"), ("properties", "string"),
        ("storage", "string"), ("connection", "string"), ("create_timestamp", "long"),
        ("last_update_timestamp", "long"), ("entity_version", "int")]),
    "deploy_namespaces": _flat([
        ("side", "string"), ("catalog", "string"), ("namespace", "string"),
        ("properties", "string"), ("tables_listed", "boolean")]),
    "deploy_tables": _flat([
        ("side", "string"), ("catalog", "string"), ("namespace", "string"), ("name", "string"),
        ("metadata_location", "string"), ("etag", "string"), ("uuid", "string"),
        ("location", "string"), ("fields", "string"), ("identifier_field_ids", "string"),
        ("properties", "string")]),
    "deploy_views": _flat([
        ("side", "string"), ("catalog", "string"), ("namespace", "string"), ("name", "string"),
        ("uuid", "string"), ("location", "string"), ("version_id", "int"),
        ("timestamp_ms", "long"), ("representations", "string"), ("fields", "string"),
        ("properties", "string")]),
    "catalog_policies": _flat([
        ("catalog", "string"), ("namespace", "string"), ("name", "string"), ("type", "string"),
        ("description", "string"), ("content", "string"), ("version", "int"),
        ("attachments", "string")]),
    "access_entities": _flat([
        ("side", "string"), ("kind", "string"), ("catalog", "string"), ("name", "string"),
        ("client_id", "string"), ("properties", "string"), ("create_timestamp", "long"),
        ("last_update_timestamp", "long"), ("entity_version", "int")]),
    "access_links": _flat([
        ("side", "string"), ("kind", "string"), ("principal", "string"),
        ("principal_role", "string"), ("catalog", "string"), ("catalog_role", "string")]),
    "access_grants": _flat([
        ("side", "string"), ("catalog", "string"), ("catalog_role", "string"), ("type", "string"),
        ("namespace", "string"), ("object_name", "string"), ("privilege", "string")]),
    "property_commits": _flat([
        ("seq", "long"), ("ts", "timestamp"), ("arrived_at", "timestamp"), ("catalog", "string"),
        ("namespace", "string"), ("name", "string"), ("entity_kind", "string"),
        ("updates", "string"), ("removals", "string")]),
    "request_log": _flat([
        ("request_id", "long"), ("ts", "timestamp"), ("arrived_at", "timestamp"),
        ("op_group", "string"), ("operation", "string"), ("catalog", "string"),
        ("namespace", "string"), ("name", "string"), ("item", "long"), ("latency_ms", "double"),
        ("status", "int"), ("headers", "string")]),
    "source_listings": _flat([
        ("delivered_at", "timestamp"), ("taken_at", "timestamp"), ("complete", "boolean"), ("catalog", "string"),
        ("namespace", "string"), ("name", "string"), ("metadata_location", "string"), ("etag", "string")]),
    "sync_tags": _flat([("catalog", "string"), ("table_identifier", "string"), ("etag", "string")]),
    "identifier_lines": _flat([("file_name", "string"), ("line_no", "int"), ("value", "string")]),
}

# Key columns of each catalog entity kind.
TABLE_KEY = ["catalog", "namespace", "name"]
NAMESPACE_KEY = ["catalog", "namespace"]
ENTITY_KEY = ["kind", "catalog", "name"]
GRANT_KEY = ["catalog", "catalog_role", "type", "namespace", "object_name", "privilege"]
LINK_KEY = ["kind", "principal", "principal_role", "catalog", "catalog_role"]
