"""Expected-result SQL (DuckDB) stating what some jobs return, over the raw listings as views.

Each constant is an independent statement of a job's result, written the
plain relational way (full outer joins, window counts), used by the tests
to check the Spark jobs.  Views carry the listing names (``deploy_tables``
and so on) with nested values as JSON text.
"""

NS = "CAST(json_transform(namespace, '[\"VARCHAR\"]') AS VARCHAR[])"

CLEAN_TABLES = f"""
  {{name}} AS (
    SELECT *, count(*) OVER (PARTITION BY catalog, namespace, name) AS n
    FROM (SELECT DISTINCT catalog, {NS} AS namespace, name, metadata_location, etag, uuid, location,
                          fields, identifier_field_ids, properties, 1 AS p
          FROM deploy_tables WHERE side = '{{side}}'))"""

_SRC = CLEAN_TABLES.format(name="s", side="source")
_TGT = CLEAN_TABLES.format(name="t", side="target")
# Keys holding two different rows on either side are left out of a plan.
_NO_CONFLICT = "coalesce(s.n, 1) = 1 AND coalesce(t.n, 1) = 1"
_KEY_MATCH = ("s.catalog IS NOT DISTINCT FROM t.catalog AND s.namespace IS NOT DISTINCT FROM t.namespace "
              "AND s.name IS NOT DISTINCT FROM t.name")

TABLE_REPLICATE_PLAN = f"""
WITH {_SRC}, {_TGT}
SELECT coalesce(s.catalog, t.catalog) AS catalog, coalesce(s.namespace, t.namespace) AS namespace,
       coalesce(s.name, t.name) AS name,
       CASE WHEN s.p IS NULL THEN 'REMOVE' WHEN t.p IS NULL THEN 'CREATE' ELSE 'OVERWRITE' END AS action,
       CASE WHEN s.p IS NULL THEN t.metadata_location ELSE s.metadata_location END AS metadata_location,
       CASE WHEN s.p IS NULL THEN t.etag ELSE s.etag END AS etag
FROM s FULL OUTER JOIN t ON {_KEY_MATCH}
WHERE {_NO_CONFLICT}
"""

TABLE_ACTIONS_PER_CATALOG = f"""
WITH {_SRC}, {_TGT},
plan AS (
  SELECT coalesce(s.catalog, t.catalog) AS catalog,
         CASE WHEN s.p IS NULL THEN 'REMOVE' WHEN t.p IS NULL THEN 'CREATE'
              WHEN s.etag = t.etag THEN 'SKIP_NOT_MODIFIED' ELSE 'OVERWRITE' END AS action
  FROM s FULL OUTER JOIN t ON {_KEY_MATCH}
  WHERE {_NO_CONFLICT})
SELECT catalog, action, count(*) AS n,
       CAST(CASE WHEN action = 'SKIP_NOT_MODIFIED' THEN 0 ELSE count(*) END AS BIGINT) AS work
FROM plan GROUP BY catalog, action
"""

NAMESPACE_CREATE_ONLY_PLAN = f"""
WITH s AS (SELECT DISTINCT catalog, {NS} AS namespace, 1 AS p FROM deploy_namespaces WHERE side = 'source'),
     t AS (SELECT DISTINCT catalog, {NS} AS namespace, 1 AS p FROM deploy_namespaces WHERE side = 'target')
SELECT coalesce(s.catalog, t.catalog) AS catalog, coalesce(s.namespace, t.namespace) AS namespace,
       CASE WHEN s.p IS NULL THEN 'SKIP_AND_SKIP_CHILDREN' WHEN t.p IS NULL THEN 'CREATE' ELSE 'SKIP' END AS action
FROM s FULL OUTER JOIN t ON s.catalog IS NOT DISTINCT FROM t.catalog AND s.namespace IS NOT DISTINCT FROM t.namespace
"""

ENTITY_OVERWRITE_PLAN = """
WITH s AS (SELECT DISTINCT kind, catalog, name, 1 AS p FROM access_entities WHERE side = 'source'),
     t AS (SELECT DISTINCT kind, catalog, name, 1 AS p FROM access_entities WHERE side = 'target')
SELECT coalesce(s.kind, t.kind) AS kind, coalesce(s.catalog, t.catalog) AS catalog, coalesce(s.name, t.name) AS name,
       CASE WHEN s.p IS NULL THEN 'SKIP_AND_SKIP_CHILDREN' WHEN t.p IS NULL THEN 'CREATE' ELSE 'OVERWRITE' END AS action
FROM s FULL OUTER JOIN t ON s.kind IS NOT DISTINCT FROM t.kind AND s.catalog IS NOT DISTINCT FROM t.catalog
                         AND s.name IS NOT DISTINCT FROM t.name
"""

LINK_REPLICATE_PLAN = """
WITH s AS (SELECT DISTINCT kind, principal, principal_role, catalog, catalog_role, 1 AS p FROM access_links WHERE side = 'source'),
     t AS (SELECT DISTINCT kind, principal, principal_role, catalog, catalog_role, 1 AS p FROM access_links WHERE side = 'target')
SELECT coalesce(s.kind, t.kind) AS kind, coalesce(s.principal, t.principal) AS principal,
       coalesce(s.principal_role, t.principal_role) AS principal_role, coalesce(s.catalog, t.catalog) AS catalog,
       coalesce(s.catalog_role, t.catalog_role) AS catalog_role,
       CASE WHEN s.p IS NULL THEN 'REMOVE' ELSE 'CREATE' END AS action
FROM s FULL OUTER JOIN t ON s.kind IS NOT DISTINCT FROM t.kind AND s.principal IS NOT DISTINCT FROM t.principal
  AND s.principal_role IS NOT DISTINCT FROM t.principal_role AND s.catalog IS NOT DISTINCT FROM t.catalog
  AND s.catalog_role IS NOT DISTINCT FROM t.catalog_role
"""

TABLE_CHANGED_SINCE_LAST_SYNC = f"""
WITH {_SRC},
tags AS (SELECT catalog, table_identifier, any_value(etag) AS etag FROM sync_tags
         GROUP BY catalog, table_identifier HAVING count(*) = 1)
SELECT s.catalog, s.namespace, s.name,
       NOT coalesce(tags.etag = s.etag, false) AS changed
FROM s LEFT JOIN tags ON tags.catalog = s.catalog AND s.n = 1
                     AND tags.table_identifier = array_to_string(list_concat(s.namespace, [s.name]), '.')
WHERE s.n = 1
"""

TABLES_MATCHING_PATTERN = f"""
SELECT DISTINCT catalog, {NS} AS namespace, name,
       array_to_string(list_concat({NS}, [name]), '.') AS identifier
FROM deploy_tables
WHERE side = 'source'
  AND regexp_full_match(array_to_string(list_concat({NS}, [name]), '.'), 'core\\..*|.*\\.orders_[a-z]+')
"""

CATALOGS_IN_SCOPE = """
WITH s AS (SELECT DISTINCT name, 1 AS p FROM deploy_catalogs WHERE side = 'source'),
     t AS (SELECT DISTINCT name, 1 AS p FROM deploy_catalogs WHERE side = 'target')
SELECT coalesce(s.name, t.name) AS name,
       CASE WHEN NOT regexp_full_match(coalesce(s.name, t.name), 'lake_.*') THEN 'SKIP_AND_SKIP_CHILDREN'
            WHEN s.p IS NULL THEN 'REMOVE' WHEN t.p IS NULL THEN 'CREATE' ELSE 'OVERWRITE' END AS action
FROM s FULL OUTER JOIN t ON s.name = t.name
"""

IDENTIFIERS_PER_FILE = """
SELECT DISTINCT file_name, ident AS identifier, string_split(ident, '.') AS parts
FROM (SELECT file_name, regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS ident
      FROM identifier_lines)
WHERE ident <> ''
"""

STALE_STORED_TAGS = f"""
SELECT catalog, table_identifier, etag FROM sync_tags
WHERE NOT EXISTS (
  SELECT 1 FROM deploy_tables d
  WHERE d.side = 'source' AND d.catalog = sync_tags.catalog
    AND array_to_string(list_concat({NS.replace('namespace', 'd.namespace')}, [d.name]), '.') = sync_tags.table_identifier)
"""

TOP_ACCESSED_TABLES = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
t AS (SELECT catalog, {NS} AS namespace, name, count(*) AS accesses FROM r WHERE name IS NOT NULL
      GROUP BY ALL),
tot AS (SELECT sum(accesses) AS total FROM t)
SELECT CAST(row_number() OVER (ORDER BY accesses DESC, catalog, namespace, name) AS INTEGER) AS rank,
       catalog, namespace, name, accesses, round(100.0 * accesses / total, 2) AS pct
FROM t, tot
ORDER BY accesses DESC, catalog, namespace, name LIMIT 5
"""

ACCESSES_PER_BIN = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
a AS (SELECT item FROM r WHERE item IS NOT NULL),
m AS (SELECT max(item) + 1 AS items, count(*) AS total FROM a),
b AS (SELECT CAST(least(floor(item / items * 10), 9) AS INTEGER) AS bin FROM a, m),
c AS (SELECT bin, count(*) AS accesses FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, coalesce(c.accesses, 0) AS accesses,
       coalesce(c.accesses, 0) / (SELECT total FROM m) AS share
FROM range(10) g(bin) LEFT JOIN c ON c.bin = g.bin
"""

LATENCY_PERCENTILES = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log)
SELECT op_group, operation, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       quantile_cont(latency_ms, 0.25) AS p25, quantile_cont(latency_ms, 0.5) AS p50,
       quantile_cont(latency_ms, 0.75) AS p75, quantile_cont(latency_ms, 0.99) AS p99
FROM r GROUP BY ROLLUP (op_group, operation)
"""

NAMESPACE_NEIGHBOURS = f"""
WITH ns AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces WHERE side = 'source'),
p AS (SELECT catalog, namespace, CASE WHEN len(namespace) > 1 THEN namespace[1:len(namespace) - 1] END AS parent FROM ns),
c AS (SELECT catalog, parent, count(*) AS n FROM p GROUP BY catalog, parent)
SELECT p.catalog, p.namespace, p.parent, CAST(len(p.namespace) - 1 AS INTEGER) AS depth,
       coalesce(k.n, 0) AS children, s.n - 1 AS siblings, coalesce(k.n, 0) = 0 AS leaf
FROM p LEFT JOIN c k ON k.catalog = p.catalog AND k.parent = p.namespace
       LEFT JOIN c s ON s.catalog = p.catalog AND s.parent IS NOT DISTINCT FROM p.parent
"""

NAMESPACES_TO_CREATE = f"""
WITH need AS (SELECT DISTINCT {NS} AS ns FROM deploy_tables WHERE side = 'source' AND catalog = 'lake_staging'),
pre AS (SELECT DISTINCT ns[1:i] AS namespace FROM need, range(1, len(ns) + 1) r(i) WHERE len(ns) > 0),
have AS (SELECT DISTINCT {NS} AS namespace FROM deploy_namespaces WHERE side = 'target' AND catalog = 'lake_staging')
SELECT namespace FROM pre WHERE namespace NOT IN (SELECT namespace FROM have)
"""

PRIVILEGES_PER_PRINCIPAL = f"""
WITH l AS (SELECT DISTINCT * FROM access_links WHERE side = 'source'),
g AS (SELECT DISTINCT catalog, catalog_role, type, {NS} AS namespace, object_name, privilege
      FROM access_grants WHERE side = 'source')
SELECT DISTINCT a.principal, g.catalog, g.type, g.namespace, g.object_name, g.privilege
FROM l a JOIN l b ON a.kind = 'principal_role' AND b.kind = 'catalog_role' AND a.principal_role = b.principal_role
JOIN g ON g.catalog = b.catalog AND g.catalog_role = b.catalog_role
"""

CHILDREN_OF_LISTED_PARENTS = f"""
WITH req AS (SELECT DISTINCT operation, catalog, {NS} AS namespace FROM request_log
             WHERE operation IN ('list_namespaces', 'list_tables', 'list_views')),
ns AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces WHERE side = 'source'),
kids AS (
  SELECT 'list_namespaces' AS operation, catalog, namespace[1:len(namespace) - 1] AS namespace,
         namespace[len(namespace)] AS child FROM ns
  UNION SELECT 'list_tables', catalog, {NS}, name FROM deploy_tables WHERE side = 'source'
  UNION SELECT 'list_views', catalog, {NS}, name FROM deploy_views WHERE side = 'source')
SELECT DISTINCT req.operation, req.catalog, req.namespace, kids.child
FROM req JOIN kids ON kids.operation = req.operation AND kids.catalog = req.catalog AND kids.namespace = req.namespace
"""

MISSING_LINK_ENDS = """
WITH l AS (SELECT DISTINCT side, kind, principal, principal_role, catalog, catalog_role FROM access_links),
e AS (SELECT DISTINCT side, kind, catalog, name FROM access_entities),
m AS (
  SELECT l.*, 'principal' AS missing FROM l WHERE kind = 'principal_role' AND NOT EXISTS (
    SELECT 1 FROM e WHERE e.side = l.side AND e.kind = 'principal' AND e.name = l.principal)
  UNION ALL
  SELECT l.*, 'principal_role' FROM l WHERE kind IN ('principal_role', 'catalog_role') AND NOT EXISTS (
    SELECT 1 FROM e WHERE e.side = l.side AND e.kind = 'principal_role' AND e.name = l.principal_role)
  UNION ALL
  SELECT l.*, 'catalog_role' FROM l WHERE kind = 'catalog_role' AND NOT EXISTS (
    SELECT 1 FROM e WHERE e.side = l.side AND e.kind = 'catalog_role' AND e.catalog = l.catalog
                      AND e.name = l.catalog_role))
SELECT DISTINCT * FROM m
"""

DROPPED_WITH_CATALOGS = f"""
SELECT DISTINCT * FROM (
  SELECT 'catalog' AS kind, name AS catalog, CAST(NULL AS VARCHAR[]) AS namespace, name FROM deploy_catalogs
  WHERE side = 'target' AND name IN ('Sandbox', 'archive_2019')
  UNION ALL SELECT 'namespace', catalog, {NS}, NULL FROM deploy_namespaces
  WHERE side = 'target' AND catalog IN ('Sandbox', 'archive_2019')
  UNION ALL SELECT 'table', catalog, {NS}, name FROM deploy_tables
  WHERE side = 'target' AND catalog IN ('Sandbox', 'archive_2019')
  UNION ALL SELECT 'view', catalog, {NS}, name FROM deploy_views
  WHERE side = 'target' AND catalog IN ('Sandbox', 'archive_2019')
  UNION ALL SELECT 'catalog_role', catalog, NULL, name FROM access_entities
  WHERE side = 'target' AND kind = 'catalog_role' AND catalog IN ('Sandbox', 'archive_2019')
    AND name <> 'catalog_admin')
"""

ORACLES = {
    "diff_replicate": TABLE_REPLICATE_PLAN,
    "diff_summary": TABLE_ACTIONS_PER_CATALOG,
    "diff_create_only": NAMESPACE_CREATE_ONLY_PLAN,
    "diff_create_and_overwrite": ENTITY_OVERWRITE_PLAN,
    "diff_edges": LINK_REPLICATE_PLAN,
    "changed_since": TABLE_CHANGED_SINCE_LAST_SYNC,
    "select_tables": TABLES_MATCHING_PATTERN,
    "scope_catalogs": CATALOGS_IN_SCOPE,
    "read_identifier_list": IDENTIFIERS_PER_FILE,
    "stale_version_tags": STALE_STORED_TAGS,
    "tree_relations": NAMESPACE_NEIGHBOURS,
    "missing_namespaces": NAMESPACES_TO_CREATE,
    "resolve_access": PRIVILEGES_PER_PRINCIPAL,
    "list_children": CHILDREN_OF_LISTED_PARENTS,
    "dangling_links": MISSING_LINK_ENDS,
    "cascade_catalogs": DROPPED_WITH_CATALOGS,
}


def _map(col: str) -> str:
    return f"json_transform({col}, '\"MAP(VARCHAR, VARCHAR)\"')"


def _ns(col: str) -> str:
    return f"CAST(json_transform({col}, '[\"VARCHAR\"]') AS VARCHAR[])"


ENTITIES_UNCHANGED = f"""
WITH s AS (SELECT DISTINCT kind, catalog, name, list_sort(map_entries({_map('properties')})) AS p, 1 AS x
           FROM access_entities WHERE side = 'source'),
     t AS (SELECT DISTINCT kind, catalog, name, list_sort(map_entries({_map('properties')})) AS p, 1 AS x
           FROM access_entities WHERE side = 'target')
SELECT coalesce(s.kind, t.kind) AS kind, coalesce(s.catalog, t.catalog) AS catalog, coalesce(s.name, t.name) AS name,
       CASE WHEN s.x IS NULL THEN 'REMOVE' WHEN t.x IS NULL THEN 'CREATE'
            WHEN s.p IS NOT DISTINCT FROM t.p THEN 'SKIP_NOT_MODIFIED' ELSE 'OVERWRITE' END AS action
FROM s FULL OUTER JOIN t ON s.kind IS NOT DISTINCT FROM t.kind AND s.catalog IS NOT DISTINCT FROM t.catalog
                         AND s.name IS NOT DISTINCT FROM t.name
"""

CATALOG_RULE_BREAKS = f"""
WITH c AS (SELECT side, name, type, {_map('properties')} AS props,
                  json_extract_string(storage, '$.storage_type') AS st,
                  json_extract_string(storage, '$.role_arn') AS role_arn,
                  json_extract_string(storage, '$.tenant_id') AS tenant,
                  storage IS NULL OR json_type(storage) <> 'OBJECT' AS no_storage
           FROM deploy_catalogs)
SELECT DISTINCT side, name, rule FROM (
  SELECT side, name, 'name_length' AS rule FROM c WHERE length(coalesce(name, '')) < 1 OR length(name) > 256
  UNION ALL SELECT side, name, 'reserved_name' FROM c WHERE starts_with(lower(name), 'system$')
  UNION ALL SELECT side, name, 'type' FROM c WHERE type IS NULL OR type NOT IN ('INTERNAL', 'EXTERNAL')
  UNION ALL SELECT side, name, 'base_location' FROM c
            WHERE props IS NULL OR NOT map_contains(props, 'default-base-location')
  UNION ALL SELECT side, name, 'storage_type' FROM c
            WHERE no_storage OR st IS NULL OR st NOT IN ('S3', 'GCS', 'AZURE', 'FILE')
  UNION ALL SELECT side, name, 'role_arn' FROM c WHERE st = 'S3' AND role_arn IS NULL
  UNION ALL SELECT side, name, 'tenant_id' FROM c WHERE st = 'AZURE' AND tenant IS NULL)
"""

_KINDS = ["NAMESPACE", "TABLE", "VIEW"]
_CATALOG_ALLOWED = (["CATALOG_" + p for p in ("MANAGE_ACCESS", "MANAGE_CONTENT", "MANAGE_METADATA",
                                               "READ_PROPERTIES", "WRITE_PROPERTIES")]
                    + [k + "_" + p for k in _KINDS for p in ("CREATE", "DROP", "LIST", "READ_PROPERTIES",
                                                             "WRITE_PROPERTIES", "FULL_METADATA")]
                    + ["TABLE_READ_DATA", "TABLE_WRITE_DATA"])
_ALLOWED = (
    [("catalog", p) for p in _CATALOG_ALLOWED]
    + [("namespace", p) for p in _CATALOG_ALLOWED if p not in ("CATALOG_READ_PROPERTIES", "CATALOG_WRITE_PROPERTIES")]
    + [("table", p) for p in ["CATALOG_MANAGE_ACCESS"] + ["TABLE_" + q for q in (
        "DROP", "LIST", "READ_PROPERTIES", "WRITE_PROPERTIES", "READ_DATA", "WRITE_DATA", "FULL_METADATA")]]
    + [("view", p) for p in ["CATALOG_MANAGE_ACCESS"] + ["VIEW_" + q for q in (
        "DROP", "LIST", "READ_PROPERTIES", "WRITE_PROPERTIES", "FULL_METADATA")]])
_ALLOWED_VALUES = ", ".join(f"('{t}', '{p}')" for t, p in _ALLOWED)

GRANT_PROBLEMS = f"""
WITH g AS (SELECT DISTINCT side, catalog, catalog_role, type, {NS} AS namespace, object_name, privilege
           FROM access_grants),
ok AS (SELECT * FROM (VALUES {_ALLOWED_VALUES}) v(type, privilege))
SELECT DISTINCT * FROM (
  SELECT g.*, 'privilege' AS problem FROM g
  WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.type = g.type AND ok.privilege = g.privilege)
  UNION ALL
  SELECT g.*, 'path' FROM g
  WHERE (type = 'namespace' AND (namespace IS NULL OR len(namespace) = 0))
     OR (type IN ('table', 'view') AND (namespace IS NULL OR object_name IS NULL)))
"""

PROTECTED_KEYS = f"""
SELECT kind, catalog, name,
       CASE WHEN kind = 'principal_role' THEN 'SKIP' ELSE 'SKIP_AND_SKIP_CHILDREN' END AS action,
       CASE WHEN reserved THEN 'reserved_name' ELSE 'marker' END AS reason
FROM (SELECT kind, catalog, name,
             bool_or((kind = 'principal' AND name = 'root') OR (kind = 'principal_role' AND name = 'service_admin')
                     OR (kind = 'catalog_role' AND name = 'catalog_admin')) AS reserved,
             bool_or(coalesce(map_contains({_map('properties')}, 'IS_OMNIPOTENT_PRINCIPAL'), false)) AS marked
      FROM access_entities GROUP BY kind, catalog, name)
WHERE reserved OR marked
"""

SEEDED_PROPERTIES = f"""
WITH e AS (
  SELECT 'namespace' AS kind, catalog, {NS} AS namespace, CAST(NULL AS VARCHAR) AS name, {_map('properties')} AS m
  FROM deploy_namespaces WHERE side = 'source'
  UNION ALL SELECT 'table', catalog, {NS}, name, {_map('properties')} FROM deploy_tables WHERE side = 'source'
  UNION ALL SELECT 'view', catalog, {NS}, name, {_map('properties')} FROM deploy_views WHERE side = 'source'),
u AS (SELECT kind, catalog, namespace, name, UNNEST(map_entries(m)) AS e FROM e)
SELECT DISTINCT kind, catalog, namespace, name, e.key AS key, e.value AS value FROM u
WHERE starts_with(e.key, 'InitialAttribute_')
"""

MISPLACED_ENTITIES = f"""
WITH base AS (SELECT name AS catalog, max(json_extract_string(properties, '$."default-base-location"')) AS b
              FROM deploy_catalogs WHERE side = 'source' GROUP BY name),
e AS (SELECT DISTINCT 'table' AS kind, catalog, {NS} AS namespace, name, location FROM deploy_tables
      WHERE side = 'source'
      UNION SELECT DISTINCT 'view', catalog, {NS}, name, location FROM deploy_views WHERE side = 'source'),
x AS (SELECT e.*, base.b || '/' || array_to_string(list_concat(e.namespace, [e.name]), '/') AS expected
      FROM e LEFT JOIN base ON base.catalog = e.catalog)
SELECT kind, catalog, namespace, name, location, expected FROM x
WHERE expected IS NULL OR location IS DISTINCT FROM expected
"""

NAMESPACE_PROPERTY_DIFFERENCES = f"""
WITH s AS (SELECT DISTINCT catalog, {NS} AS namespace, coalesce({_map('properties')}, MAP {{}}) AS m
           FROM deploy_namespaces WHERE side = 'source'),
     t AS (SELECT DISTINCT catalog, {NS} AS namespace, coalesce({_map('properties')}, MAP {{}}) AS m
           FROM deploy_namespaces WHERE side = 'target'),
j AS (SELECT s.catalog, s.namespace, s.m AS sm, t.m AS tm FROM s JOIN t
      ON s.catalog IS NOT DISTINCT FROM t.catalog AND s.namespace IS NOT DISTINCT FROM t.namespace),
k AS (SELECT catalog, namespace, sm, tm, UNNEST(list_distinct(list_concat(map_keys(sm), map_keys(tm)))) AS key FROM j)
SELECT catalog, namespace, key, sm[key] AS source_value, tm[key] AS target_value FROM k
WHERE sm[key] IS DISTINCT FROM tm[key]
"""

GRANTS_ON_MISSING_OBJECTS = f"""
WITH g AS (SELECT DISTINCT side, catalog, catalog_role, type, {NS} AS namespace, object_name, privilege
           FROM access_grants),
n AS (SELECT DISTINCT side, catalog, {NS} AS namespace FROM deploy_namespaces),
t AS (SELECT DISTINCT side, catalog, {NS} AS namespace, name FROM deploy_tables),
v AS (SELECT DISTINCT side, catalog, {NS} AS namespace, name FROM deploy_views)
SELECT * FROM g
WHERE (type = 'namespace' AND namespace IS NOT NULL AND len(namespace) > 0 AND NOT EXISTS (
         SELECT 1 FROM n WHERE n.side = g.side AND n.catalog = g.catalog AND n.namespace = g.namespace))
   OR (type = 'table' AND namespace IS NOT NULL AND object_name IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM t WHERE t.side = g.side AND t.catalog = g.catalog AND t.namespace = g.namespace
                         AND t.name = g.object_name))
   OR (type = 'view' AND namespace IS NOT NULL AND object_name IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM v WHERE v.side = g.side AND v.catalog = g.catalog AND v.namespace = g.namespace
                         AND v.name = g.object_name))
"""

EXISTENCE_ANSWERS = f"""
WITH r AS (
  SELECT DISTINCT CASE WHEN operation IN ('table_exists', 'fetch_table') THEN 'table' ELSE 'namespace' END AS kind,
         catalog, {NS} AS namespace,
         CASE WHEN operation IN ('table_exists', 'fetch_table') THEN name END AS name
  FROM request_log
  WHERE operation IN ('table_exists', 'fetch_table', 'namespace_exists', 'fetch_namespace',
                      'fetch_namespace_properties')),
t AS (SELECT catalog, {NS} AS namespace, name, count(DISTINCT metadata_location) AS n,
             any_value(metadata_location) AS ml FROM deploy_tables WHERE side = 'source' GROUP BY ALL),
n AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces WHERE side = 'source')
SELECT r.kind, r.catalog, r.namespace, r.name,
       CASE WHEN r.kind = 'table' THEN t.catalog IS NOT NULL ELSE n.catalog IS NOT NULL END AS found,
       CASE WHEN r.kind = 'table' AND t.n = 1 THEN t.ml END AS metadata_location
FROM r
LEFT JOIN t ON r.kind = 'table' AND t.catalog IS NOT DISTINCT FROM r.catalog
           AND t.namespace IS NOT DISTINCT FROM r.namespace AND t.name IS NOT DISTINCT FROM r.name
LEFT JOIN n ON r.kind = 'namespace' AND n.catalog IS NOT DISTINCT FROM r.catalog
           AND n.namespace IS NOT DISTINCT FROM r.namespace
"""

ENTITIES_PER_CATALOG_AND_DEPTH = f"""
WITH ns AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces WHERE side = 'source'),
par AS (SELECT DISTINCT catalog, namespace[1:len(namespace) - 1] AS p FROM ns WHERE len(namespace) > 1),
rows AS (
  SELECT catalog, len(namespace) AS depth, 1 AS ns,
         CASE WHEN NOT EXISTS (SELECT 1 FROM par WHERE par.catalog = ns.catalog AND par.p = ns.namespace)
              THEN 1 ELSE 0 END AS leaf, 0 AS tb, 0 AS vw FROM ns
  UNION ALL SELECT catalog, len(namespace), 0, 0, 1, 0
  FROM (SELECT DISTINCT catalog, {NS} AS namespace, name FROM deploy_tables WHERE side = 'source')
  UNION ALL SELECT catalog, len(namespace), 0, 0, 0, 1
  FROM (SELECT DISTINCT catalog, {NS} AS namespace, name FROM deploy_views WHERE side = 'source'))
SELECT catalog, CAST(depth AS INTEGER) AS depth, sum(ns) AS namespaces, sum(leaf) AS leaves, sum(tb) AS tables,
       sum(vw) AS views
FROM rows GROUP BY ROLLUP (catalog, depth)
"""

PRINCIPAL_PLAN = f"""
WITH s AS (SELECT DISTINCT name, list_sort(map_entries({_map('properties')})) AS p,
                  coalesce(map_contains({_map('properties')}, 'IS_OMNIPOTENT_PRINCIPAL'), false) AS mk, 1 AS x
           FROM access_entities WHERE side = 'source' AND kind = '{{kind}}'),
     t AS (SELECT DISTINCT name, list_sort(map_entries({_map('properties')})) AS p,
                  coalesce(map_contains({_map('properties')}, 'IS_OMNIPOTENT_PRINCIPAL'), false) AS mk, 1 AS x
           FROM access_entities WHERE side = 'target' AND kind = '{{kind}}')
SELECT coalesce(s.name, t.name) AS name,
       CASE WHEN coalesce(s.name, t.name) = '{{reserved}}' OR coalesce(s.mk, false) OR coalesce(t.mk, false)
            THEN '{{protected}}'
            WHEN s.x IS NULL THEN 'REMOVE' WHEN t.x IS NULL THEN 'CREATE'
            WHEN s.p IS NOT DISTINCT FROM t.p THEN 'SKIP_NOT_MODIFIED' ELSE 'OVERWRITE' END AS action
FROM s FULL OUTER JOIN t ON s.name = t.name
"""

_STORAGE_KEPT = ('{"storage_type":"VARCHAR","allowed_locations":["VARCHAR"],"role_arn":"VARCHAR",'
                 '"region":"VARCHAR","tenant_id":"VARCHAR"}')
_CONNECTION = ('{"connection_type":"VARCHAR","uri":"VARCHAR","remote_catalog_name":"VARCHAR",'
               '"auth":{"type":"VARCHAR","token_uri":"VARCHAR","client_id":"VARCHAR","scopes":["VARCHAR"]}}')

CATALOG_PLAN = f"""
WITH c AS (SELECT DISTINCT side, name, type, list_sort(map_entries({_map('properties')})) AS p,
                  json_transform(storage, '{_STORAGE_KEPT}') AS st, json_transform(connection, '{_CONNECTION}') AS cn
           FROM deploy_catalogs),
s AS (SELECT *, 1 AS x FROM c WHERE side = 'source'), t AS (SELECT *, 1 AS x FROM c WHERE side = 'target')
SELECT coalesce(s.name, t.name) AS name,
       CASE WHEN s.x IS NULL THEN 'REMOVE' WHEN t.x IS NULL THEN 'CREATE'
            WHEN s.type IS NOT DISTINCT FROM t.type AND s.p IS NOT DISTINCT FROM t.p
                 AND s.st IS NOT DISTINCT FROM t.st AND s.cn IS NOT DISTINCT FROM t.cn THEN 'SKIP_NOT_MODIFIED'
            ELSE 'OVERWRITE' END AS action
FROM s FULL OUTER JOIN t ON s.name = t.name
"""

NAMESPACE_CHANGES_UNDER_KEPT_CATALOGS = f"""
WITH cs AS (SELECT DISTINCT name FROM deploy_catalogs WHERE side = 'source'),
     ct AS (SELECT DISTINCT name FROM deploy_catalogs WHERE side = 'target'),
kept AS (SELECT name FROM cs),
s AS (SELECT DISTINCT catalog, {NS} AS namespace, 1 AS x FROM deploy_namespaces WHERE side = 'source'),
t AS (SELECT DISTINCT catalog, {NS} AS namespace, 1 AS x FROM deploy_namespaces WHERE side = 'target'),
plan AS (SELECT coalesce(s.catalog, t.catalog) AS catalog, coalesce(s.namespace, t.namespace) AS namespace,
                CASE WHEN s.x IS NULL THEN 'REMOVE' WHEN t.x IS NULL THEN 'CREATE' ELSE 'OVERWRITE' END AS action
         FROM s FULL OUTER JOIN t ON s.catalog IS NOT DISTINCT FROM t.catalog
                                 AND s.namespace IS NOT DISTINCT FROM t.namespace)
SELECT catalog, namespace, action FROM plan p
WHERE catalog IN (SELECT name FROM kept)
  AND NOT EXISTS (SELECT 1 FROM plan q WHERE q.action = 'REMOVE' AND q.catalog = p.catalog
                  AND len(p.namespace) > 1 AND q.namespace = p.namespace[1:len(p.namespace) - 1])
"""

ORACLES.update({
    "detect_unchanged": ENTITIES_UNCHANGED,
    "validate_entities": CATALOG_RULE_BREAKS,
    "validate_grants": GRANT_PROBLEMS,
    "protect_entities": PROTECTED_KEYS,
    "project_properties": SEEDED_PROPERTIES,
    "audit_locations": MISPLACED_ENTITIES,
    "property_drift": NAMESPACE_PROPERTY_DIFFERENCES,
    "orphan_grants": GRANTS_ON_MISSING_OBJECTS,
    "lookup_entities": EXISTENCE_ANSWERS,
    "inventory_rollup": ENTITIES_PER_CATALOG_AND_DEPTH,
    "sync_principals": PRINCIPAL_PLAN.format(kind="principal", reserved="root", protected="SKIP_AND_SKIP_CHILDREN"),
    "sync_principal_roles": PRINCIPAL_PLAN.format(kind="principal_role", reserved="service_admin",
                                                  protected="SKIP"),
    "sync_catalogs": CATALOG_PLAN,
    "prune_subtrees": NAMESPACE_CHANGES_UNDER_KEPT_CATALOGS,
})


_CATALOG_ACTIONS = CATALOG_PLAN.strip()

_ROLE_PLAN = f"""
  cat AS ({_CATALOG_ACTIONS}),
  visited_cat AS (SELECT name FROM cat WHERE action IN ('CREATE', 'OVERWRITE', 'SKIP_NOT_MODIFIED')),
  recreated_cat AS (SELECT name FROM cat WHERE action IN ('CREATE', 'OVERWRITE')),
  rs AS (SELECT DISTINCT catalog, name, list_sort(map_entries({_map('properties')})) AS p,
                coalesce(map_contains({_map('properties')}, 'IS_OMNIPOTENT_PRINCIPAL'), false) AS mk, 1 AS x
         FROM access_entities WHERE side = 'source' AND kind = 'catalog_role'
           AND catalog IN (SELECT name FROM visited_cat)),
  rt AS (SELECT DISTINCT catalog, name, list_sort(map_entries({_map('properties')})) AS p,
                coalesce(map_contains({_map('properties')}, 'IS_OMNIPOTENT_PRINCIPAL'), false) AS mk, 1 AS x
         FROM access_entities WHERE side = 'target' AND kind = 'catalog_role'
           AND catalog IN (SELECT name FROM visited_cat) AND catalog NOT IN (SELECT name FROM recreated_cat)),
  roles AS (
    SELECT coalesce(rs.catalog, rt.catalog) AS catalog, coalesce(rs.name, rt.name) AS name,
           CASE WHEN coalesce(rs.name, rt.name) = 'catalog_admin' OR coalesce(rs.mk, false) OR coalesce(rt.mk, false)
                THEN 'SKIP_AND_SKIP_CHILDREN'
                WHEN rs.x IS NULL THEN 'REMOVE' WHEN rt.x IS NULL THEN 'CREATE'
                WHEN rs.p IS NOT DISTINCT FROM rt.p THEN 'SKIP_NOT_MODIFIED' ELSE 'OVERWRITE' END AS action
    FROM rs FULL OUTER JOIN rt ON rs.catalog = rt.catalog AND rs.name = rt.name),
  visited_role AS (SELECT catalog, name FROM roles WHERE action IN ('CREATE', 'OVERWRITE', 'SKIP_NOT_MODIFIED')),
  recreated_role AS (SELECT catalog, name FROM roles WHERE action IN ('CREATE', 'OVERWRITE'))"""

CATALOG_ROLE_PLAN = f"WITH {_ROLE_PLAN}\nSELECT catalog, name, action FROM roles"

_MARKED_ROLES = f"""
  marked AS (SELECT DISTINCT name FROM access_entities WHERE kind = 'principal_role'
             AND (name = 'service_admin'
                  OR coalesce(map_contains({_map('properties')}, 'IS_OMNIPOTENT_PRINCIPAL'), false)))"""

CATALOG_ROLE_HOLDERS_PLAN = f"""
WITH {_ROLE_PLAN}, {_MARKED_ROLES},
  es AS (SELECT DISTINCT catalog, catalog_role, principal_role, 1 AS x FROM access_links l
         WHERE side = 'source' AND kind = 'catalog_role'
           AND EXISTS (SELECT 1 FROM visited_role v WHERE v.catalog = l.catalog AND v.name = l.catalog_role)),
  et AS (SELECT DISTINCT catalog, catalog_role, principal_role, 1 AS x FROM access_links l
         WHERE side = 'target' AND kind = 'catalog_role'
           AND EXISTS (SELECT 1 FROM visited_role v WHERE v.catalog = l.catalog AND v.name = l.catalog_role)
           AND NOT EXISTS (SELECT 1 FROM recreated_role v WHERE v.catalog = l.catalog AND v.name = l.catalog_role))
SELECT coalesce(es.catalog, et.catalog) AS catalog, coalesce(es.catalog_role, et.catalog_role) AS catalog_role,
       coalesce(es.principal_role, et.principal_role) AS principal_role,
       CASE WHEN coalesce(es.principal_role, et.principal_role) IN (SELECT name FROM marked)
                 OR coalesce(es.principal_role, et.principal_role) = 'service_admin' THEN 'SKIP'
            WHEN es.x IS NULL THEN 'REMOVE' ELSE 'CREATE' END AS action
FROM es FULL OUTER JOIN et ON es.catalog = et.catalog AND es.catalog_role = et.catalog_role
  AND es.principal_role IS NOT DISTINCT FROM et.principal_role
"""

GRANT_PLAN = f"""
WITH {_ROLE_PLAN},
  gs AS (SELECT DISTINCT catalog, catalog_role, type, {NS} AS namespace, object_name, privilege, 1 AS x
         FROM access_grants g WHERE side = 'source'
           AND EXISTS (SELECT 1 FROM visited_role v WHERE v.catalog = g.catalog AND v.name = g.catalog_role)),
  gt AS (SELECT DISTINCT catalog, catalog_role, type, {NS} AS namespace, object_name, privilege, 1 AS x
         FROM access_grants g WHERE side = 'target'
           AND EXISTS (SELECT 1 FROM visited_role v WHERE v.catalog = g.catalog AND v.name = g.catalog_role)
           AND NOT EXISTS (SELECT 1 FROM recreated_role v WHERE v.catalog = g.catalog AND v.name = g.catalog_role))
SELECT coalesce(gs.catalog, gt.catalog) AS catalog, coalesce(gs.catalog_role, gt.catalog_role) AS catalog_role,
       coalesce(gs.type, gt.type) AS type, coalesce(gs.namespace, gt.namespace) AS namespace,
       coalesce(gs.object_name, gt.object_name) AS object_name, coalesce(gs.privilege, gt.privilege) AS privilege,
       CASE WHEN gs.x IS NULL THEN 'REMOVE' ELSE 'CREATE' END AS action
FROM gs FULL OUTER JOIN gt ON gs.catalog = gt.catalog AND gs.catalog_role = gt.catalog_role
  AND gs.type IS NOT DISTINCT FROM gt.type AND gs.namespace IS NOT DISTINCT FROM gt.namespace
  AND gs.object_name IS NOT DISTINCT FROM gt.object_name AND gs.privilege IS NOT DISTINCT FROM gt.privilege
"""

ROLE_ASSIGNMENT_PLAN = f"""
WITH pr AS ({PRINCIPAL_PLAN.format(kind="principal", reserved="root", protected="SKIP_AND_SKIP_CHILDREN").strip()}),
  {_MARKED_ROLES.strip()},
  es AS (SELECT DISTINCT principal, principal_role, 1 AS x FROM access_links
         WHERE side = 'source' AND kind = 'principal_role'
           AND principal IN (SELECT name FROM pr WHERE action IN ('CREATE', 'OVERWRITE', 'SKIP_NOT_MODIFIED'))),
  et AS (SELECT DISTINCT principal, principal_role, 1 AS x FROM access_links
         WHERE side = 'target' AND kind = 'principal_role'
           AND principal IN (SELECT name FROM pr WHERE action = 'SKIP_NOT_MODIFIED'))
SELECT coalesce(es.principal, et.principal) AS principal, coalesce(es.principal_role, et.principal_role) AS principal_role,
       CASE WHEN coalesce(es.principal_role, et.principal_role) IN (SELECT name FROM marked)
                 OR coalesce(es.principal_role, et.principal_role) = 'service_admin' THEN 'SKIP'
            WHEN es.x IS NULL THEN 'REMOVE' ELSE 'CREATE' END AS action
FROM es FULL OUTER JOIN et ON es.principal = et.principal AND es.principal_role IS NOT DISTINCT FROM et.principal_role
"""

NAMESPACE_SYNC_PLAN = f"""
WITH cat AS ({_CATALOG_ACTIONS}),
  s AS (SELECT DISTINCT catalog, {NS} AS namespace, {_map('properties')} AS m, 1 AS x FROM deploy_namespaces
        WHERE side = 'source'
          AND catalog IN (SELECT name FROM cat WHERE action IN ('CREATE', 'OVERWRITE', 'SKIP_NOT_MODIFIED'))),
  t AS (SELECT DISTINCT catalog, {NS} AS namespace, {_map('properties')} AS m, 1 AS x FROM deploy_namespaces
        WHERE side = 'target' AND catalog IN (SELECT name FROM cat WHERE action = 'SKIP_NOT_MODIFIED')),
  plan AS (
    SELECT coalesce(s.catalog, t.catalog) AS catalog, coalesce(s.namespace, t.namespace) AS namespace,
           CASE WHEN s.x IS NULL THEN 'REMOVE' WHEN t.x IS NULL THEN 'CREATE'
                WHEN list_sort(map_entries(coalesce(s.m, MAP {{}}))) = list_sort(map_entries(coalesce(t.m, MAP {{}})))
                THEN 'SKIP_NOT_MODIFIED' ELSE 'OVERWRITE' END AS action, s.m AS sm
    FROM s FULL OUTER JOIN t ON s.catalog = t.catalog AND s.namespace = t.namespace)
SELECT catalog, namespace, action, CASE WHEN action IN ('CREATE', 'OVERWRITE') THEN sm END AS properties
FROM plan p
WHERE NOT EXISTS (SELECT 1 FROM plan q WHERE q.action = 'REMOVE' AND q.catalog = p.catalog
                  AND len(p.namespace) > 1 AND q.namespace = p.namespace[1:len(p.namespace) - 1])
"""

TABLE_SYNC_PLAN = f"""
WITH {_SRC}, {_TGT},
  failed AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces WHERE NOT coalesce(tables_listed, false)),
  tags AS (SELECT catalog, table_identifier, any_value(etag) AS etag FROM sync_tags
           GROUP BY catalog, table_identifier HAVING count(*) = 1),
  plan AS (
    SELECT coalesce(s.catalog, t.catalog) AS catalog, coalesce(s.namespace, t.namespace) AS namespace,
           coalesce(s.name, t.name) AS name, s.p AS sp, t.p AS tp,
           s.metadata_location AS sml, s.etag AS se, t.metadata_location AS tml, t.etag AS te
    FROM s FULL OUTER JOIN t ON {_KEY_MATCH}
    WHERE {_NO_CONFLICT})
SELECT plan.catalog, plan.namespace, plan.name,
       CASE WHEN sp IS NULL THEN 'REMOVE' WHEN tp IS NULL THEN 'CREATE'
            WHEN tags.etag = se THEN 'SKIP_NOT_MODIFIED' ELSE 'OVERWRITE' END AS action,
       CASE WHEN sp IS NULL THEN tml ELSE sml END AS metadata_location,
       CASE WHEN sp IS NULL THEN te ELSE se END AS etag
FROM plan LEFT JOIN tags ON tags.catalog = plan.catalog
  AND tags.table_identifier = array_to_string(list_concat(plan.namespace, [plan.name]), '.')
WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.catalog = plan.catalog AND f.namespace = plan.namespace)
"""

_TABLE_COLUMNS = (f"catalog, {NS} AS namespace, name, metadata_location, etag, uuid, location, "
                  "json_transform(fields, '[{\"id\":\"INTEGER\",\"name\":\"VARCHAR\",\"type\":\"VARCHAR\","
                  "\"required\":\"BOOLEAN\"}]') AS fields, "
                  "json_transform(identifier_field_ids, '[\"INTEGER\"]') AS identifier_field_ids, "
                  f"{_map('properties')} AS properties")

TARGET_AFTER_REPLICATE = f"""
WITH {_SRC}, {_TGT},
  plan AS (SELECT coalesce(s.catalog, t.catalog) AS catalog, coalesce(s.namespace, t.namespace) AS namespace,
                  coalesce(s.name, t.name) AS name,
                  CASE WHEN s.p IS NULL THEN 'REMOVE' WHEN t.p IS NULL THEN 'CREATE' ELSE 'OVERWRITE' END AS action
           FROM s FULL OUTER JOIN t ON {_KEY_MATCH} WHERE {_NO_CONFLICT}),
  tgt AS (SELECT DISTINCT {_TABLE_COLUMNS} FROM deploy_tables WHERE side = 'target'),
  src AS (SELECT DISTINCT {_TABLE_COLUMNS} FROM deploy_tables WHERE side = 'source')
SELECT * FROM tgt WHERE NOT EXISTS (
  SELECT 1 FROM plan WHERE plan.action IN ('REMOVE', 'OVERWRITE') AND plan.catalog IS NOT DISTINCT FROM tgt.catalog
    AND plan.namespace IS NOT DISTINCT FROM tgt.namespace AND plan.name IS NOT DISTINCT FROM tgt.name)
UNION ALL
SELECT src.* FROM src JOIN plan ON plan.action IN ('CREATE', 'OVERWRITE')
  AND plan.catalog IS NOT DISTINCT FROM src.catalog AND plan.namespace IS NOT DISTINCT FROM src.namespace
  AND plan.name IS NOT DISTINCT FROM src.name
"""

MERGED_TAG_STATE = f"""
WITH upd AS (SELECT DISTINCT catalog, array_to_string(list_concat({NS}, [name]), '.') AS table_identifier, etag
             FROM deploy_tables WHERE side = 'source' AND etag IS NOT NULL),
single AS (SELECT catalog, table_identifier, any_value(etag) AS etag FROM upd
           GROUP BY catalog, table_identifier HAVING count(*) = 1)
SELECT * FROM sync_tags s WHERE NOT EXISTS (
  SELECT 1 FROM single u WHERE u.catalog = s.catalog AND u.table_identifier = s.table_identifier)
UNION ALL SELECT * FROM single
"""

STORED_TAGS = "SELECT catalog, table_identifier, etag FROM sync_tags"

REDACTED_HEADERS = f"""
SELECT request_id,
       map_from_entries(list_transform(map_entries({_map('headers')}), lambda e: {{'key': e.key,
         'value': CASE WHEN lower(e.key) IN ('authorization', 'x-api-key', 'cookie', 'set-cookie')
                       THEN '[REDACTED]' ELSE e.value END}})) AS headers
FROM request_log
"""

PROPERTY_VERSIONS = f"""
WITH c AS (SELECT DISTINCT ON (seq) * FROM property_commits),
ch AS (
  SELECT entity_kind, catalog, {NS} AS namespace, name, seq, ts, e.key AS property, e.value AS value
  FROM (SELECT *, UNNEST(map_entries({_map('updates')})) AS e FROM c)
  UNION ALL
  SELECT entity_kind, catalog, {NS}, name, seq, ts, r, NULL
  FROM (SELECT *, UNNEST(CAST(json_transform(removals, '["VARCHAR"]') AS VARCHAR[])) AS r FROM c))
SELECT entity_kind, catalog, namespace, name, property, seq,
       CAST(row_number() OVER w AS INTEGER) AS version, value, lag(value) OVER w AS previous_value,
       ts AS valid_from, lead(ts) OVER w AS valid_to
FROM ch WINDOW w AS (PARTITION BY entity_kind, catalog, namespace, name, property ORDER BY seq)
"""

GENERATED_UPDATES = f"""
WITH e AS (SELECT DISTINCT 'namespace' AS kind, catalog, {NS} AS namespace, CAST(NULL AS VARCHAR) AS name
           FROM deploy_namespaces WHERE side = 'source'
           UNION SELECT DISTINCT 'table', catalog, {NS}, name FROM deploy_tables WHERE side = 'source'
           UNION SELECT DISTINCT 'view', catalog, {NS}, name FROM deploy_views WHERE side = 'source')
SELECT kind, catalog, namespace, name, CAST(u AS INTEGER) AS round,
       CASE WHEN kind = 'namespace' THEN MAP {{'UpdatedAttribute_' || u: CAST(u AS VARCHAR)}}
            ELSE MAP {{'NewAttribute_' || u: 'NewValue_' || u}} END AS updates
FROM e, range(3) r(u)
"""

NAMESPACE_CREATION_OUTCOMES = f"""
WITH req AS (SELECT DISTINCT ON (catalog, namespace) catalog, {NS} AS namespace, properties
             FROM deploy_namespaces WHERE side = 'source'),
have AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces WHERE side = 'target'),
known AS (SELECT catalog, namespace FROM have UNION SELECT catalog, namespace FROM req),
cats AS (SELECT DISTINCT name FROM deploy_catalogs WHERE side = 'target')
SELECT catalog, namespace, status,
       CASE WHEN status = 'created' THEN {_map('properties')} END AS properties
FROM (
SELECT req.catalog, req.namespace, req.properties,
       CASE WHEN EXISTS (SELECT 1 FROM have h WHERE h.catalog = req.catalog AND h.namespace = req.namespace)
              THEN 'conflict'
            WHEN req.catalog NOT IN (SELECT name FROM cats) OR EXISTS (
              SELECT 1 FROM range(1, len(req.namespace)) r(i)
              WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.catalog = req.catalog
                                AND k.namespace = req.namespace[1:r.i])) THEN 'missing_parent'
            ELSE 'created' END AS status
FROM req)
"""

VERSIONED_UPDATE_OUTCOMES = """
WITH req AS (SELECT DISTINCT ON (name) name, entity_version FROM deploy_catalogs WHERE side = 'source'),
st AS (SELECT DISTINCT ON (name) name, entity_version FROM deploy_catalogs WHERE side = 'target')
SELECT req.name,
       CASE WHEN st.name IS NULL THEN 'not_found'
            WHEN st.entity_version IS DISTINCT FROM req.entity_version THEN 'version_conflict'
            ELSE 'updated' END AS status,
       CAST(CASE WHEN st.name IS NOT NULL AND st.entity_version IS NOT DISTINCT FROM req.entity_version
                 THEN st.entity_version + 1 ELSE st.entity_version END AS INTEGER) AS new_version
FROM req LEFT JOIN st ON st.name = req.name
"""

NAMESPACE_DELETION_OUTCOMES = f"""
WITH t AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces WHERE side = 'target'),
s AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces WHERE side = 'source'),
req AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.catalog = t.catalog AND s.namespace = t.namespace)),
busy AS (SELECT catalog, namespace[1:len(namespace) - 1] AS namespace FROM t WHERE len(namespace) > 1
         UNION SELECT catalog, {NS} FROM deploy_tables WHERE side = 'target'
         UNION SELECT catalog, {NS} FROM deploy_views WHERE side = 'target')
SELECT req.catalog, req.namespace,
       CASE WHEN EXISTS (SELECT 1 FROM busy b WHERE b.catalog = req.catalog AND b.namespace = req.namespace)
            THEN 'not_empty' ELSE 'deleted' END AS status
FROM req
"""

GRANTS_AFTER_CASCADING_REVOKE = f"""
WITH g AS (SELECT DISTINCT catalog, catalog_role, type, {NS} AS namespace, object_name, privilege
           FROM access_grants WHERE side = 'target'),
r AS (SELECT * FROM g WHERE type = 'namespace' AND privilege = 'TABLE_READ_DATA' AND namespace IS NOT NULL
      AND len(namespace) > 0)
SELECT * FROM g WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.catalog = g.catalog AND r.catalog_role = g.catalog_role AND r.privilege = g.privilege
    AND g.namespace IS NOT NULL AND len(g.namespace) >= len(r.namespace)
    AND g.namespace[1:len(r.namespace)] = r.namespace)
"""

_IDS = """
  ids AS (SELECT DISTINCT string_split(v, '.')[1:-2] AS namespace, string_split(v, '.')[-1] AS name
          FROM (SELECT regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS v FROM identifier_lines)
          WHERE v <> '')"""

_REGISTER = f"""
  {_IDS.strip()},
  src AS (SELECT {NS} AS namespace, name, count(DISTINCT (metadata_location, etag, uuid, location, fields,
                 identifier_field_ids, properties)) AS n, any_value(metadata_location) AS ml
          FROM (SELECT DISTINCT * FROM deploy_tables WHERE side = 'source' AND catalog = 'lake_staging')
          GROUP BY ALL),
  tgt AS (SELECT DISTINCT {NS} AS namespace, name FROM deploy_tables WHERE side = 'target' AND catalog = 'lake_staging'),
  outcome AS (
    SELECT ids.namespace, ids.name,
           CASE WHEN src.n = 1 AND NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.namespace = ids.namespace
                                                AND tgt.name = ids.name) THEN 'registered'
                ELSE 'failed_to_register' END AS status, src.ml
    FROM ids LEFT JOIN src ON src.namespace = ids.namespace AND src.name = ids.name)"""

REGISTRATION_OUTCOMES = f"""
WITH {_REGISTER}
SELECT namespace, name, status, CASE WHEN status = 'registered' THEN ml END AS metadata_location FROM outcome
"""

MIGRATION_OUTCOMES = f"""
WITH {_REGISTER}
SELECT namespace, name, CASE WHEN status = 'registered' THEN 'migrated' ELSE status END AS status FROM outcome
"""

MIGRATION_COUNTS = f"""
WITH {_REGISTER}
SELECT count(*) FILTER (WHERE status = 'registered') AS registered,
       count(*) FILTER (WHERE status = 'failed_to_register') AS failed_to_register,
       CAST(0 AS BIGINT) AS failed_to_delete,
       count(*) FILTER (WHERE status = 'failed_to_register') = 0
         AND count(*) FILTER (WHERE status = 'registered') >= 1 AS success
FROM outcome
"""

RETRY_LIST = f"""
WITH {_REGISTER}
SELECT 'failed_to_register' AS list, array_to_string(list_concat(namespace, [name]), '.') AS line
FROM outcome WHERE status = 'failed_to_register'
"""

DRY_RUN_IDENTIFIERS = f"""
SELECT DISTINCT array_to_string(list_concat({NS}, [name]), '.') AS identifier FROM deploy_tables
WHERE side = 'source' AND catalog = 'lake_prod'
  AND regexp_full_match(array_to_string(list_concat({NS}, [name]), '.'), 'core\\..*|sales_p00\\..*')
"""

ORACLES.update({
    "sync_catalog_roles": CATALOG_ROLE_PLAN,
    "sync_catalog_role_assignments": CATALOG_ROLE_HOLDERS_PLAN,
    "sync_grants": GRANT_PLAN,
    "sync_role_assignments": ROLE_ASSIGNMENT_PLAN,
    "sync_namespaces": NAMESPACE_SYNC_PLAN,
    "sync_tables": TABLE_SYNC_PLAN,
    "apply_diff": TARGET_AFTER_REPLICATE,
    "latest_version_state": MERGED_TAG_STATE,
    "version_state_csv": STORED_TAGS,
    "redact_secrets": REDACTED_HEADERS,
    "register_tables": REGISTRATION_OUTCOMES,
    "migrate_tables": MIGRATION_OUTCOMES,
    "migration_summary": MIGRATION_COUNTS,
    "write_identifier_lists": RETRY_LIST,
    "dry_run": DRY_RUN_IDENTIFIERS,
})


NEAREST_POLICY = f"""
WITH tb AS (SELECT DISTINCT catalog, {NS} AS namespace, name FROM deploy_tables WHERE side = 'source'),
att AS (SELECT p.catalog, {_ns('p.namespace')} AS policy_namespace, p.name AS policy_name, p.type AS policy_type,
               a.target_type, CAST(a.target_path AS VARCHAR[]) AS target_path
        FROM catalog_policies p,
             UNNEST(json_transform(p.attachments, '[{{"target_type":"VARCHAR","target_path":["VARCHAR"]}}]')) u(a)),
cand AS (
  SELECT tb.catalog, tb.namespace, tb.name, att.policy_type, att.policy_namespace, att.policy_name,
         CASE WHEN att.target_type = 'table' THEN 0
              WHEN att.target_type = 'namespace' THEN len(tb.namespace) - len(att.target_path) + 1
              ELSE len(tb.namespace) + 1 END AS distance
  FROM tb JOIN att ON att.catalog = tb.catalog
  WHERE (att.target_type = 'table' AND att.target_path = list_concat(tb.namespace, [tb.name]))
     OR (att.target_type = 'namespace' AND len(att.target_path) > 0 AND len(att.target_path) <= len(tb.namespace)
         AND tb.namespace[1:len(att.target_path)] = att.target_path)
     OR att.target_type = 'catalog')
SELECT catalog, namespace, name, policy_type, policy_namespace, policy_name, CAST(distance AS INTEGER) AS distance
FROM cand
QUALIFY row_number() OVER (PARTITION BY catalog, namespace, name, policy_type
                           ORDER BY distance, policy_name, policy_namespace) = 1
"""

FOLDED_PROPERTIES = f"""
WITH c AS (SELECT DISTINCT ON (seq) * FROM property_commits WHERE entity_kind IN ('namespace', 'table')),
ch AS (
  SELECT entity_kind, catalog, {NS} AS namespace, name, seq, e.key AS k, e.value AS v, false AS removed
  FROM (SELECT *, UNNEST(map_entries({_map('updates')})) AS e FROM c)
  UNION ALL
  SELECT entity_kind, catalog, {NS}, name, seq, r, NULL, true
  FROM (SELECT *, UNNEST(CAST(json_transform(removals, '["VARCHAR"]') AS VARCHAR[])) AS r FROM c)),
win AS (SELECT entity_kind, catalog, namespace, name, k, arg_max(v, seq) AS v, arg_max(removed, seq) AS removed
        FROM ch GROUP BY ALL),
ns AS (SELECT DISTINCT 'namespace' AS entity_kind, catalog, {NS} AS namespace, CAST(NULL AS VARCHAR) AS name,
              properties FROM deploy_namespaces WHERE side = 'source'),
tb AS (SELECT 'table' AS entity_kind, catalog, namespace, name, properties FROM (
         SELECT *, count(*) OVER (PARTITION BY catalog, namespace, name) AS n FROM (
           SELECT DISTINCT catalog, {NS} AS namespace, name, metadata_location, etag, uuid, location, fields,
                  identifier_field_ids, properties FROM deploy_tables WHERE side = 'source')) WHERE n = 1),
start AS (SELECT entity_kind, catalog, namespace, name, coalesce({_map('properties')}, MAP {{}}) AS m
          FROM (SELECT * FROM ns UNION ALL SELECT * FROM tb)),
kv AS (
  SELECT s.entity_kind, s.catalog, s.namespace, s.name, e.key AS k, e.value AS v
  FROM (SELECT *, UNNEST(map_entries(m)) AS e FROM start) s
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.entity_kind = s.entity_kind AND w.catalog = s.catalog
                    AND w.namespace = s.namespace AND w.name IS NOT DISTINCT FROM s.name AND w.k = e.key)
  UNION ALL
  SELECT w.entity_kind, w.catalog, w.namespace, w.name, w.k, w.v FROM win w
  WHERE NOT w.removed AND EXISTS (SELECT 1 FROM start s WHERE w.entity_kind = s.entity_kind
                                  AND w.catalog = s.catalog AND w.namespace = s.namespace
                                  AND w.name IS NOT DISTINCT FROM s.name))
SELECT s.entity_kind, s.catalog, s.namespace, s.name,
       coalesce((SELECT map_from_entries(list({{'key': kv.k, 'value': kv.v}})) FROM kv
                 WHERE kv.entity_kind = s.entity_kind AND kv.catalog = s.catalog AND kv.namespace = s.namespace
                   AND kv.name IS NOT DISTINCT FROM s.name), MAP {{}}) AS properties
FROM start s
"""

WALKED_INVENTORY = f"""
WITH ns AS (SELECT catalog, {NS} AS namespace, bool_and(coalesce(tables_listed, false)) AS listed
            FROM deploy_namespaces WHERE side = 'source' GROUP BY ALL),
reached AS (SELECT * FROM ns WHERE NOT EXISTS (
              SELECT 1 FROM range(1, len(ns.namespace)) r(i)
              WHERE NOT EXISTS (SELECT 1 FROM ns a WHERE a.catalog = ns.catalog
                                AND a.namespace = ns.namespace[1:r.i]))),
tb AS (SELECT DISTINCT catalog, {NS} AS namespace, name FROM deploy_tables WHERE side = 'source')
SELECT 'namespace' AS kind, catalog, namespace, CAST(NULL AS VARCHAR) AS name FROM reached
UNION ALL
SELECT 'table', catalog, namespace, name FROM tb
WHERE len(namespace) = 0 OR EXISTS (SELECT 1 FROM reached r WHERE r.catalog = tb.catalog
                                    AND r.namespace = tb.namespace AND r.listed)
UNION ALL
SELECT 'failed_scope', catalog, namespace, NULL FROM reached WHERE NOT listed
"""

CANONICAL_CATALOGS = f"""
SELECT side, name, type, list_sort(map_entries({_map('properties')})) AS properties,
       json_transform(storage, '{_STORAGE_KEPT}') AS storage, json_transform(connection, '{_CONNECTION}') AS connection
FROM deploy_catalogs
"""

CLEAN_SOURCE_SNAPSHOT = f"""
SELECT 'source' AS side, * EXCLUDE (n) FROM (
  SELECT *, count(*) OVER (PARTITION BY catalog, namespace, name) AS n FROM (
    SELECT DISTINCT {_TABLE_COLUMNS.replace('catalog, ', 'catalog, ', 1)} FROM deploy_tables WHERE side = 'source'))
WHERE n = 1
"""

DROPPED_OPS_NAMESPACES = f"""
WITH roots AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces
               WHERE side = 'target' AND catalog = 'lake_staging' AND len({NS}) = 1
                 AND starts_with({NS}[1], 'ops_')),
inside AS (SELECT 1)
SELECT DISTINCT * FROM (
  SELECT 'namespace' AS kind, n.catalog, {_ns('n.namespace')} AS namespace, CAST(NULL AS VARCHAR) AS name
  FROM deploy_namespaces n JOIN roots r ON r.catalog = n.catalog
   AND len({_ns('n.namespace')}) >= 1 AND {_ns('n.namespace')}[1:1] = r.namespace WHERE n.side = 'target'
  UNION ALL
  SELECT 'table', t.catalog, {_ns('t.namespace')}, t.name FROM deploy_tables t JOIN roots r ON r.catalog = t.catalog
   AND len({_ns('t.namespace')}) >= 1 AND {_ns('t.namespace')}[1:1] = r.namespace WHERE t.side = 'target'
  UNION ALL
  SELECT 'view', v.catalog, {_ns('v.namespace')}, v.name FROM deploy_views v JOIN roots r ON r.catalog = v.catalog
   AND len({_ns('v.namespace')}) >= 1 AND {_ns('v.namespace')}[1:1] = r.namespace WHERE v.side = 'target')
"""

ORACLES.update({
    "applicable_policies": NEAREST_POLICY,
    "scan_inventory": WALKED_INVENTORY,
    "canonicalize_records": CANONICAL_CATALOGS,
    "load_snapshot": CLEAN_SOURCE_SNAPSHOT,
    "cascade_namespaces": DROPPED_OPS_NAMESPACES,
})


RAW_NAMESPACES_CLEANED = """
WITH s AS (SELECT file_name, line_no, value,
                  regexp_replace(value, '^[\\s\\pZ\\x{1c}-\\x{1f}\\x{85}\\x{0b}]+|[\\s\\pZ\\x{1c}-\\x{1f}\\x{85}\\x{0b}]+$',
                                 '', 'g') AS v
           FROM identifier_lines),
p AS (SELECT *, string_split(v, '.') AS parts FROM s)
SELECT file_name, line_no,
       CASE WHEN value IS NULL OR v = '' OR list_contains(parts, '') THEN NULL ELSE parts END AS namespace,
       (value IS NULL OR v = '' OR list_contains(parts, '')) AS rejected
FROM p
"""

ORACLES["normalize_identifiers"] = RAW_NAMESPACES_CLEANED

_CHANGED = "action IN ('CREATE', 'OVERWRITE', 'REMOVE')"
_NEW = "action IN ('CREATE', 'OVERWRITE')"
_PROPS = f"coalesce({_map('properties')}, MAP {{}})"
_SAME = lambda a, b, *cols: " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)

TARGET_AFTER_FULL_SYNC = f"""
WITH cats AS ({CATALOG_PLAN}), crs AS ({CATALOG_ROLE_PLAN}), cras AS ({CATALOG_ROLE_HOLDERS_PLAN}),
  grs AS ({GRANT_PLAN}), ras AS ({ROLE_ASSIGNMENT_PLAN}), nss AS ({NAMESPACE_SYNC_PLAN}), tbs AS ({TABLE_SYNC_PLAN}),
  prs AS ({ORACLES['sync_principals']}), prrs AS ({ORACLES['sync_principal_roles']}),
  bad_cat AS (SELECT name FROM cats WHERE {_CHANGED}), bad_role AS (SELECT catalog, name FROM crs WHERE {_CHANGED}),
  bad_pr AS (SELECT name FROM prs WHERE {_CHANGED}), bad_prr AS (SELECT name FROM prrs WHERE {_CHANGED}),
  ents AS (SELECT DISTINCT side, kind, catalog, name, {_PROPS} AS properties FROM access_entities),
  named AS (
    SELECT 'principal' AS kind, NULL AS catalog, name, action FROM prs UNION ALL
    SELECT 'principal_role', NULL, name, action FROM prrs UNION ALL
    SELECT 'catalog_role', catalog, name, action FROM crs),
  entities AS (
    SELECT e.kind, e.catalog, e.name, e.properties FROM ents e LEFT JOIN named p ON {_SAME('e', 'p', 'kind', 'catalog', 'name')}
    WHERE (side = 'source' AND {_NEW})
       OR (side = 'target' AND NOT coalesce({_CHANGED}, false)
           AND (e.catalog IS NULL OR e.catalog NOT IN (SELECT name FROM bad_cat)))),
  ra AS (
    SELECT principal, principal_role FROM ras WHERE {_NEW} UNION
    SELECT principal, principal_role FROM access_links l WHERE side = 'target' AND kind = 'principal_role'
      AND NOT EXISTS (SELECT 1 FROM ras p WHERE {_CHANGED} AND {_SAME('l', 'p', 'principal', 'principal_role')})
      AND NOT EXISTS (SELECT 1 FROM bad_pr b WHERE b.name = l.principal)
      AND NOT EXISTS (SELECT 1 FROM bad_prr b WHERE b.name = l.principal_role)),
  cra AS (
    SELECT catalog, catalog_role, principal_role FROM cras WHERE {_NEW} UNION
    SELECT catalog, catalog_role, principal_role FROM access_links l WHERE side = 'target' AND kind = 'catalog_role'
      AND NOT EXISTS (SELECT 1 FROM cras p WHERE {_CHANGED} AND {_SAME('l', 'p', 'catalog', 'catalog_role', 'principal_role')})
      AND NOT EXISTS (SELECT 1 FROM bad_cat b WHERE b.name = l.catalog)
      AND NOT EXISTS (SELECT 1 FROM bad_role b WHERE b.catalog = l.catalog AND b.name = l.catalog_role)
      AND NOT EXISTS (SELECT 1 FROM bad_prr b WHERE b.name = l.principal_role)),
  tg AS (SELECT DISTINCT catalog, catalog_role, type, {NS} AS namespace, object_name, privilege FROM access_grants
         WHERE side = 'target'),
  gr AS (
    SELECT catalog, catalog_role, type, namespace, object_name, privilege FROM grs WHERE {_NEW} UNION
    SELECT * FROM tg l WHERE NOT EXISTS (
      SELECT 1 FROM grs p
      WHERE {_CHANGED} AND {_SAME('l', 'p', 'catalog', 'catalog_role', 'type', 'namespace', 'object_name', 'privilege')})
      AND NOT EXISTS (SELECT 1 FROM bad_cat b WHERE b.name = l.catalog)
      AND NOT EXISTS (SELECT 1 FROM bad_role b WHERE b.catalog = l.catalog AND b.name = l.catalog_role)),
  nl AS (SELECT DISTINCT side, catalog, {NS} AS namespace, {_PROPS} AS properties FROM deploy_namespaces),
  removed AS (SELECT catalog, namespace FROM nss WHERE action = 'REMOVE'),
  ns AS (
    SELECT p.catalog, p.namespace,
           CASE WHEN action = 'OVERWRITE'
                THEN map_concat(t.properties, coalesce(p.properties, MAP {{}}))
                ELSE coalesce(p.properties, MAP {{}}) END AS properties
    FROM nss p LEFT JOIN nl t ON t.side = 'target' AND {_SAME('t', 'p', 'catalog', 'namespace')} WHERE {_NEW}
    UNION ALL
    SELECT catalog, namespace, properties FROM nl t WHERE side = 'target' AND catalog NOT IN (SELECT name FROM bad_cat)
      AND NOT EXISTS (SELECT 1 FROM nss p WHERE {_CHANGED} AND {_SAME('t', 'p', 'catalog', 'namespace')})
      AND NOT EXISTS (SELECT 1 FROM removed r
                      WHERE r.catalog = t.catalog AND t.namespace[1:len(r.namespace)] = r.namespace)),
  tl AS (SELECT DISTINCT side, catalog, {NS} AS namespace, name, metadata_location, {_PROPS} AS properties
         FROM deploy_tables),
  judged AS (SELECT t.*, c.action AS cat_action, p.action AS own_action FROM tl t
             LEFT JOIN cats c ON c.name = t.catalog LEFT JOIN tbs p ON {_SAME('t', 'p', 'catalog', 'namespace', 'name')}),
  tb AS (
    SELECT DISTINCT catalog, namespace, name, metadata_location, properties FROM judged t
    WHERE CASE
      WHEN side = 'source' THEN own_action IS NOT NULL AND (cat_action IN ('CREATE', 'OVERWRITE')
                                OR (cat_action = 'SKIP_NOT_MODIFIED' AND own_action IN ('CREATE', 'OVERWRITE')))
      WHEN cat_action = 'REMOVE' THEN false
      WHEN cat_action IN ('CREATE', 'OVERWRITE') THEN own_action IS NULL AND (
        len(namespace) = 0 OR EXISTS (SELECT 1 FROM ns WHERE ns.catalog = t.catalog AND ns.namespace = t.namespace))
      ELSE (cat_action IS NULL OR own_action IS NULL OR own_action = 'SKIP_NOT_MODIFIED')
        AND NOT EXISTS (SELECT 1 FROM removed r
                        WHERE r.catalog = t.catalog AND t.namespace[1:len(r.namespace)] = r.namespace) END)
SELECT 'catalog' AS kind, NULL AS catalog, NULL AS namespace, d.name, NULL AS role, NULL AS type, NULL AS privilege,
       NULL AS metadata_location, {_PROPS} AS properties
FROM (SELECT DISTINCT side, name, properties FROM deploy_catalogs) d LEFT JOIN cats c ON c.name = d.name
WHERE CASE WHEN side = 'source' THEN {_NEW} ELSE NOT {_CHANGED} END
UNION ALL SELECT kind, catalog, NULL, name, NULL, NULL, NULL, NULL, properties FROM entities
  WHERE NOT (kind = 'catalog_role' AND name = 'catalog_admin')
UNION ALL SELECT 'role_assignment', NULL, NULL, principal, principal_role, NULL, NULL, NULL, NULL FROM ra
UNION ALL SELECT 'catalog_role_assignment', catalog, NULL, catalog_role, principal_role, NULL, NULL, NULL, NULL FROM cra
  WHERE catalog_role IS DISTINCT FROM 'catalog_admin'
UNION ALL SELECT 'grant', catalog, namespace, object_name, catalog_role, type, privilege, NULL, NULL FROM gr
  WHERE catalog_role <> 'catalog_admin'
UNION ALL SELECT 'namespace', catalog, namespace, NULL, NULL, NULL, NULL, NULL, properties FROM ns
UNION ALL SELECT 'table', catalog, namespace, name, NULL, NULL, NULL, metadata_location, properties FROM tb
"""

ORACLES["sync_all_state"] = TARGET_AFTER_FULL_SYNC
