"""What the cutover checks return, as DuckDB statements over the raw listings."""

from lakesync.jobs.expected_sql import NS

_SAME_KEY = "{0}.catalog = o.catalog AND {0}.namespace = o.namespace AND {0}.name = o.name"


def _prop(column: str, key: str) -> str:
    return f"json_extract_string({column}, '$.\"{key}\"')"


_REACHED = f"""
  reached AS (
    SELECT DISTINCT p.side, p.principal, g.catalog, g.type, {NS.replace('namespace', 'g.namespace')} AS namespace,
           g.object_name, g.privilege
    FROM access_links p
    JOIN access_links r ON r.side = p.side AND r.kind = 'catalog_role' AND r.principal_role = p.principal_role
    JOIN access_grants g ON g.side = p.side AND g.catalog = r.catalog AND g.catalog_role = r.catalog_role
    WHERE p.kind = 'principal_role' AND p.principal IS NOT NULL)"""

ACCESS_ON_ONE_SIDE = f"""
WITH {_REACHED}
SELECT principal, catalog, type, namespace, object_name, privilege,
       CASE WHEN any_value(side) = 'source' THEN 'lost' ELSE 'gained' END AS change
FROM reached GROUP BY principal, catalog, type, namespace, object_name, privilege HAVING count(*) = 1
"""

_RELATIONS = f"""
  objects AS (SELECT DISTINCT side, catalog, {NS} AS namespace, name FROM
              (SELECT side, catalog, namespace, name FROM deploy_tables
               UNION ALL SELECT side, catalog, namespace, name FROM deploy_views)),
  statements AS (
    SELECT side, catalog, {NS} AS namespace, name, json_extract_string(r, '$.sql') AS sql
    FROM (SELECT *, unnest(CAST(representations AS JSON[])) AS r FROM deploy_views)),
  relations AS (
    SELECT DISTINCT side, catalog, namespace, name,
           trim(regexp_extract(sql, '(?s)^.*?FROM (.*?)( WHERE | -- |\\z)', 1), ' ') AS relation
    FROM statements WHERE contains(sql, 'FROM '))"""

_FITS = """o.side = r.side AND CASE WHEN contains(r.relation, '.')
  THEN array_to_string(list_concat([o.catalog], o.namespace, [o.name]), '.') = r.relation
  ELSE o.catalog = r.catalog AND o.namespace = r.namespace AND o.name = r.relation END"""

RELATIONS_MISSING = f"""
WITH {_RELATIONS}
SELECT side, catalog, namespace, name, relation FROM relations r
WHERE relation <> '' AND NOT EXISTS (SELECT 1 FROM objects o WHERE {_FITS})
"""

TABLES_WITH_SEVERAL_POINTERS = """
WITH several AS (
    SELECT uuid, count(DISTINCT (side, catalog, namespace, name)) AS registrations,
           count(DISTINCT metadata_location) AS pointers FROM deploy_tables GROUP BY uuid),
  keys AS (SELECT DISTINCT uuid, catalog, namespace, name FROM deploy_tables WHERE side = 'source')
SELECT s.uuid, registrations, pointers, count(DISTINCT c.seq) AS commits, max(c.ts) AS last_commit
FROM several s LEFT JOIN keys k ON k.uuid = s.uuid
LEFT JOIN property_commits c ON c.entity_kind = 'table' AND c.catalog = k.catalog AND c.namespace = k.namespace
  AND c.name = k.name
WHERE registrations > 1 AND pointers > 1 GROUP BY s.uuid, registrations, pointers
"""

_BASE = _prop("{}.properties", "default-base-location")

CATALOG_AND_VIEW_FAULTS = f"""
WITH c AS (
    SELECT s.name, t.name IS NULL AS gone, s.type IS DISTINCT FROM t.type AS a,
           {_BASE.format('s')} IS DISTINCT FROM {_BASE.format('t')} AS b,
           json_extract_string(t.storage, '$.allowed_locations[0]') IS DISTINCT FROM {_BASE.format('s')} AS d
    FROM (FROM deploy_catalogs WHERE side = 'source') s
    LEFT JOIN (FROM deploy_catalogs WHERE side = 'target') t ON t.name = s.name),
  v AS (
    SELECT s.catalog, {NS.replace('namespace', 's.namespace')} AS namespace, s.name, t.name IS NULL AS gone,
           s.location IS DISTINCT FROM t.location AS a, s.properties AS sp, t.properties AS tp
    FROM (FROM deploy_views WHERE side = 'source') s
    LEFT JOIN (FROM deploy_views WHERE side = 'target') t
      ON t.catalog = s.catalog AND t.namespace = s.namespace AND t.name = s.name),
  p AS (SELECT *, unnest(json_keys(sp)) AS k FROM v WHERE NOT gone)
SELECT 'catalog' AS kind, NULL AS catalog, NULL AS namespace, name, 'missing' AS "check" FROM c WHERE gone
UNION SELECT 'catalog', NULL, NULL, name, 'type' FROM c WHERE NOT gone AND a
UNION SELECT 'catalog', NULL, NULL, name, 'base_location' FROM c WHERE NOT gone AND b
UNION SELECT 'catalog', NULL, NULL, name, 'allowed_location' FROM c WHERE NOT gone AND d
UNION SELECT 'view', catalog, namespace, name, 'missing' FROM v WHERE gone
UNION SELECT 'view', catalog, namespace, name, 'location' FROM v WHERE NOT gone AND a
UNION SELECT 'view', catalog, namespace, name, 'property:' || k FROM p
WHERE starts_with(k, 'InitialAttribute_')
  AND json_extract_string(sp, '$."' || k || '"') IS DISTINCT FROM json_extract_string(tp, '$."' || k || '"')
"""

REQUESTS_WHILE_MARKED = f"""
WITH tables AS (
    SELECT catalog, {NS} AS namespace, name, any_value({_prop('properties', 'pii')}) AS listed
    FROM (SELECT DISTINCT * FROM deploy_tables WHERE side = 'source') GROUP BY ALL HAVING count(*) = 1),
  requests AS (
    SELECT DISTINCT ON (request_id) request_id, ts, operation, catalog, {NS} AS namespace, name FROM request_log
    WHERE operation IN ('fetch_table', 'update_table') AND name IS NOT NULL AND status < 400),
  marks AS (
    SELECT DISTINCT catalog, {NS} AS namespace, name, ts, seq, list_contains(CAST(removals AS VARCHAR[]), 'pii') AS off,
           {_prop('updates', 'pii')} AS value
    FROM property_commits WHERE entity_kind = 'table'
      AND (list_contains(json_keys(updates), 'pii') OR list_contains(CAST(removals AS VARCHAR[]), 'pii'))),
  judged AS (
    SELECT r.request_id, any_value(r.catalog) AS catalog, any_value(r.namespace) AS namespace, any_value(r.name) AS name,
           any_value(r.ts) AS ts, any_value(r.operation) AS operation,
           CASE WHEN count(m.seq) = 0 THEN any_value(t.listed)
                ELSE arg_max(CASE WHEN m.off THEN 'off' ELSE coalesce(m.value, 'off') END, m.seq) END AS mark
    FROM requests r JOIN tables t USING (catalog, namespace, name)
    LEFT JOIN marks m ON m.catalog = r.catalog AND m.namespace = r.namespace AND m.name = r.name AND m.ts <= r.ts
    GROUP BY r.request_id)
SELECT catalog, namespace, name, count(*) FILTER (operation = 'fetch_table') AS reads,
       count(*) FILTER (operation = 'update_table') AS writes, min(ts) AS first_at, max(ts) AS last_at
FROM judged WHERE mark = 'true' GROUP BY catalog, namespace, name
"""

_LISTINGS = f"""
  whole AS (SELECT taken_at, delivered_at FROM source_listings GROUP BY ALL HAVING bool_and(complete)),
  times AS (SELECT taken_at, max(delivered_at) AS delivered_at, row_number() OVER (ORDER BY taken_at) AS n
            FROM whole GROUP BY taken_at),
  listed AS (SELECT DISTINCT n, t.taken_at, catalog, {NS} AS namespace, name, metadata_location
             FROM source_listings JOIN times t USING (taken_at, delivered_at))"""

POINTER_PERIODS = f"""
WITH {_LISTINGS},
  starts AS (
    SELECT * FROM listed a WHERE NOT EXISTS (
      SELECT 1 FROM listed b WHERE b.n = a.n - 1 AND b.catalog = a.catalog AND b.namespace = a.namespace
        AND b.name = a.name AND b.metadata_location = a.metadata_location)),
  ends AS (
    SELECT s.*, (SELECT min(t.n) FROM times t WHERE t.n > s.n AND NOT EXISTS (
      SELECT 1 FROM listed b WHERE b.n = t.n AND b.catalog = s.catalog AND b.namespace = s.namespace
        AND b.name = s.name AND b.metadata_location = s.metadata_location)) AS stop FROM starts s)
SELECT e.catalog, e.namespace, e.name, e.metadata_location, e.taken_at AS valid_from, t.taken_at AS valid_to,
       CASE WHEN stop IS NULL THEN NULL WHEN l.n IS NULL THEN 'vanished' ELSE 'changed' END AS ended_by
FROM ends e LEFT JOIN times t ON t.n = e.stop
LEFT JOIN listed l ON l.n = e.stop AND l.catalog = e.catalog AND l.namespace = e.namespace AND l.name = e.name
"""

COPIES_BEHIND = f"""
WITH {_LISTINGS},
  final AS (SELECT l.* FROM listed l WHERE n = (SELECT max(n) FROM times)),
  failed AS (SELECT DISTINCT catalog, {NS} AS namespace FROM deploy_namespaces WHERE side = 'target' AND NOT tables_listed),
  copies AS (SELECT catalog, {NS} AS namespace, name, min(metadata_location) AS copy,
                    count(DISTINCT metadata_location) AS several
             FROM deploy_tables WHERE side = 'target' GROUP BY ALL),
  found AS (
    SELECT f.catalog, f.namespace, f.name, c.copy, c.several, x.catalog IS NOT NULL AS unlisted,
           (SELECT max(l.n) FROM listed l WHERE l.catalog = f.catalog AND l.namespace = f.namespace AND l.name = f.name
              AND l.metadata_location = c.copy) AS held,
           (SELECT min(l.taken_at) FROM listed l
            WHERE l.catalog = f.catalog AND l.namespace = f.namespace AND l.name = f.name) AS appeared
    FROM final f LEFT JOIN copies c USING (catalog, namespace, name) LEFT JOIN failed x USING (catalog, namespace)),
  judged AS (
    SELECT *, CASE WHEN unlisted THEN 'unknown' WHEN copy IS NULL THEN 'missing' WHEN several > 1 OR held IS NULL THEN 'unknown'
                   WHEN held = (SELECT max(n) FROM times) THEN 'current' ELSE 'behind' END AS status FROM found)
SELECT catalog, namespace, name, status,
       CASE status WHEN 'missing' THEN appeared WHEN 'behind' THEN (SELECT taken_at FROM times WHERE n = held + 1) END
         AS stale_since,
       CASE status WHEN 'current' THEN 0 WHEN 'behind' THEN (
         SELECT count(DISTINCT metadata_location) FROM listed l WHERE l.n > held AND l.catalog = j.catalog
           AND l.namespace = j.namespace AND l.name = j.name) END AS changes
FROM judged j
"""


def _strategy(name: str, both: str, target_only: str) -> str:
    return f"""
  SELECT '{name}' AS strategy, k.kind, k.catalog, CASE
      WHEN k.guard IS NOT NULL THEN k.guard
      WHEN k.s AND k.t AND NOT coalesce(c.s AND (NOT c.t OR '{both}' = 'OVERWRITE'), false) THEN '{both}'
      WHEN k.s THEN 'CREATE' ELSE '{target_only}' END AS action
  FROM keys k LEFT JOIN cats c ON c.name = k.catalog
  WHERE k.catalog IS NULL
     OR (c.s AND CASE WHEN NOT c.t OR '{both}' = 'OVERWRITE' THEN k.s
                      ELSE NOT EXISTS (SELECT 1 FROM spaces r WHERE NOT r.s AND r.catalog = k.catalog
                                       AND len(r.namespace) < len(k.path)
                                       AND k.path[1:len(r.namespace)] = r.namespace) END)"""


ACTIONS_PER_STRATEGY = f"""
WITH cats AS (SELECT name, bool_or(side = 'source') AS s, bool_or(side = 'target') AS t FROM deploy_catalogs GROUP BY name),
  spaces AS (SELECT catalog, {NS} AS namespace, bool_or(side = 'source') AS s, bool_or(side = 'target') AS t
             FROM deploy_namespaces GROUP BY ALL),
  different AS (SELECT DISTINCT catalog, namespace, name FROM (SELECT DISTINCT * FROM deploy_tables)
                GROUP BY side, catalog, namespace, name HAVING count(*) > 1),
  unlisted AS (SELECT catalog, namespace FROM deploy_namespaces WHERE NOT tables_listed),
  keys AS (
    SELECT kind, catalog, NULL::VARCHAR[] AS path, bool_or(side = 'source') AS s, bool_or(side = 'target') AS t,
           CASE WHEN name = CASE kind WHEN 'principal' THEN 'root' WHEN 'principal_role' THEN 'service_admin'
                            ELSE 'catalog_admin' END
                  OR bool_or(coalesce(list_contains(json_keys(properties), 'IS_OMNIPOTENT_PRINCIPAL'), false))
                THEN CASE kind WHEN 'principal_role' THEN 'SKIP' ELSE 'SKIP_AND_SKIP_CHILDREN' END END AS guard
    FROM access_entities GROUP BY kind, catalog, name
    UNION ALL SELECT 'catalog', NULL, NULL, s, t, NULL FROM cats
    UNION ALL SELECT 'namespace', catalog, namespace, s, t, NULL FROM spaces
    UNION ALL
    SELECT 'table', catalog, list_append(any_value({NS}), name), bool_or(side = 'source'), bool_or(side = 'target'), NULL
    FROM deploy_tables t ANTI JOIN different USING (catalog, namespace, name) ANTI JOIN unlisted USING (catalog, namespace)
    GROUP BY catalog, namespace, name)
SELECT strategy, kind, catalog, action, count(*) AS n FROM (
  {_strategy('CREATE_ONLY', 'SKIP', 'SKIP_AND_SKIP_CHILDREN')} UNION ALL
  {_strategy('CREATE_AND_OVERWRITE', 'OVERWRITE', 'SKIP_AND_SKIP_CHILDREN')} UNION ALL
  {_strategy('REPLICATE', 'OVERWRITE', 'REMOVE')})
GROUP BY ALL
"""

MOVED_TABLES = f"""
SELECT catalog, {NS} AS namespace, name,
       CASE WHEN NOT ok THEN 'failed_to_register' WHEN name LIKE '%\\_hist' ESCAPE '\\' THEN 'failed_to_delete'
            ELSE 'migrated' END AS status,
       CASE WHEN ok THEN location END AS metadata_location
FROM (
  SELECT s.catalog, s.namespace, s.name, any_value(s.metadata_location) AS location,
         count(*) = 1 AND json_array_length(s.namespace) BETWEEN 1 AND 3 AND NOT bool_or(EXISTS (
           SELECT 1 FROM deploy_tables t WHERE t.side = 'target' AND t.catalog = s.catalog AND t.namespace = s.namespace
             AND t.name = s.name)) AS ok
  FROM (SELECT DISTINCT * FROM deploy_tables WHERE side = 'source') s GROUP BY s.catalog, s.namespace, s.name)
"""

USES_PER_TABLE = f"""
WITH {_RELATIONS},
  tables AS (SELECT DISTINCT side, catalog, {NS} AS namespace, name FROM deploy_tables WHERE side = 'source'),
  requests AS (SELECT DISTINCT ON (request_id) operation, ts, catalog, {NS} AS namespace, name FROM request_log
               WHERE status < 400 AND operation IN ('fetch_table', 'update_table')),
  commits AS (SELECT seq, max(ts) AS ts, catalog, {NS} AS namespace, name FROM property_commits
              WHERE entity_kind = 'table' GROUP BY seq, catalog, namespace, name)
SELECT o.catalog, o.namespace, o.name,
  (SELECT count(*) FROM requests q WHERE operation = 'fetch_table' AND {_SAME_KEY.format('q')}) AS reads,
  (SELECT count(*) FROM requests q WHERE operation = 'update_table' AND {_SAME_KEY.format('q')}) AS writes,
  (SELECT count(*) FROM commits q WHERE {_SAME_KEY.format('q')}) AS commits,
  (SELECT count(DISTINCT (r.catalog, r.namespace, r.name)) FROM relations r
   WHERE ((contains(relation, '.') AND relation = array_to_string(list_concat([o.catalog], o.namespace, [o.name]), '.'))
     OR (NOT contains(relation, '.') AND r.catalog = o.catalog AND r.namespace = o.namespace AND r.relation = o.name))
     AND r.side = 'source') AS views,
  greatest((SELECT max(ts) FROM requests q WHERE {_SAME_KEY.format('q')}),
           (SELECT max(ts) FROM commits q WHERE {_SAME_KEY.format('q')})) AS last_used
FROM tables o
"""

CATALOGS_READY = f"""
WITH drift AS ({ACCESS_ON_ONE_SIDE}), broken AS ({RELATIONS_MISSING}),
  unlisted AS (SELECT DISTINCT catalog, namespace FROM deploy_namespaces WHERE NOT tables_listed),
  judged AS (SELECT catalog, namespace, name,
                    list_sort(list(DISTINCT metadata_location) FILTER (side = 'source')) AS s,
                    list_sort(list(DISTINCT metadata_location) FILTER (side = 'target')) AS t
             FROM deploy_tables ANTI JOIN unlisted USING (catalog, namespace) GROUP BY ALL),
  lone AS (SELECT 'namespace' AS kind, catalog FROM deploy_namespaces GROUP BY catalog, namespace HAVING NOT bool_or(side = 'target')
           UNION ALL
           SELECT 'view', catalog FROM deploy_views GROUP BY catalog, namespace, name HAVING NOT bool_or(side = 'target')),
  counts AS (
    SELECT c.name AS catalog, bool_or(c.side = 'target') AS on_target,
      (SELECT count(*) FROM lone l WHERE kind = 'namespace' AND l.catalog = c.name) AS missing_namespaces,
      (SELECT count(*) FROM unlisted l WHERE l.catalog = c.name) AS unlisted_namespaces,
      (SELECT count(*) FROM judged l WHERE l.catalog = c.name AND s IS NOT NULL AND t IS NULL) AS missing_tables,
      (SELECT count(*) FROM judged l WHERE l.catalog = c.name AND s <> t) AS outdated_tables,
      (SELECT count(*) FROM lone l WHERE kind = 'view' AND l.catalog = c.name) AS missing_views,
      (SELECT count(DISTINCT (namespace, name)) FROM broken l WHERE side = 'target' AND l.catalog = c.name) AS broken_views,
      (SELECT count(*) FROM drift l WHERE change = 'lost' AND l.catalog = c.name) AS lost_access
    FROM deploy_catalogs c GROUP BY c.name HAVING bool_or(c.side = 'source'))
SELECT *, on_target AND missing_namespaces + unlisted_namespaces + missing_tables + outdated_tables + missing_views
          + broken_views + lost_access = 0 AS ready FROM counts
"""

READERS_OF_MARKED_TABLES = f"""
WITH {_REACHED},
  marked AS (SELECT DISTINCT catalog, {NS} AS namespace, name FROM deploy_tables
             WHERE side = 'source' AND {_prop('properties', 'pii')} = 'true'),
  readers AS (
    SELECT m.catalog, m.namespace, m.name, r.principal, r.type FROM marked m
    JOIN reached r ON r.side = 'source' AND r.privilege = 'TABLE_READ_DATA' AND r.catalog = m.catalog AND (
      r.type = 'catalog'
      OR (r.type = 'namespace' AND len(r.namespace) > 0 AND r.namespace = m.namespace[1:len(r.namespace)])
      OR (r.type = 'table' AND r.namespace = m.namespace AND r.object_name = m.name)))
SELECT m.catalog, m.namespace, m.name, count(DISTINCT principal) AS readers,
       count(DISTINCT principal) FILTER (type = 'catalog') AS by_catalog,
       count(DISTINCT principal) FILTER (type = 'namespace') AS by_namespace,
       count(DISTINCT principal) FILTER (type = 'table') AS by_table
FROM marked m LEFT JOIN readers r ON r.catalog = m.catalog AND r.namespace = m.namespace AND r.name = m.name
GROUP BY m.catalog, m.namespace, m.name
"""
