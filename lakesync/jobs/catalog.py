"""Named jobs for the command line: job name -> function of (spark, base_dir)."""

from __future__ import annotations

from lakesync.jobs import audit, changes, cutover, diffs, migration, structure, sync, usage

JOBS = {
    "diff_replicate": diffs.diff_replicate,
    "diff_summary": diffs.diff_summary,
    "diff_create_only": diffs.diff_create_only,
    "diff_create_and_overwrite": diffs.diff_create_and_overwrite,
    "diff_edges": diffs.diff_edges,
    "detect_unchanged": diffs.detect_unchanged,
    "changed_since": diffs.changed_since,
    "canonicalize_records": diffs.canonicalize_catalogs,
    "apply_diff": diffs.apply_table_diff,
    "load_snapshot": diffs.load_snapshot,
    "tree_relations": structure.tree_relations,
    "prune_subtrees": structure.prune_subtrees,
    "cascade_namespaces": structure.cascade_namespaces,
    "cascade_catalogs": structure.cascade_catalogs,
    "list_children": structure.list_children,
    "missing_namespaces": structure.missing_namespaces,
    "order_changes": structure.order_changes,
    "inventory_rollup": structure.inventory_rollup,
    "scan_inventory": structure.scan_inventory,
    "select_tables": audit.select_tables,
    "dry_run": audit.dry_run,
    "scope_catalogs": audit.scope_catalogs,
    "protect_entities": audit.protect_entities,
    "validate_entities": audit.validate_entities,
    "validate_grants": audit.validate_grants,
    "read_identifier_list": audit.read_identifier_list,
    "normalize_identifiers": audit.normalize_identifiers,
    "project_properties": audit.project_properties,
    "audit_locations": audit.audit_locations,
    "redact_secrets": audit.redact_secrets,
    "verify_inventory": audit.verify_inventory,
    "property_drift": audit.property_drift,
    "stale_version_tags": audit.stale_version_tags,
    "latest_version_state": audit.latest_version_state,
    "version_state_csv": audit.version_state_csv,
    "lookup_entities": audit.lookup_entities,
    "dangling_links": audit.dangling_links,
    "orphan_grants": audit.orphan_grants,
    "resolve_access": audit.resolve_access,
    "applicable_policies": audit.applicable_policies,
    "read_entities": audit.read_entities,
    "apply_commits": changes.apply_commits,
    "commit_history": changes.commit_history,
    "generate_commits": changes.generate_commits,
    "create_entities": changes.create_entities,
    "update_versioned": changes.update_versioned,
    "delete_entities": changes.delete_entities,
    "revoke_grants": changes.revoke_grants,
    "change_assignments": changes.change_assignments,
    "attach_policies": changes.attach_policies,
    "provision_access": changes.provision_access,
    "hottest_tables": usage.hottest_tables,
    "access_histogram": usage.access_histogram,
    "latency_report": usage.latency_report,
    "latency_report_approx": usage.latency_report_approx,
    "daily_active_tables_approx": usage.daily_active_tables_approx,
    "sample_skewed": usage.sample_skewed,
    "split_weighted": usage.split_weighted,
    "sync_catalogs": sync.sync_catalogs,
    "sync_principal_roles": sync.sync_principal_roles,
    "sync_principals": sync.sync_principals,
    "sync_role_assignments": sync.sync_role_assignments,
    "sync_namespaces": sync.sync_namespaces,
    "sync_catalog_roles": sync.sync_catalog_roles,
    "sync_catalog_role_assignments": sync.sync_catalog_role_assignments,
    "sync_grants": sync.sync_grants,
    "sync_tables": sync.sync_tables,
    "sync_all": sync.sync_all,
    "sync_all_state": sync.sync_all_state,
    "compare_strategies": sync.compare_strategies,
    "migrate_deployment": migration.migrate_deployment,
    "access_drift": cutover.access_drift,
    "broken_views": cutover.broken_views,
    "diverged_tables": cutover.diverged_tables,
    "verify_catalogs_views": cutover.verify_catalogs_views,
    "sensitive_access": cutover.sensitive_access,
    "listing_history": cutover.listing_history,
    "backup_lag": cutover.backup_lag,
    "table_usage": cutover.table_usage,
    "cutover_report": cutover.cutover_report,
    "migrate_views": cutover.migrate_views,
    "register_tables": migration.register_tables_job,
    "migrate_tables": migration.migrate_tables,
    "migration_summary": migration.migration_summary,
    "write_identifier_lists": migration.write_identifier_lists_job,
}
