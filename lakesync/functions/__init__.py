"""Column expressions shared by the operators; all run inside the JVM."""

from lakesync.functions.columns import (
    canonical, dotted, full_match, has_map, is_prefix, java_trim, map_has_key, parent_path,
    strip_fields,
    path_prefixes, strip_whitespace, validate_regex,
)
