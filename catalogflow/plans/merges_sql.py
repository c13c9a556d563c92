"""DuckDB SQL equivalents of the join, merge and fusion jobs with their default settings."""

from catalogflow.columns import ATTRIBUTE_COLUMNS
from catalogflow.functions.conflicts import DEFAULT_CONFLICT_MARKER
from catalogflow.plans.sql_parts import (
    expand_template,
    fused,
    latest_per_key,
    shift,
    trim,
)

_FUSED = fused("n.@", "o.@", DEFAULT_CONFLICT_MARKER) + " AS @"

JOIN_CHOSEN_COLUMNS = """
SELECT dbms AS system_key, row_id, snapshot_month, r.score, legacy_id, category, is_open_source
FROM ranking_rows r LEFT JOIN legacy_catalogue ON dbms IS NOT DISTINCT FROM system_name"""

MERGE_BY_RULES = f"""
SELECT snapshot_month AS built_month, dbms, row_id, n.score AS points, NULL::VARCHAR AS page_link,
       coalesce(n.overall_rank, o.overall_rank) AS overall_rank, is_open_source AS has_repo,
       NULL::VARCHAR AS mascot, dbms_insitelink
FROM ranking_rows n LEFT JOIN {latest_per_key("legacy_catalogue", trim("system_name"), "legacy_id")} o
  ON {trim("dbms")} IS NOT DISTINCT FROM {trim("system_name")}"""

_OUTPUT_COLUMNS = [
    "description",
    "developer",
    "current_release",
    "license",
    "cloud_based_only",
    "supported_programming_languages",
]

FUSE_INFO_MONTHS = f"""
SELECT n.record_id, o.record_id AS old_record_id, n.snapshot_month, n.system_name, {expand_template(_FUSED, _OUTPUT_COLUMNS)},
       {expand_template("if(n.@ <> o.@, 1, 0)", ATTRIBUTE_COLUMNS, " + ")} AS conflict_count,
       {expand_template("if(n.@ IS NULL AND o.@ IS NOT NULL, 1, 0)", ATTRIBUTE_COLUMNS, " + ")} AS filled_count
FROM info_records n LEFT JOIN info_records o
  ON o.system_name = n.system_name AND o.snapshot_month = {shift("n.snapshot_month", -1)}"""

FUSE_TWO_KEYS = f"""
SELECT dbms AS system_key, entry_id, legacy_id, category_label,
       {expand_template(_FUSED, ["has_company", "github_repo_link", "org_name", "repo_name"])}, is_open_source
FROM labelled_catalogue n LEFT JOIN legacy_catalogue o ON dbms IS NOT DISTINCT FROM system_name"""
