"""DuckDB SQL equivalents of the enrichment jobs."""

from catalogflow.plans.sql_parts import (
    RECALCULATED,
    items,
    with_name_key,
    month_index,
    name_key,
)

RANKING_INFO_JOIN = """
SELECT dbms, row_id, record_id, r.snapshot_month, ranking_id, database_model, multi_model_info, dbms_insitelink,
       overall_rank, score, description, developer, initial_release, current_release, license, license_info,
       cloud_based_only
FROM ranking_rows r LEFT JOIN info_records i ON i.snapshot_month = r.snapshot_month AND i.system_name = r.dbms"""

ENRICH_SNAPSHOT = f"""
SELECT row_id, record_id, snapshot_month, dbms, database_model, multi_model_info, dbms_insitelink, overall_rank,
       score, developer, license_info, {RECALCULATED}
FROM ({RANKING_INFO_JOIN})"""

RECALC_USER_RULES = f"""
SELECT record_id, developer AS developer_recalc,
       CASE contains(lower(license), 'open source') WHEN true THEN 'Y' WHEN false THEN 'N' END AS license_recalc,
       CASE WHEN supported_programming_languages IS NOT NULL
            THEN list_unique({items("supported_programming_languages")})::INT
       END AS supported_programming_languages_recalc
FROM info_records"""

RANKING_INFO_AS_OF = f"""
SELECT row_id, r.snapshot_month, record_id, i.snapshot_month AS info_month,
       {month_index("r.snapshot_month")} - {month_index("i.snapshot_month")} AS age_months,
       developer, license, current_release
FROM ranking_rows r LEFT JOIN {with_name_key("info_records", "system_name")} i
  ON i.system_name = {name_key("r.dbms")} AND i.snapshot_month <= r.snapshot_month
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY i.snapshot_month DESC, record_id DESC) = 1"""
