"""DuckDB reference queries for the final outputs of the ranking and info record streams."""

from catalogflow.plans.sql_parts import CURRENT_LABELS, code, with_name_key

STREAM_CURRENT_CATALOGUE = f"""
SELECT dbms, min(r.snapshot_month) OVER (PARTITION BY dbms) AS first_month, r.snapshot_month AS last_month, r.score,
       r.overall_rank, has_github_repo, has_company, github_repo_link
FROM {with_name_key("ranking_rows")} r LEFT JOIN {CURRENT_LABELS} USING (dbms)
QUALIFY row_number() OVER (PARTITION BY dbms ORDER BY r.snapshot_month DESC, row_id DESC) = 1"""

STREAM_RANKING_INFO_JOIN = """
SELECT row_id, record_id, r.snapshot_month, dbms, score, developer, license, current_release,
       timezone('UTC', greatest(r.crawled_at, i.crawled_at)) AS ready_at
FROM ranking_rows r JOIN info_records i ON i.snapshot_month = r.snapshot_month AND i.system_name = r.dbms"""

STREAM_LICENSE_CHANGES = f"""
SELECT record_id, system_name, timezone('UTC', crawled_at) AS changed_at,
       lag(new_code) OVER (PARTITION BY system_name ORDER BY crawled_at, record_id) AS old_code, new_code
FROM (SELECT *, {code("license", "open source", "commercial")} AS new_code FROM info_records WHERE license IS NOT NULL)
QUALIFY old_code <> new_code"""
