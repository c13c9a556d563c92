"""DuckDB SQL equivalents of the crawl jobs."""

from catalogflow.plans.sql_parts import FETCH_VERDICT, expand_template, shift

PAGE_VALIDITY = expand_template(
    f"""SELECT '@' AS page_kind, fetch_id, url, length(html)::INT AS html_length, {FETCH_VERDICT} AS verdict
        FROM @_pages""",
    ["ranking", "info"],
    " UNION ",
)

PENDING_FETCH_BATCHES = """
WITH queue AS (
    SELECT snapshot_month, dbms, dbms_insitelink AS url,
           row_number() OVER (PARTITION BY snapshot_month ORDER BY min(row_id)) AS queue_no
    FROM ranking_rows r
    WHERE dbms IS NOT NULL AND dbms_insitelink IS NOT NULL
      AND NOT EXISTS (FROM info_records i WHERE i.snapshot_month = r.snapshot_month AND i.system_name = r.dbms)
    GROUP BY snapshot_month, dbms, dbms_insitelink)
SELECT *, (queue_no - 1) // 20 + 1 AS batch_no,
       (SELECT count(DISTINCT fetch_id) FROM info_pages p
        WHERE p.snapshot_month = q.snapshot_month AND p.url = q.url) AS attempts
FROM queue q"""

CRAWL_COVERAGE = f"""
WITH verdicts AS (SELECT DISTINCT snapshot_month, url AS dbms_insitelink, {FETCH_VERDICT} AS verdict FROM info_pages),
systems AS (
    SELECT snapshot_month, dbms, max(score) AS score, count(verdict) AS fetched,
           count(*) FILTER (verdict = 'usable') AS usable
    FROM ranking_rows LEFT JOIN verdicts USING (snapshot_month, dbms_insitelink)
    WHERE dbms IS NOT NULL AND dbms_insitelink IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN EXISTS (FROM info_records i WHERE i.snapshot_month = s.snapshot_month AND system_name = dbms)
                   THEN 'stored' WHEN usable > 0 THEN 'usable' WHEN fetched > 0 THEN 'failing'
                   ELSE 'not_fetched' END AS progress
    FROM systems s)
SELECT snapshot_month, progress, count(*) AS system_count, coalesce(sum(score), 0) AS total_score
FROM judged GROUP BY ALL"""

FETCH_RETRY_RUNS = f"""
WITH fetches AS (
    SELECT DISTINCT fetch_id, snapshot_month, url, fetched_at, {FETCH_VERDICT} = 'usable' AS usable FROM info_pages),
numbered AS (
    SELECT *, 1 + count(*) FILTER (usable) OVER (PARTITION BY snapshot_month, url ORDER BY fetched_at, fetch_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_no
    FROM fetches)
SELECT snapshot_month, url, run_no, count(*) AS attempts, timezone('UTC', min(fetched_at)) AS started_at,
       timezone('UTC', max(fetched_at)) AS ended_at, bool_or(usable) AS succeeded
FROM numbered GROUP BY ALL"""

_MONTHLY_TABLES = [
    "ranking_pages",
    "info_pages",
    "ranking_rows",
    "info_records",
    "labelled_catalogue",
]

MONTH_READINESS = f"""
WITH seen AS ({expand_template("SELECT strptime(snapshot_month, '%Y%m') AS first_day FROM @", _MONTHLY_TABLES, " UNION ")}),
days AS (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day FROM seen),
months AS (SELECT strftime(first_day, '%Y%m') AS m, strftime(first_day, '%b-%Y') AS month_stamp FROM days)
SELECT m AS snapshot_month, {shift("m", -1)} AS last_month, {shift("m", 1)} AS next_month, month_stamp,
       (SELECT count(DISTINCT fetch_id) FROM ranking_pages t WHERE t.snapshot_month = m) AS ranking_fetches,
       (SELECT count(DISTINCT fetch_id) FROM info_pages t WHERE t.snapshot_month = m) AS info_fetches,
       (SELECT count(*) FROM ranking_rows t WHERE t.snapshot_month = m) AS ranking_count,
       (SELECT count(*) FROM info_records t WHERE t.snapshot_month = m) AS info_count,
       (SELECT count(*) FROM labelled_catalogue t WHERE t.snapshot_month = m) AS labelled_count,
       m IN (SELECT snapshot_month FROM ranking_rows) AND m IN (SELECT snapshot_month FROM info_records)
           AND {shift("m", -1)} IN (SELECT snapshot_month FROM labelled_catalogue) AS merge_ready
FROM months"""
