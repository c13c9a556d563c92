"""DuckDB reference query for the final output of the fetch health stream."""

from catalogflow.plans.sql_parts import FETCH_VERDICT

STREAM_FETCH_HEALTH = f"""
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start, count(*) AS fetch_count,
       count(*) FILTER (verdict = 'no_response') AS no_response,
       count(*) FILTER (verdict = 'challenge') AS challenged,
       count(*) FILTER (verdict = 'usable') AS usable,
       count(*) FILTER (verdict IN ('bad_status', 'too_short')) AS other_failures
FROM (SELECT DISTINCT fetch_id, fetched_at, {FETCH_VERDICT} AS verdict FROM info_pages) GROUP BY ALL"""
