"""DuckDB SQL queries that define the results of the trend reports."""

from catalogflow.columns import TECHNOLOGY_COLUMNS
from catalogflow.plans.sql_parts import (
    SYSTEM_INFO,
    RANKED,
    RANKED_PER_LIST,
    RECALCULATED,
    expand_template,
    items,
    latest_per_key,
    month_index,
    name_key,
    shift,
)
from catalogflow.plans.taxonomy_sql import classification_ctes

_SYSTEM_INFO_WITH_SCORES = f"""(
    SELECT i.*, score FROM {SYSTEM_INFO} i JOIN {latest_per_key("ranking_rows", "snapshot_month, dbms", "row_id")} r
    ON r.snapshot_month = i.snapshot_month AND r.dbms = i.system_name)"""

CATEGORY_SHARE_TREND = f"""
WITH {classification_ctes()},
totals AS (
    SELECT snapshot_month, coalesce(category_label, '(none)') AS category_label, count(*) AS system_count,
           sum(coalesce(score, 0)) AS total_score
    FROM {RANKED} JOIN classified USING (row_id) GROUP BY ALL),
shares AS (
    SELECT *, total_score / nullif(sum(total_score) OVER (PARTITION BY snapshot_month), 0) AS score_share FROM totals)
SELECT n.*, o.score_share AS previous_share
FROM shares n LEFT JOIN shares o
  ON o.category_label = n.category_label AND o.snapshot_month = {shift("n.snapshot_month", -1)}"""

MODEL_PAIRS = f"""
WITH {classification_ctes()},
offers AS (SELECT snapshot_month, row_id, unnest(flagged) AS model FROM {RANKED} JOIN classified USING (row_id)),
counted AS (SELECT *, count(*) OVER (PARTITION BY snapshot_month, model) AS systems FROM offers)
SELECT a.snapshot_month, a.model AS label_a, b.model AS label_b, count(*) AS both_count, a.systems AS a_count,
       b.systems AS b_count, count(*) / (a.systems + b.systems - count(*)) AS overlap_share
FROM counted a JOIN counted b ON b.row_id = a.row_id AND a.model < b.model
GROUP BY a.snapshot_month, a.model, b.model, a.systems, b.systems"""

OPEN_SOURCE_SHARE = f"""
WITH systems AS (SELECT *, lower(license) AS terms FROM {_SYSTEM_INFO_WITH_SCORES})
SELECT snapshot_month, is_total,
       if(is_total, '(all)', coalesce(primary_database_model, '(none)')) AS primary_database_model,
       count(*) AS system_count, count(*) FILTER (terms = 'open source') AS open_count,
       count(*) FILTER (terms = 'commercial') AS commercial_count,
       coalesce(sum(score) FILTER (terms = 'open source'), 0)
           / nullif(sum(score) FILTER (terms IN ('open source', 'commercial')), 0) AS open_score_share
FROM (SELECT *, unnest([false, true]) AS is_total FROM systems) GROUP BY ALL"""

RELEASE_COHORTS = f"""
SELECT snapshot_month, initial_release_recalc AS release_year, count(*) AS system_count,
       count(*) FILTER (license_recalc = 'Y') AS open_count,
       count(*) FILTER (cloud_based_only_recalc = 'Y') AS cloud_only_count,
       count(current_release_recalc) AS dated_count,
       count(*) FILTER (snapshot_month[:4]::INT - current_release_recalc IN (0, 1)) AS recent_count
FROM (SELECT snapshot_month, {RECALCULATED} FROM {SYSTEM_INFO})
WHERE initial_release_recalc IS NOT NULL GROUP BY ALL"""

TOP_MOVERS = f"""
WITH lines AS {RANKED_PER_LIST},
moves AS (
    SELECT n.snapshot_month, n.ranking_id, n.dbms, round(n.score - o.score, 2) AS score_change,
           if(score_change > 0, 'up', 'down') AS direction
    FROM lines n JOIN lines o
      ON o.dbms = n.dbms AND o.ranking_id = n.ranking_id AND o.snapshot_month = {shift("n.snapshot_month", -1)})
SELECT snapshot_month, ranking_id, direction, (row_number() OVER by_size)::INT AS place, dbms, score_change
FROM moves WHERE score_change <> 0
WINDOW by_size AS (PARTITION BY snapshot_month, ranking_id, direction ORDER BY abs(score_change) DESC, dbms)
QUALIFY place <= 3"""

_MENTIONS = f"""
SELECT DISTINCT snapshot_month, system_name, '@' AS column_name, unnest({items("@")}) AS item FROM systems"""

TECHNOLOGY_SUPPORT = f"""
WITH systems AS {SYSTEM_INFO},
mentions AS ({expand_template(_MENTIONS, TECHNOLOGY_COLUMNS, " UNION ALL ")}),
totals AS (SELECT snapshot_month, column_name, count(DISTINCT system_name) AS total FROM mentions GROUP BY ALL)
SELECT snapshot_month, column_name, item, count(*) AS system_count, count(*) / max(total) AS system_share
FROM mentions JOIN totals USING (snapshot_month, column_name) GROUP BY ALL"""

DEVELOPER_PORTFOLIO = f"""
SELECT snapshot_month, {name_key("lower(developer)")} AS developer_key, count(*) AS system_count,
       sum(coalesce(score, 0)) AS total_score, count(DISTINCT primary_database_model) AS model_count,
       first(system_name ORDER BY score DESC NULLS LAST, system_name) AS top_system
FROM {_SYSTEM_INFO_WITH_SCORES} WHERE developer_key IS NOT NULL GROUP BY ALL"""

SCORE_FORECAST = f"""
WITH points AS (SELECT dbms, score, {month_index()} AS x FROM {RANKED} WHERE score IS NOT NULL)
SELECT dbms, count(*)::INT AS point_count, regr_slope(score, x) AS slope,
       avg(score) + regr_slope(score, x) * ((SELECT max({month_index()}) + 1 FROM ranking_rows) - avg(x)) AS forecast
FROM points GROUP BY dbms HAVING count(*) >= 3"""
