"""DuckDB SQL equivalents of the history jobs with their default settings."""

from catalogflow.plans.sql_parts import (
    SYSTEM_INFO,
    RANKED,
    expand_template,
    with_name_key,
    month_index,
    shift,
)

MONTH_STAMPED_HISTORY = f"""
SELECT dbms,
       max(score) FILTER (snapshot_month = '202606') AS score_jun_2026,
       max(overall_rank) FILTER (snapshot_month = '202606') AS rank_jun_2026,
       max(score) FILTER (snapshot_month = '202605') AS score_may_2026,
       max(overall_rank) FILTER (snapshot_month = '202605') AS rank_may_2026,
       max(score) FILTER (snapshot_month = '202506') AS score_jun_2025,
       max(overall_rank) FILTER (snapshot_month = '202506') AS rank_jun_2025
FROM {RANKED} WHERE snapshot_month IN ('202606', '202605', '202506') GROUP BY dbms"""

LATEST_INFO = f"""
SELECT system_name, record_id, snapshot_month, developer, current_release, license, cloud_based_only,
       count(*) OVER (PARTITION BY system_name) AS record_count
FROM {with_name_key("info_records", "system_name")}
QUALIFY row_number() OVER (PARTITION BY system_name ORDER BY snapshot_month DESC, record_id DESC) = 1"""

_TRACKED_COLUMNS = ["developer", "license", "current_release", "cloud_based_only"]

INFO_HISTORY = f"""
WITH starts AS (
    FROM {SYSTEM_INFO} WINDOW timeline AS (PARTITION BY system_name ORDER BY snapshot_month)
    QUALIFY row_number() OVER timeline = 1 OR {expand_template("@ IS DISTINCT FROM lag(@) OVER timeline", _TRACKED_COLUMNS, " OR ")})
SELECT system_name, (row_number() OVER timeline)::INT AS version_no, snapshot_month AS valid_from,
       lead(snapshot_month) OVER timeline AS valid_to, {expand_template("@", _TRACKED_COLUMNS)}
FROM starts WINDOW timeline AS (PARTITION BY system_name ORDER BY snapshot_month)"""

SNAPSHOT_CHANGES = f"""
SELECT snapshot_month, dbms,
       CASE WHEN o.row_id IS NULL THEN 'entered' WHEN n.row_id IS NULL THEN 'dropped'
            WHEN n.database_model IS DISTINCT FROM o.database_model
              OR n.dbms_insitelink IS DISTINCT FROM o.dbms_insitelink THEN 'changed' END AS change_kind,
       o.database_model AS old_model, n.database_model AS new_model,
       o.dbms_insitelink AS old_link, n.dbms_insitelink AS new_link
FROM {RANKED} n
FULL JOIN (SELECT * REPLACE ({shift("snapshot_month", 1)} AS snapshot_month) FROM {RANKED}) o
USING (snapshot_month, dbms)
WHERE change_kind IS NOT NULL AND snapshot_month IN (SELECT snapshot_month FROM ranking_rows)
  AND {shift("snapshot_month", -1)} IN (SELECT snapshot_month FROM ranking_rows)"""

LISTING_SPELLS = f"""
SELECT dbms, min(snapshot_month) AS first_month, max(snapshot_month) AS last_month,
       count(DISTINCT snapshot_month)::INT AS month_count, max(score) AS peak_score,
       max(snapshot_month) = (SELECT max(snapshot_month) FROM ranking_rows) AS ongoing
FROM (SELECT *, {month_index()} - dense_rank() OVER (PARTITION BY dbms ORDER BY snapshot_month) AS spell
      FROM {with_name_key("ranking_rows")})
GROUP BY dbms, spell"""

# DuckDB's levenshtein counts bytes, so first map each distinct character in a pair to a single ASCII character.
_NORMALIZED_NAME = """array_to_string(list_transform(string_split(lower(@), ''),
                                               lambda letter: chr(list_position(letters, letter))), '')"""

RENAME_CANDIDATES = f"""
WITH listed AS (SELECT snapshot_month, ranking_id, dbms FROM {with_name_key("ranking_rows")}),
listed_before AS (SELECT {shift("snapshot_month", 1)} AS snapshot_month, ranking_id, dbms FROM listed),
pairs AS (
    SELECT snapshot_month, ranking_id, o.dbms AS old_name, n.dbms AS new_name,
           list_distinct(string_split(lower(o.dbms) || lower(n.dbms), '')) AS letters
    FROM (FROM listed_before EXCEPT FROM listed) o JOIN (FROM listed EXCEPT FROM listed_before) n
    USING (snapshot_month, ranking_id))
SELECT * EXCLUDE (letters), levenshtein({expand_template(_NORMALIZED_NAME, ["old_name", "new_name"])})::INT AS distance
FROM pairs WHERE distance <= 2"""

SYSTEM_IDENTITIES = f"""
WITH RECURSIVE ranked AS {with_name_key("ranking_rows")},
links AS (SELECT DISTINCT dbms, dbms_insitelink FROM ranked),
reached AS (
    SELECT dbms, dbms AS other FROM links
    UNION
    SELECT r.dbms, b.dbms FROM reached r JOIN links a ON a.dbms = r.other JOIN links b USING (dbms_insitelink)),
members AS (SELECT dbms, min(other) AS group_key, count(*) AS name_count FROM reached GROUP BY dbms),
current_names AS (
    SELECT group_key, last(dbms ORDER BY snapshot_month, row_id) AS current_name
    FROM ranked JOIN members USING (dbms) GROUP BY group_key)
FROM members JOIN current_names USING (group_key)"""
