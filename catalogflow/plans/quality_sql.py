"""DuckDB reference queries for the data quality checks."""

from catalogflow.columns import ATTRIBUTE_COLUMNS
from catalogflow.plans.sql_parts import (
    RANKED_PER_LIST,
    WHITESPACE_CHARS,
    expand_template,
    items,
    name_key,
    shift,
    trim,
)

_INTEGER_COLUMNS = ["overall_rank", "initial_release_recalc", "current_release_recalc"]
_INTEGER_CAST = r"""CASE WHEN regexp_full_match(@_text, '[+-]?[0-9]+(\.0*)?')
    THEN TRY_CAST(split_part(@_text, '.', 1) AS BIGINT) END"""

LABELLED_INTEGER_CAST = f"""
WITH texts AS (SELECT entry_id, {expand_template(trim("@") + " AS @_text", _INTEGER_COLUMNS)} FROM labelled_catalogue),
numbers AS (SELECT *, {expand_template(_INTEGER_CAST + " AS @", _INTEGER_COLUMNS)} FROM texts)
SELECT entry_id, {expand_template("@", _INTEGER_COLUMNS)},
       flatten([{expand_template("if(@ IS NULL AND @_text <> '', ['@'], [])", _INTEGER_COLUMNS)}]) AS bad_columns
FROM numbers"""

LEGACY_FLAG_CHECK = f"""
WITH flags AS (FROM legacy_catalogue UNPIVOT INCLUDE NULLS (stored_flag FOR flag_column IN (COLUMNS('^flag_')))),
named AS (
    SELECT *, list_transform({items("category")}, lambda item: 'flag_' || translate(lower(item), ' -', '__')) AS flags
    FROM flags)
SELECT legacy_id, flag_column, system_name, stored_flag, list_contains(flags, flag_column)::INT AS expected_flag
FROM named WHERE stored_flag IS DISTINCT FROM expected_flag"""

DUPLICATE_KEY_REPORT = f"""
WITH spelled AS (
    SELECT 'ranking_rows' AS source_table, snapshot_month, dbms AS spelling, row_id AS id FROM ranking_rows
    UNION ALL SELECT 'info_records', snapshot_month, system_name, record_id FROM info_records
    UNION ALL SELECT 'labelled_catalogue', snapshot_month, dbms, entry_id FROM labelled_catalogue)
SELECT source_table, snapshot_month, {name_key("spelling")} AS name_key, count(*) AS row_count,
       count(DISTINCT spelling) AS spellings, max(id) AS winning_id
FROM spelled WHERE name_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

RANK_ORDER_CHECK = """
SELECT r.row_id, r.snapshot_month, r.ranking_id, r.score, r.overall_rank, min(b.overall_rank) AS best_rank_below
FROM ranking_rows r JOIN ranking_rows b
  ON b.snapshot_month = r.snapshot_month AND b.ranking_id = r.ranking_id AND b.score < r.score
GROUP BY ALL HAVING r.overall_rank >= min(b.overall_rank)"""

PRINTED_HISTORY_CHECK = f"""
WITH lines AS {RANKED_PER_LIST}
SELECT n.row_id, o.row_id AS previous_row_id, o.overall_rank AS stored_rank, o.score AS stored_score,
       coalesce(n.rank_last_month <> o.overall_rank, false) AS rank_differs,
       coalesce(abs(n.score - o.score - n.score_change_month) > 0.005, false) AS score_differs
FROM lines n JOIN lines o
  ON o.dbms = n.dbms AND o.ranking_id = n.ranking_id AND o.snapshot_month = {shift("n.snapshot_month", -1)}
WHERE rank_differs OR score_differs"""

REPO_LINK_CHECK = f"""
WITH links AS (
    SELECT *, coalesce({trim("github_repo_link")}, '') AS link, link IN ('', '-') AS is_absent,
           regexp_full_match(link, '[^/{WHITESPACE_CHARS}]+/[^/{WHITESPACE_CHARS}]+') AS well_formed,
           if(well_formed, split_part(link, '/', 1), NULL) AS link_org,
           if(well_formed, split_part(link, '/', 2), NULL) AS link_repo
    FROM labelled_catalogue)
SELECT entry_id,
       CASE WHEN is_absent AND has_github_repo = 'Y' THEN 'missing_link'
            WHEN NOT is_absent AND NOT well_formed THEN 'malformed_link'
            WHEN well_formed AND has_github_repo = 'N' THEN 'unexpected_link'
            WHEN well_formed AND (org_name IS DISTINCT FROM link_org OR repo_name IS DISTINCT FROM link_repo)
            THEN 'names_differ' END AS problem,
       link_org, link_repo
FROM links WHERE problem IS NOT NULL"""

_FILL_RATE = f"""
SELECT snapshot_month, '@' AS column_name, count(*) AS record_count,
       count(*) FILTER ({trim("@")} <> '') AS filled_count, filled_count / record_count AS fill_rate,
       max(length(@))::INT AS max_length
FROM info_records GROUP BY snapshot_month"""

ATTRIBUTE_FILL_RATES = f"""
WITH rates AS ({expand_template(_FILL_RATE, ATTRIBUTE_COLUMNS, " UNION ALL ")})
SELECT n.* EXCLUDE (max_length), o.fill_rate AS previous_fill_rate, n.max_length
FROM rates n LEFT JOIN rates o
  ON o.column_name = n.column_name AND o.snapshot_month = {shift("n.snapshot_month", -1)}"""
