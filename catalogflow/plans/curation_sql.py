"""DuckDB SQL equivalents of the curation jobs with their default settings."""

from catalogflow.columns import EDITABLE_COLUMNS, MANUAL_COLUMNS
from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER
from catalogflow.functions.months import month_before
from catalogflow.plans.defaults import RUN_MONTH
from catalogflow.plans.history_sql import SYSTEM_IDENTITIES
from catalogflow.plans.sql_parts import (
    CURRENT_LABELS,
    LABELLED,
    RANKED,
    WHITESPACE_CHARS,
    expand_template,
    with_name_key,
    shift,
    trim,
)
from catalogflow.plans.taxonomy_sql import classification_ctes

_CONFLICT_CELLS = f"""(
    FROM (UNPIVOT labelled_catalogue ON COLUMNS(* EXCLUDE (entry_id)) INTO NAME column_name VALUE cell)
    WHERE contains(cell, '{CATALOGUE_CONFLICT_MARKER}'))"""

CONFLICT_WORKLIST = f"""
SELECT entry_id, column_name, snapshot_month, dbms, string_split(cell, '{CATALOGUE_CONFLICT_MARKER}') AS candidates,
       list_unique(candidates)::INT AS distinct_candidates
FROM {_CONFLICT_CELLS} JOIN labelled_catalogue USING (entry_id)"""


def _piece(position: int) -> str:
    return f"if(contains(@, '{CATALOGUE_CONFLICT_MARKER}'), nullif(string_split(@, '{CATALOGUE_CONFLICT_MARKER}')[{position}], ''), @) AS @"


CONFLICT_RESOLUTION = f"""
SELECT entry_id, {expand_template(_piece(1), ["dbms"])}, {expand_template(_piece(-1), ["category_label", "developer"])},
       {expand_template(_piece(1), ["current_release_recalc", "open_source_license", "license_info"])},
       coalesce(cells, 0)::INT AS resolved_cells
FROM labelled_catalogue
LEFT JOIN (SELECT entry_id, count(*) AS cells FROM {_CONFLICT_CELLS} GROUP BY entry_id) USING (entry_id)"""

_EDITS = f"""
SELECT n.snapshot_month, n.dbms, '@' AS column_name, o.@ AS old_value, n.@ AS new_value,
       CASE WHEN o.@ IS NULL THEN 'set' WHEN n.@ IS NULL THEN 'cleared' ELSE 'changed' END AS edit_kind
FROM versions n JOIN versions o ON o.dbms = n.dbms AND o.snapshot_month = {shift("n.snapshot_month", -1)}
WHERE n.@ IS DISTINCT FROM o.@"""

LABELLED_VERSION_DIFF = f"WITH versions AS {LABELLED} {expand_template(_EDITS, EDITABLE_COLUMNS, ' UNION ALL ')}"

LOST_LABELS = f"""
WITH ranked AS (
    SELECT dbms, dbms_insitelink, {shift("snapshot_month", -1)} AS month_before FROM {with_name_key("ranking_rows")})
SELECT snapshot_month, dbms, has_github_repo, github_repo_link,
       (SELECT min(r.dbms) FROM ranked r
        WHERE month_before = l.snapshot_month AND r.dbms_insitelink = l.dbms_insitelink) AS successor
FROM {LABELLED} l
WHERE coalesce({expand_template("@", MANUAL_COLUMNS)}) IS NOT NULL
  AND {shift("snapshot_month", 1)} IN (SELECT snapshot_month FROM ranking_rows)
  AND NOT EXISTS (FROM ranked r WHERE month_before = l.snapshot_month AND r.dbms = l.dbms)"""

LABEL_RECOVERY = f"""
WITH donors AS (
    SELECT dbms, snapshot_month AS recovered_from, {expand_template("@", MANUAL_COLUMNS)}, entry_id AS id
    FROM {with_name_key("labelled_catalogue")} WHERE snapshot_month < '{month_before(RUN_MONTH)}'
    UNION ALL
    SELECT system_name, 'legacy', is_open_source, {expand_template("@", MANUAL_COLUMNS[1:])}, legacy_id
    FROM {with_name_key("legacy_catalogue", "system_name")})
SELECT * EXCLUDE (id) FROM donors
WHERE has_github_repo IS NOT NULL
  AND dbms IN (SELECT dbms FROM {RANKED} WHERE snapshot_month = '{RUN_MONTH}')
  AND dbms NOT IN (SELECT dbms FROM {LABELLED}
                   WHERE snapshot_month = '{month_before(RUN_MONTH)}' AND has_github_repo IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY dbms ORDER BY recovered_from = 'legacy', recovered_from DESC, id DESC) = 1"""

LABEL_TRANSFER = f"""
WITH identities AS ({SYSTEM_IDENTITIES}),
labelled AS (FROM {with_name_key("labelled_catalogue")} WHERE has_github_repo IS NOT NULL)
SELECT n.dbms, l.dbms AS former_name, snapshot_month AS labelled_in, {expand_template("@", MANUAL_COLUMNS)}
FROM identities n JOIN identities o USING (group_key) JOIN labelled l ON l.dbms = o.dbms
WHERE n.dbms IN (SELECT dbms FROM {RANKED} WHERE snapshot_month = '{RUN_MONTH}')
  AND n.dbms NOT IN (SELECT dbms FROM labelled)
QUALIFY row_number() OVER (PARTITION BY n.dbms ORDER BY snapshot_month DESC, entry_id DESC) = 1"""

LABELLING_QUEUE = f"""
WITH waiting AS (
    SELECT dbms, CASE WHEN entry_id IS NULL THEN 'new' WHEN has_github_repo IS NULL THEN 'unlabelled'
                      WHEN has_company IS NULL THEN 'no_company' END AS reason, r.score
    FROM (FROM {RANKED} WHERE snapshot_month = (SELECT max(snapshot_month) FROM ranking_rows)) r
    LEFT JOIN (FROM {LABELLED} WHERE snapshot_month = (SELECT max(snapshot_month) FROM labelled_catalogue))
    USING (dbms))
SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, dbms) AS queue_no FROM waiting WHERE reason IS NOT NULL"""

TOP_HALF_PER_CATEGORY = f"""
WITH {classification_ctes()}
SELECT snapshot_month, dbms, category_label, score,
       row_number() OVER (PARTITION BY snapshot_month, category_label ORDER BY score DESC, dbms) AS place,
       count(*) OVER (PARTITION BY snapshot_month, category_label) AS category_size
FROM {RANKED} JOIN classified USING (row_id)
WHERE category_label IS NOT NULL AND score IS NOT NULL
QUALIFY place <= (category_size + 1) // 2"""

OPEN_SOURCE_REPO_LIST = f"""
WITH links AS (SELECT *, lower({trim("github_repo_link")}) AS link FROM {CURRENT_LABELS}),
repositories AS (
    SELECT split_part(link, '/', 1) AS org_name, split_part(link, '/', 2) AS repo_name,
           list(dbms ORDER BY dbms) AS systems, count(*) FILTER (has_company[1] IN ('Y', 'y')) > 0 AS with_company,
           max(snapshot_month) AS last_month
    FROM links WHERE has_github_repo[1] IN ('Y', 'y') AND regexp_full_match(link, '[^/{WHITESPACE_CHARS}]+/[^/{WHITESPACE_CHARS}]+')
    GROUP BY link)
SELECT *, count(*) OVER (PARTITION BY org_name) AS org_repo_count FROM repositories"""

SYSTEM_EDITIONS = f"""
SELECT n.dbms, b.dbms AS base_name, has_company, github_repo_link, count(*) OVER (PARTITION BY n.dbms) AS base_count
FROM (SELECT DISTINCT dbms FROM {with_name_key("ranking_rows")}) n
JOIN {CURRENT_LABELS} b ON contains(' ' || n.dbms || ' ', ' ' || b.dbms || ' ') AND n.dbms <> b.dbms
QUALIFY row_number() OVER (PARTITION BY n.dbms ORDER BY length(b.dbms) DESC, b.dbms DESC) = 1"""
