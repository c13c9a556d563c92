"""DuckDB reference queries for the catalogue refresh jobs with their default settings."""

from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER
from catalogflow.functions.months import month_before
from catalogflow.plans.defaults import RUN_MONTH
from catalogflow.plans.enrichment_sql import ENRICH_SNAPSHOT
from catalogflow.plans.sql_parts import (
    LABELLED,
    LEGACY,
    RANKED,
    expand_template,
    fused,
    name_key,
)
from catalogflow.plans.taxonomy_sql import classification_ctes

_LAST_MONTH = month_before(RUN_MONTH)
_COLUMNS_BEFORE_SCORE = [
    "category_label",
    "multi_model_info",
    "dbms_insitelink",
    "has_github_repo",
    "has_company",
    "github_repo_link",
]
_COLUMNS_AFTER_RANK = [
    "org_name",
    "repo_name",
    "developer",
    "initial_release_recalc",
    "current_release_recalc",
    "open_source_license",
    "license_info",
    "cloud_based_only_recalc",
]
_FUSED = fused("n.@::VARCHAR", "o.@", CATALOGUE_CONFLICT_MARKER) + " AS @"

_MERGE_CTES = f"""{classification_ctes(f"(FROM ranking_rows WHERE snapshot_month = '{RUN_MONTH}')")},
automerged AS (
    SELECT row_id, record_id, c.category_label, c.multi_model_info, {name_key("n.dbms")} AS dbms, n.dbms_insitelink,
           has_github_repo, has_company, github_repo_link, n.score, n.overall_rank, org_name, repo_name,
           coalesce(n.developer, o.developer) AS developer, n.initial_release_recalc, n.current_release_recalc,
           license_recalc AS open_source_license, n.license_info, n.cloud_based_only_recalc, flagged
    FROM ({ENRICH_SNAPSHOT}) n JOIN classified c USING (row_id)
    LEFT JOIN (FROM {LABELLED} WHERE snapshot_month = '{_LAST_MONTH}') o ON o.dbms = {name_key("n.dbms")}),
last_labelled AS (FROM labelled_catalogue WHERE snapshot_month = '{_LAST_MONTH}')"""

AUTOMERGE = f"WITH {_MERGE_CTES} FROM automerged"

_FUSION_CTES = f"""{_MERGE_CTES},
old_flags AS (
    UNPIVOT (SELECT entry_id, COLUMNS('^flag_') FROM last_labelled) ON COLUMNS('^flag_') INTO NAME flag VALUE cell),
pairs AS (
    SELECT row_id, record_id, entry_id, n.dbms, {expand_template(_FUSED, _COLUMNS_BEFORE_SCORE)}, n.score, n.overall_rank,
           {expand_template(_FUSED, _COLUMNS_AFTER_RANK)}, flagged
    FROM automerged n LEFT JOIN last_labelled o ON o.dbms = n.dbms),
new_flags AS (
    SELECT p.* EXCLUDE (flagged), label_no, t.category_label AS label,
           if(t.category_label IN flagged, '1', '0') AS new_cell,
           'flag_' || translate(lower(t.category_label), ' -', '__') AS flag
    FROM pairs p, taxonomy t)"""

REFRESH_CATALOGUE = f"""
WITH {_FUSION_CTES}
SELECT n.* EXCLUDE (label_no, label, new_cell, flag),
       list({fused("new_cell", "cell", CATALOGUE_CONFLICT_MARKER)} ORDER BY label_no) AS flags
FROM new_flags n LEFT JOIN old_flags o ON o.entry_id = n.entry_id AND o.flag = n.flag
GROUP BY ALL"""

REFRESH_FLAG_CONFLICTS = f"""
WITH {_FUSION_CTES}
SELECT dbms, label AS category_label, new_cell::INT AS new_flag, cell AS old_cell, count(*) AS row_count
FROM new_flags JOIN old_flags USING (entry_id, flag) WHERE new_cell <> cell GROUP BY dbms, label, new_cell, cell"""

_COLUMN_SUMMARY = """
SELECT '@' AS column_name, count(*) FILTER (n.@::VARCHAR = o.@) AS agreeing,
       count(*) FILTER (n.@::VARCHAR <> o.@) AS conflicting,
       count(*) FILTER (n.@ IS NOT NULL AND o.@ IS NULL) AS new_only,
       count(*) FILTER (n.@ IS NULL AND o.@ IS NOT NULL) AS old_only,
       count(*) FILTER (n.@ IS NULL AND o.@ IS NULL) AS both_null
FROM automerged n JOIN last_labelled o ON o.dbms = n.dbms"""

REFRESH_CONFLICT_SUMMARY = f"WITH {_MERGE_CTES} {expand_template(_COLUMN_SUMMARY, _COLUMNS_BEFORE_SCORE + _COLUMNS_AFTER_RANK, ' UNION ALL ')}"

LEGACY_MIGRATION = f"""
WITH earliest AS (FROM ranking_rows WHERE snapshot_month = (SELECT min(snapshot_month) FROM ranking_rows)),
{classification_ctes("earliest")}
SELECT row_id, category_label, c.multi_model_info, {name_key("n.dbms")} AS dbms, dbms_insitelink,
       is_open_source AS has_github_repo, has_company, github_repo_link, n.score, n.overall_rank, org_name, repo_name,
       flagged
FROM earliest n JOIN classified c USING (row_id) LEFT JOIN {LEGACY} o ON o.system_name = {name_key("n.dbms")}"""

CATALOGUE_BACKFILL = f"""
WITH RECURSIVE ranked AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_month) AS step FROM {RANKED}),
versions AS (
    SELECT step, snapshot_month, dbms, n.score, dbms_insitelink, is_open_source AS has_github_repo, has_company,
           github_repo_link
    FROM ranked n LEFT JOIN {LEGACY} o ON o.system_name = n.dbms WHERE step = 1
    UNION ALL
    SELECT n.step, n.snapshot_month, n.dbms, n.score, {fused("n.dbms_insitelink", "o.dbms_insitelink", CATALOGUE_CONFLICT_MARKER)},
           has_github_repo, has_company, github_repo_link
    FROM ranked n LEFT JOIN versions o ON o.dbms = n.dbms
    WHERE n.step = (SELECT max(step) + 1 FROM versions))
SELECT * EXCLUDE (step) FROM versions"""
