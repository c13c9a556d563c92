"""DuckDB reference query for the expected output of the CSV export."""

from catalogflow.plans.sql_parts import expand_template

_MONTH_SUFFIX = "strftime(strptime(snapshot_month, '%Y%m'), '%b-%Y')"
_OUTPUT_COLUMNS = [
    "dbms",
    "category_label",
    "multi_model_info",
    "has_company",
    "github_repo_link",
    "developer",
    "score",
    "overall_rank",
    "initial_release_recalc",
]

CATALOGUE_CSV_EXPORT = f"""
SELECT entry_id, snapshot_month, 'Score_' || {_MONTH_SUFFIX} AS score_heading, 'Rank_' || {_MONTH_SUFFIX} AS rank_heading,
       {expand_template("nullif(@, '') AS @", _OUTPUT_COLUMNS)}
FROM labelled_catalogue"""
