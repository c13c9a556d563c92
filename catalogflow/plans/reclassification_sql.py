"""DuckDB reference query for the changes produced by reclassifying the ranking history."""

from catalogflow.plans.taxonomy_sql import classification_ctes


def reclassification_changes(edited_table: str) -> str:
    """Build a query for rows classified differently by category_labels and `edited_table`, evaluated per month."""
    month_subquery = "(FROM ranking_rows WHERE snapshot_month = month)"

    def classify_sql(taxonomy_table: str) -> str:
        return f"""(FROM (SELECT DISTINCT snapshot_month AS month FROM ranking_rows),
            LATERAL (WITH {classification_ctes(month_subquery, taxonomy_table)} FROM classified))"""

    return f"""
SELECT row_id, snapshot_month, dbms, o.category_label AS old_label, n.category_label AS new_label,
       o.multi_model_info AS old_models, n.multi_model_info AS new_models,
       list_sort(list_filter(n.flagged, lambda label: label NOT IN o.flagged)) AS flags_gained,
       list_sort(list_filter(o.flagged, lambda label: label NOT IN n.flagged)) AS flags_lost
FROM ranking_rows JOIN {classify_sql("category_labels")} o USING (row_id) JOIN {classify_sql(edited_table)} n USING (row_id)
WHERE old_label IS DISTINCT FROM new_label OR old_models IS DISTINCT FROM new_models
   OR len(flags_gained) + len(flags_lost) > 0"""
