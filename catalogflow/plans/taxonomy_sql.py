"""DuckDB reference queries for the expected output of the taxonomy jobs."""

from catalogflow.plans.sql_parts import expand_template, items, trim

_MODEL_COLUMNS = ["database_model", "multi_model_info"]


def taxonomy_ctes(
    rankings: str = "ranking_rows", stored: str = "category_labels"
) -> str:
    """Build CTEs ending in `taxonomy`: the stored taxonomy, updated from the rankings."""
    return f"""
labels AS (SELECT unnest({items("database_model")}) AS category_label FROM {rankings} EXCEPT SELECT 'Multi-model'),
model_names AS (SELECT DISTINCT unnest({items("multi_model_info")}) AS model FROM {rankings}),
matches AS (
    SELECT category_label, (SELECT max(model) FROM model_names WHERE starts_with(model, category_label)) AS found
    FROM labels),
stored_lines AS (SELECT category_label, nullif(category_name, '') AS stored_name, line_no FROM {stored}),
used AS (
    SELECT category_label, coalesce(found, stored_name) AS category_name,
           CASE WHEN found IS NOT NULL THEN 'matched' WHEN stored_name IS NOT NULL THEN 'default' ELSE 'unnamed' END
               AS origin
    FROM matches LEFT JOIN stored_lines USING (category_label)),
kept AS (
    SELECT category_label, stored_name AS category_name, 'kept' AS origin, line_no FROM stored_lines s
    WHERE NOT EXISTS (FROM used u WHERE u.category_label = s.category_label OR u.category_name = s.stored_name)
    QUALIFY stored_name IS NULL OR line_no = min(line_no) OVER (PARTITION BY stored_name)),
taxonomy AS (
    SELECT category_label, category_name, origin,
           row_number() OVER (ORDER BY line_no NULLS FIRST, category_label)::INT AS label_no
    FROM (FROM used UNION ALL BY NAME FROM kept))"""


def classification_ctes(
    rankings: str = "ranking_rows", stored: str = "category_labels"
) -> str:
    """Build CTEs ending in `classified`: each ranking row's completed model lists, primary label and flags."""
    return f"""{taxonomy_ctes(rankings, stored)},
split AS (
    SELECT row_id, {items("multi_model_info")} AS own,
           list_filter({items("database_model")}, lambda item: item <> 'Multi-model') AS row_labels
    FROM {rankings}),
row_names AS (
    SELECT row_id, list(category_name ORDER BY place) AS full_names
    FROM (SELECT row_id, unnest(row_labels) AS category_label, generate_subscripts(row_labels, 1) AS place FROM split)
    JOIN taxonomy USING (category_label) WHERE category_name IS NOT NULL GROUP BY row_id),
completed AS (
    SELECT row_id, row_labels, full_names,
           coalesce(full_names, []) || list_filter(own, lambda item: item NOT IN coalesce(full_names, [])) AS models
    FROM split LEFT JOIN row_names USING (row_id)),
model_items AS (SELECT row_id, unnest(models) AS item, generate_subscripts(models, 1) AS place FROM completed),
evidence AS (
    SELECT row_id,
           arg_max(category_label, label_no) FILTER (place = 1 AND item = category_name) AS by_name,
           max(category_label) FILTER (place = 1 AND item = category_label) AS by_label,
           first(category_label ORDER BY place DESC, label_no) FILTER (NOT contains(item, 'Multi-model')) AS by_part,
           list(DISTINCT {{'label_no': label_no, 'label': category_label}}) FILTER (item = category_name) AS supported
    FROM model_items JOIN taxonomy ON contains(item, category_label) OR contains(item, category_name)
    GROUP BY row_id),
classified AS (
    SELECT row_id, nullif(array_to_string(row_labels, ','), '') AS model_labels,
           array_to_string(full_names, ',') AS label_names,
           nullif(array_to_string(models, ','), '') AS multi_model_info,
           coalesce(by_name, by_label, by_part) AS category_label,
           CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_label IS NOT NULL THEN 'label'
                WHEN by_part IS NOT NULL THEN 'substring' ELSE 'none' END AS matched_by,
           coalesce(list_transform(list_sort(supported), lambda entry: entry.label), []) AS flagged
    FROM completed LEFT JOIN evidence USING (row_id))"""


_MODEL_ITEMS = "SELECT '@' AS source_column, row_id, snapshot_month, unnest(string_split(@, ',')) AS piece FROM ranking_rows"

MODEL_VOCABULARY = f"""
SELECT source_column, {trim("piece")} AS item, count(*) AS occurrences, count(DISTINCT row_id) AS row_count,
       min(snapshot_month) AS first_month, max(snapshot_month) AS last_month
FROM ({expand_template(_MODEL_ITEMS, _MODEL_COLUMNS, " UNION ALL ")}) GROUP BY ALL"""

TAXONOMY_UPDATE = f"WITH {taxonomy_ctes()} SELECT category_label, category_name, label_no FROM taxonomy"

TAXONOMY_BOOTSTRAP = (
    f"WITH {taxonomy_ctes(stored='starter_labels')} SELECT * FROM taxonomy"
)

LABEL_MAPPING_OPTIONS = f"""
WITH {taxonomy_ctes()}
SELECT category_label, coalesce(found, category_label) AS name_or_label,
       coalesce(found, 'unmapped') AS name_or_constant, coalesce(found, '') AS name_or_blank,
       (SELECT lower(max(model)) FROM model_names WHERE contains(lower(model), lower(category_label))) AS custom_name
FROM matches"""

MODEL_LIST_COMPLETION = f"""
WITH {classification_ctes()} SELECT row_id, model_labels, label_names, multi_model_info FROM classified"""

PRIMARY_LABEL = f"WITH {classification_ctes()} SELECT row_id, category_label, matched_by FROM classified"

MODEL_FLAGS = f"WITH {classification_ctes()} SELECT row_id, flagged FROM classified"

UNMAPPED_MODEL_ITEMS = f"""
WITH usages AS (
    SELECT dbms, snapshot_month, unnest({items("database_model")} || {items("multi_model_info")}) AS item
    FROM ranking_rows),
unmapped AS (
    SELECT item, count(DISTINCT dbms) AS system_count, min(snapshot_month) AS first_month FROM usages
    WHERE item <> 'Multi-model' AND NOT EXISTS (FROM category_labels WHERE item IN (category_label, category_name))
    GROUP BY item)
SELECT *, coalesce((SELECT list(category_label ORDER BY line_no) FROM category_labels
                    WHERE contains(lower(item), lower(category_label))), []) AS mentioned_labels
FROM unmapped"""
