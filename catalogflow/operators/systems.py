"""Deduplicated views of the ranking and info tables, with one row per system and month. Most reports build on these.

A system can appear in many lists and a row can be stored twice, so the most recently stored row is kept.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from catalogflow.columns import MONTH
from catalogflow.operators.keyed import normalize_name_key, latest_per_key


def ranked_systems(
    rankings: DataFrame, columns: Sequence[str], *, per_list: bool = False
) -> DataFrame:
    """Return the latest `columns` per month and name key, and also per ranking list if `per_list` is set."""
    keys = [MONTH, "dbms", "ranking_id"] if per_list else [MONTH, "dbms"]
    return latest_per_key(normalize_name_key(rankings), keys, ["row_id"], columns)


def labelled_systems(catalogue: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest `columns` per catalogue version and name key."""
    return latest_per_key(
        normalize_name_key(catalogue), [MONTH, "dbms"], ["entry_id"], columns
    )


def current_labels(catalogue: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` per name key from the latest catalogue version that contains the key."""
    return latest_per_key(
        normalize_name_key(catalogue), ["dbms"], [MONTH, "entry_id"], columns
    )


def system_info(info: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest `columns` per month and exact system_name."""
    return latest_per_key(info, [MONTH, "system_name"], ["record_id"], columns)


def system_info_with_scores(
    rankings: DataFrame, info: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join the latest score to the latest info `columns` on month and exact system_name."""
    scores = latest_per_key(
        rankings, [MONTH, "dbms"], ["row_id"], ["score"]
    ).withColumnRenamed("dbms", "system_name")
    return scores.join(system_info(info, columns), [MONTH, "system_name"])
