"""Taxonomy persistence between runs, with fallbacks for the first run."""

import logging

from pyspark.sql import DataFrame, SparkSession

from catalogflow import files
from catalogflow.operators.small import create_local_df
from catalogflow.operators.taxonomy import learn_taxonomy
from catalogflow.sources.csv_files import write_csv
from catalogflow.sources.inputs import TAXONOMY_SCHEMA, read_table, table_path
from catalogflow.sources.manifests import UNPARTITIONED
from catalogflow.sources.tables import VersionedTable

log = logging.getLogger(__name__)

# Maps common database model labels to full names. Used when the data directory has no starter_labels table.
COMMON_MODELS = {
    "Relational DBMS": "Relational DBMS",
    "Key-value": "Key-value stores",
    "Document": "Document stores",
    "Time Series": "Time Series DBMS",
    "Graph": "Graph DBMS",
    "Object oriented": "Object oriented DBMS",
    "Search engine": "Search engines",
    "RDF": "RDF stores",
    "Wide column": "Wide column stores",
    "Multivalue": "Multivalue DBMS",
    "Native XML": "Native XML DBMS",
    "Spatial DBMS": "Spatial DBMS",
    "Event": "Event Stores",
    "Content": "Content stores",
    "Navigational": "Navigational DBMS",
}


def published_taxonomy(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the versioned taxonomy table that later runs start from. Each version is named by its month, if any."""
    return VersionedTable(spark, f"{out_dir}/taxonomy")


def starter_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the starter_labels table, falling back to `COMMON_MODELS`."""
    if files.exists(spark, table_path(data_dir, "starter_labels")):
        return read_table(spark, data_dir, "starter_labels")
    return create_local_df(
        spark,
        ((*model, i) for i, model in enumerate(COMMON_MODELS.items(), start=1)),
        TAXONOMY_SCHEMA,
    )


def stored_taxonomy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Load the latest taxonomy published under `out_dir`, falling back to category_labels, then the starter list.

    If `month` is given, use the latest month before it, so that rerunning a month gives the same result as a first run.
    A version without a month supersedes all older versions.
    """
    if out_dir is not None:
        table = published_taxonomy(spark, out_dir)
        candidates = []
        for part in (part for manifest in table.history() for part in manifest.parts):
            if month is None or part.name < month:
                candidates.append(part)
            if month is None or part.name == UNPARTITIONED:
                break
        if candidates:
            return table.scan(
                [max(candidates, key=lambda part: part.name).folder], TAXONOMY_SCHEMA
            )
    if files.exists(spark, table_path(data_dir, "category_labels")):
        return read_table(spark, data_dir, "category_labels")
    log.warning("no taxonomy is stored; starting from the starter list")
    return starter_taxonomy(spark, data_dir)


def current_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored taxonomy, updated from all ranking rows."""
    return learn_taxonomy(
        read_table(spark, data_dir, "ranking_rows"), stored_taxonomy(spark, data_dir)
    )


def write_taxonomy_csv(
    taxonomy_df: DataFrame, path: str, made_from: str | None = None
) -> str:
    """Export a taxonomy to CSV for manual editing, ordered by `line_no`, and return the output directory."""
    columns = ["category_label", "category_name"]
    return write_csv(
        taxonomy_df, path, order=["line_no"], columns=columns, made_from=made_from
    )
