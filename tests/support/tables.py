"""Helpers for writing input tables from Python rows and reading them back without Spark."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from catalogflow.columns import MONTH
from catalogflow.sources.inputs import SCHEMAS

LABELLED_TEXT_COLUMNS = (
    "dbms category_label multi_model_info dbms_insitelink has_github_repo has_company github_repo_link score "
    "overall_rank org_name repo_name developer initial_release_recalc current_release_recalc open_source_license "
    "license_info cloud_based_only_recalc flag_tabular flag_pair_map flag_mesh flag_grid flag_retired"
).split()

_COLUMNS = SCHEMAS | {
    "labelled_catalogue": "entry_id bigint, snapshot_month string, "
    + ", ".join(f"{name} string" for name in LABELLED_TEXT_COLUMNS),
    "legacy_catalogue": (
        "legacy_id bigint, category string, system_name string, is_open_source string, has_company string, "
        "github_repo_link string, score double, overall_rank bigint, flag_tabular_dbms int, flag_pair_map int, "
        "flag_mesh int, org_name string, repo_name string"
    ),
}
_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def append_rows(data_dir, table, rows, *, by_month=False):
    """Append one Parquet file to a table, or one per month partition if `by_month`. Missing columns are null."""
    schema = pa.schema(
        (name, _TYPES[dtype])
        for name, dtype in map(str.split, _COLUMNS[table].split(","))
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    rows = pa.Table.from_pylist(rows, schema)
    if not by_month:
        _add_file(table_dir, rows)
        return
    table_dir.mkdir(parents=True, exist_ok=True)
    for month in rows[MONTH].unique():
        _add_file(
            table_dir / f"{MONTH}={month}",
            rows.filter(pc.field(MONTH) == month).drop_columns(MONTH),
        )


def _add_file(target_dir, rows):
    target_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(target_dir.iterdir())):03d}.parquet"
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(rows, target_dir / f".{file_name}")
    (target_dir / f".{file_name}").rename(target_dir / file_name)


def write_tables(data_dir, **tables):
    """Write the given tables to `data_dir`, create all other input tables empty, and return the directory path."""
    for table in _COLUMNS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def load(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
