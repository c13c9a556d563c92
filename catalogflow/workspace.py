"""Shared storage for intermediate tables and outputs without an explicit path."""

import logging
import uuid
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from catalogflow.files import get_fs_and_path

log = logging.getLogger(__name__)

_scratch_in_scope: ContextVar[list[str]] = ContextVar("scratch_in_scope")
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names, or else the warehouse. Every executor must reach either."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if folder.startswith("file:") and not spark.sparkContext.master.startswith(
            "local"
        ):
            warnings.warn(
                f"executors may not reach {folder}; set spark.checkpoint.dir to a shared folder"
            )
    return folder.rstrip("/")


def _new_folder(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/catalogflow/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if provided, otherwise a unique path under the shared folder."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    folder = _new_folder(spark, "output")
    log.info("no output folder given; writing to %s", folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder and return its URI. It is deleted when its `scratch_scope` or the application exits."""
    fs, path = get_fs_and_path(spark, _new_folder(spark, "scratch"))
    path = fs.makeQualified(path)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scratch_in_scope.get([]).append(path.toString())
    return path.toString()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder and read it back to avoid recomputation.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning for each reader and
    gives the optimizer accurate size statistics.
    """
    return _materialize_to_folder(rows, scratch_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return _materialize_to_folder(compute(), folder)


def release(df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `materialize`. It must not be read afterwards."""
    _delete_folder(df.sparkSession, _materialized_folders.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created in this context and delete them on exit."""
    created_folders: list[str] = []
    token = _scratch_in_scope.set(created_folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for folder in created_folders:
            _delete_folder(spark, folder)


def _materialize_to_folder(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def _delete_folder(spark: SparkSession, scratch_dir: str) -> None:
    fs, path = get_fs_and_path(spark, scratch_dir)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)
