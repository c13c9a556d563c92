"""Quarantine for invalid input, so that a bad page or record neither fails a run nor is dropped silently."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from catalogflow.sources.tables import MonthlyTable, write_table

log = logging.getLogger(__name__)


def quarantine(
    rejected_df: DataFrame,
    path: str,
    months: Sequence[str] | None = None,
    made_from: str | None = None,
) -> DataFrame:
    """Write rejected rows, partitioned by month if `months` is given, and log one warning per distinct `reason`."""
    if months is None:
        quarantined_df = write_table(rejected_df, path)
    else:
        quarantined_df = MonthlyTable(rejected_df.sparkSession, path).replace(
            rejected_df, months, made_from
        )
    for reason, count in sorted(quarantined_df.groupBy("reason").count().collect()):
        log.warning("%s: %d, listed in %s", reason, count, path)
    return quarantined_df
