"""Cell-level merging. Conflicting values are both kept, newest first, separated by a conflict marker."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker curators search for in the monthly catalogue, and the default for merging any other two tables.
CATALOGUE_CONFLICT_MARKER = "#start_checkpoint>|<last_month_manulabeled#"
DEFAULT_CONFLICT_MARKER = "#df1>|<df2#"


def merge_cells(new: Column, old: Column, marker: str) -> Column:
    """Join the two values with the conflict marker if they differ, otherwise return the first non-null value."""
    return F.when(new != old, F.concat_ws(marker, new, old)).otherwise(
        F.coalesce(new, old)
    )


def split_conflict_values(cell: Column | str, marker: str) -> Column:
    """Split a cell on the conflict marker, newest value first. Empty values are preserved."""
    return F.split(cell, re.escape(marker))


def merge_three_ways(
    new: Column, base: Column, curated: Column, marker: str
) -> tuple[Column, Column]:
    """Three-way merge `new` and `curated` against `base`, returning the merged value and its merge status.

    The status is 'updated' if only `new` changed, 'kept' if only `curated` changed, and 'conflict' otherwise.
    It is null if the two values are equal or either is null.
    """
    status = F.when(
        new != curated,
        F.when(curated == base, "updated")
        .when(new == base, "kept")
        .otherwise("conflict"),
    )
    cell = (
        F.when(status == "updated", new)
        .when(status == "kept", curated)
        .otherwise(merge_cells(new, curated, marker))
    )
    return cell, status
