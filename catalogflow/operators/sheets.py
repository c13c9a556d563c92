"""Parse and validate curators' hand-edited CSV files, and apply their edits to the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.columns import EDITABLE_COLUMNS, KEY_HEADER
from catalogflow.functions.csv_text import csv_fields, split_csv_records
from catalogflow.functions.months import MONTH_HEADER_PREFIXES, parse_stamp
from catalogflow.functions.text import empty_to_null, name_key
from catalogflow.operators.keyed import normalize_name_key, latest_per_key

EDIT_ORDER = ("saved_at", "sheet_id", "record_no")


def sheet_records(sheets: DataFrame) -> DataFrame:
    """Return one row per data record of each distinct sheet, with the sheet's verdict: 'ok', 'empty' or 'no_key'.

    A sheet without usable records yields one row with a null record_no. surplus_fields is the record's field count
    minus the header's. Column positions are resolved from the header once per sheet, and values are kept as entered.
    """
    header = F.col("header")
    positions = {"dbms": F.array_position(header, KEY_HEADER)}
    positions |= {name: F.array_position(header, name) for name in EDITABLE_COLUMNS}
    positions |= {
        name: _find_heading_position(header, prefix)
        for name, prefix in MONTH_HEADER_PREFIXES.items()
    }
    score_heading = F.get(header, "score")
    score_stamp = F.substr(
        score_heading, F.lit(len(MONTH_HEADER_PREFIXES["score"]) + 1)
    )
    verdict = (
        F.when(header.isNull(), "empty")
        .when(F.col("dbms") < 0, "no_key")
        .otherwise("ok")
    )
    data_records = F.when(
        F.col("verdict") == "ok", F.slice("records", 2, F.size("records"))
    )
    return (
        sheets.dropDuplicates(["sheet_id"])
        .withColumn("records", split_csv_records("csv_text"))
        .withColumn("header", csv_fields(F.get("records", 0)))
        .withColumns(
            {name: (position - 1).cast("int") for name, position in positions.items()}
        )
        .withColumns(
            {
                "verdict": verdict,
                "score_month": parse_stamp(score_stamp),
                "width": F.size(header),
            }
        )
        .select(
            "*",
            F.posexplode_outer(F.transform(data_records, csv_fields)).alias(
                "index", "fields"
            ),
        )
        .select(
            "sheet_id",
            "file_name",
            "saved_at",
            "verdict",
            (F.col("index") + 1).alias("record_no"),
            (F.array_size("fields") - F.col("width")).alias("surplus_fields"),
            "score_month",
            *(empty_to_null(F.get("fields", name)).alias(name) for name in positions),
        )
    )


def parse_sheet_records(sheets: DataFrame) -> DataFrame:
    """Return the `fields` and `headings` of every data record in each distinct sheet that has the key column."""
    return (
        sheets.dropDuplicates(["sheet_id"])
        .select("sheet_id", "file_name", split_csv_records("csv_text").alias("records"))
        .withColumn("headings", csv_fields(F.get("records", 0)))
        .select(
            "sheet_id",
            "file_name",
            "headings",
            F.posexplode("records").alias("record_no", "text"),
        )
        .filter((F.col("record_no") > 0) & F.array_contains("headings", KEY_HEADER))
        .select(
            "sheet_id",
            "file_name",
            "record_no",
            "headings",
            csv_fields("text").alias("fields"),
        )
    )


def _find_heading_position(header: Column, prefix: str) -> Column:
    return F.array_position(
        F.transform(header, lambda heading: heading.startswith(prefix)), True
    )


def loadable(records: DataFrame) -> DataFrame:
    """Keep records without surplus fields. Short records are loadable because they only lack trailing cells."""
    return records.filter(F.col("surplus_fields") <= 0).drop(
        "verdict", "surplus_fields"
    )


def sheet_rejects(records: DataFrame, *, require_name: bool = False) -> DataFrame:
    """Return rejected sheets (null record_no) and records, with the rejection reason."""
    reason = (
        F.when(F.col("verdict") != "ok", F.col("verdict"))
        .when(F.col("surplus_fields") > 0, "too_many_fields")
        .when(
            F.lit(require_name)
            & F.col("record_no").isNotNull()
            & name_key("dbms").isNull(),
            "no_name",
        )
    )
    return records.select(
        "sheet_id", "file_name", "record_no", reason.alias("reason")
    ).dropna(subset="reason")


def check_sheets(records: DataFrame) -> DataFrame:
    """Return each sheet's verdict and, for 'ok' sheets, the record count and a count per data quality issue."""
    surplus = F.col("surplus_fields")
    has_key = F.col("key").isNotNull()
    per_key = records.groupBy("sheet_id", "verdict", name_key("dbms").alias("key")).agg(
        F.count("record_no").alias("records"),
        F.count_if(surplus > 0).alias("long"),
        F.count_if(surplus < 0).alias("short"),
        F.count_if(surplus <= 0).alias("loadable"),
    )
    counts = {
        "record_count": F.sum("records"),
        "long_records": F.sum("long"),
        "short_records": F.sum("short"),
        "blank_keys": F.sum(F.when(has_key, 0).otherwise(F.col("loadable"))),
        "repeated_keys": F.count_if(has_key & (F.col("loadable") > 1)),
    }
    is_ok = F.col("verdict") == "ok"
    return per_key.groupBy("sheet_id", "verdict").agg(
        *(
            F.when(is_ok, count).cast("int").alias(name)
            for name, count in counts.items()
        )
    )


def apply_edits(catalogue: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into one version of the catalogue: one row per name key, with all columns and an outcome.

    Each editable cell takes its latest non-empty edit, so an empty cell never overwrites a label and the upsert is
    idempotent. The outcome is 'inserted', 'updated' or 'unchanged'.
    """
    base = latest_per_key(
        normalize_name_key(catalogue), ["dbms"], ["entry_id"], catalogue.columns
    )
    edit_order = F.struct(*EDIT_ORDER)
    latest_values = [
        F.max_by(name, F.when(F.isnotnull(name), edit_order)).alias(f"_{name}")
        for name in EDITABLE_COLUMNS
    ]
    latest_edits = normalize_name_key(edits).groupBy("dbms").agg(*latest_values)
    merged_columns = {name: F.coalesce(f"_{name}", name) for name in EDITABLE_COLUMNS}
    outcome = (
        F.when(F.col("_known").isNull(), "inserted")
        .when(
            F.array(*merged_columns.values()) == F.array(*EDITABLE_COLUMNS), "unchanged"
        )
        .otherwise("updated")
    )
    merged = base.withColumn("_known", F.lit(True)).join(latest_edits, "dbms", "full")
    return merged.withColumns({**merged_columns, "outcome": outcome}).drop(
        "_known", *latest_edits.columns[1:]
    )
