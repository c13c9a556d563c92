"""Jobs that export one month's pages as flat CSV tables with the source site's headers.

The schema depends on the pages, so the columns are discovered first, subject to Spark's limit on pivot values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import make_names_unique
from catalogflow.functions.fetches import FETCH_ORDER
from catalogflow.operators import info_pages, ranking_pages
from catalogflow.operators.small import collect_bounded, column_limit
from catalogflow.plans.defaults import NEXT_RUN_MONTH
from catalogflow.sources.csv_files import read_csv, write_csv
from catalogflow.sources.inputs import read_pages
from catalogflow.workspace import materialize, output_folder


def ranking_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = NEXT_RUN_MONTH,
) -> DataFrame:
    """Export a month's rankings verbatim, with one column for each header found on any page.

    Unlike ranking_ingest, this does not interpret the data, so it includes columns the site has added. Writes the
    files to `ranking_csv/<month>` in page order and returns the data read back from them.
    """
    parsed = ranking_pages.parse_ranking_pages(
        read_pages(spark, data_dir, "ranking", month)
    )
    raw_rankings = ranking_pages.printed_table(
        materialize(ranking_pages.current_pages(parsed))
    )
    csv_dir = f"{output_folder(spark, out_dir)}/ranking_csv/{month}"
    write_csv(raw_rankings, csv_dir, order=["url", "row_no"])
    return read_csv(spark, csv_dir, types={"row_no": "int"})


def info_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = NEXT_RUN_MONTH,
) -> DataFrame:
    """Export a month's accepted system pages with one column per attribute, known attributes before discovered ones.

    Writes the files to `info_csv/<month>` in fetch order and returns the data read back from them.
    """
    parsed = info_pages.parse_info_pages(read_pages(spark, data_dir, "info", month))
    records = materialize(
        info_pages.one_record_per_system(info_pages.accepted_fetches(parsed))
    )
    attributes = info_pages.discover_attributes(records).select(
        "column_no", "attribute_name"
    )
    attribute_names = [
        row.attribute_name
        for row in collect_bounded(attributes, column_limit(spark), "attributes")
    ]
    headers = make_names_unique(attribute_names, taken=FETCH_ORDER)
    attribute_columns = [
        F.col("attributes")[name].alias(header)
        for name, header in zip(attribute_names, headers)
    ]
    csv_dir = f"{output_folder(spark, out_dir)}/info_csv/{month}"
    write_csv(
        records.select(*FETCH_ORDER, *attribute_columns),
        csv_dir,
        order=FETCH_ORDER,
        columns=headers,
    )
    return read_csv(spark, csv_dir)
