"""Crawler monitoring jobs: fetch validation, pending fetches and monthly readiness."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH
from catalogflow.functions.fetches import FETCH_ORDER, USABLE, classify_fetch
from catalogflow.functions.months import (
    index_to_month,
    month_to_index,
    month_stamp,
    shift_month,
)
from catalogflow.operators.balance import lookup_join, anti_join
from catalogflow.operators.ordering import number_rows, with_preceding_sum
from catalogflow.sources.inputs import read_table
from catalogflow.workspace import materialize


def page_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ranking and info page fetch as usable, a timeout, a challenge page, an error or a stub."""
    ranking, info = (
        read_table(spark, data_dir, f"{kind}_pages").select(
            F.lit(kind).alias("page_kind"),
            "fetch_id",
            "url",
            F.length("html").alias("html_length"),
            classify_fetch().alias("verdict"),
        )
        for kind in ("ranking", "info")
    )
    return ranking.unionByName(info).distinct()


def _ranked_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl targets: each month's distinct pairs of system name and info page URL."""
    return (
        read_table(spark, data_dir, "ranking_rows")
        .dropna(subset=["dbms", "dbms_insitelink"])
        .groupBy("dbms", F.col("dbms_insitelink").alias("url"), MONTH)
        .agg(F.min("row_id").alias("first_row"), F.max("score").alias("score"))
    )


def _stored_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "info_records")
        .select(F.col("system_name").alias("dbms"), MONTH)
        .distinct()
    )


def pending_fetch_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = 20
) -> DataFrame:
    """List each month's ranked systems that have no info record, in ranking order and in batches for the crawler.

    `attempts` is the number of times the system's page has already been fetched for that month.
    """
    fetches = read_table(spark, data_dir, "info_pages")
    attempts = fetches.groupBy(MONTH, "url").agg(
        F.count_distinct("fetch_id").alias("attempts")
    )
    pending = anti_join(
        _ranked_links(spark, data_dir), _stored_names(spark, data_dir), ["dbms", MONTH]
    )
    queue = number_rows(
        materialize(pending.drop("score")), [MONTH], ["first_row"], "queue_no"
    )
    return lookup_join(queue, attempts, [MONTH, "url"]).select(
        MONTH,
        "dbms",
        "url",
        "queue_no",
        F.ceil(F.col("queue_no") / batch_size).alias("batch_no"),
        F.zeroifnull("attempts").alias("attempts"),
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report info crawl progress per month, by number of linked systems and by total popularity score.

    A system's progress is 'stored', 'usable' (fetched but not yet ingested), 'failing' or 'not_fetched'.
    """
    fetches = read_table(spark, data_dir, "info_pages")
    pages = fetches.groupBy("url", MONTH).agg(
        F.bool_or(classify_fetch() == USABLE).alias("usable")
    )
    links = lookup_join(
        _ranked_links(spark, data_dir), materialize(pages), ["url", MONTH]
    )
    systems = links.groupBy("dbms", MONTH).agg(
        F.bool_or("usable").alias("usable"), F.max("score").alias("score")
    )
    progress = (
        F.when(F.col("stored"), "stored")
        .when(F.col("usable"), "usable")
        .when(F.isnotnull("usable"), "failing")
        .otherwise("not_fetched")
    )
    return (
        systems.join(
            _stored_names(spark, data_dir).withColumn("stored", F.lit(True)),
            ["dbms", MONTH],
            "left",
        )
        .groupBy(MONTH, progress.alias("progress"))
        .agg(
            F.count("*").alias("system_count"),
            F.zeroifnull(F.sum("score")).alias("total_score"),
        )
    )


def fetch_retry_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number of attempts and the time needed to fetch a usable copy of each system page.

    Fetches are sessionized per month and URL into runs that end with a usable fetch; only the last run can have failed.
    """
    pages = read_table(spark, data_dir, "info_pages")
    fetches = pages.select(
        MONTH, "url", *FETCH_ORDER, (classify_fetch() == USABLE).alias("usable")
    ).distinct()
    sessionized = with_preceding_sum(
        fetches,
        [MONTH, "url"],
        FETCH_ORDER,
        F.col("usable").cast("int"),
        "earlier_runs",
    )
    return sessionized.groupBy(
        MONTH, "url", (F.col("earlier_runs") + 1).alias("run_no")
    ).agg(
        F.count("*").alias("attempts"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.bool_or("usable").alias("succeeded"),
    )


def month_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input counts, adjacent months and month stamp of every month, including gaps, for scheduling runs.

    A month is merge_ready if it has rankings and info records, and the previous month has a labelled catalogue.
    """
    inputs = {
        "ranking_fetches": read_table(spark, data_dir, "ranking_pages")
        .select(MONTH, "fetch_id")
        .distinct(),
        "info_fetches": read_table(spark, data_dir, "info_pages")
        .select(MONTH, "fetch_id")
        .distinct(),
        "ranking_count": read_table(spark, data_dir, "ranking_rows"),
        "info_count": read_table(spark, data_dir, "info_records"),
        "labelled_count": read_table(spark, data_dir, "labelled_catalogue"),
    }
    tagged = [
        df.select(MONTH, F.lit(name).alias("counted_as")) for name, df in inputs.items()
    ]
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy(MONTH)
        .agg(*(F.count_if(F.col("counted_as") == name).alias(name) for name in inputs))
    )
    # With only one entry per month, all counts fit in a single row, which is then exploded into the calendar.
    index = month_to_index(MONTH)
    calendar = counts.agg(
        F.sequence(F.min(index), F.max(index)).alias("indexes"),
        F.map_from_entries(F.collect_list(F.struct(index, F.struct(*inputs)))).alias(
            "counts"
        ),
    ).select(F.explode("indexes").alias("index"), "counts")
    current = F.col("counts")[F.col("index")]
    previous = F.col("counts")[F.col("index") - 1]
    merge_inputs = [
        current["ranking_count"],
        current["info_count"],
        previous["labelled_count"],
    ]
    return calendar.withColumn(MONTH, index_to_month(F.col("index"))).select(
        MONTH,
        shift_month(MONTH, -1).alias("last_month"),
        shift_month(MONTH, 1).alias("next_month"),
        month_stamp(MONTH).alias("month_stamp"),
        *(F.zeroifnull(current[name]).alias(name) for name in inputs),
        (F.least(*map(F.zeroifnull, merge_inputs)) > 0).alias("merge_ready"),
    )
