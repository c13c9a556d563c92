"""Task memory usage during page parsing. All pages are synthetic."""

import sys
import tracemalloc
from datetime import datetime

from pyspark.sql import functions as F

from catalogflow.functions.html_tables import extract_ranking_texts, parse_html_tables
from catalogflow.plans import exports
from tests.support.compare import assert_rows
from tests.support.tables import write_tables

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
RANKING_PAGE = (
    "<table class=dbi><tr><td>60 systems<tr><th>DBMS<tr>"
    + "<tr><th>System {n}</th></tr>" * 60
    + "</table>"
)


def numbered_pages(spark, template, num_pages):
    html = F.replace(F.lit(template), F.lit("{n}"), F.col("id").cast("string"))
    return spark.range(num_pages, numPartitions=1).withColumn("html", html)


def test_parsed_pages_do_not_accumulate_in_task_memory(spark, configure):
    configure({BATCH_SETTING: "64m"})
    pages_df = numbered_pages(spark, RANKING_PAGE, 5000)
    parsed_df = parse_html_tables(
        pages_df,
        "dbi",
        lambda table: (
            sys.getallocatedblocks(),
            [cells[0] for cells, _, _ in extract_ranking_texts(table)[3]],
        ),
        "struct<objects: bigint, names: array<string>>",
    )
    names_match_id = F.col("table.names") == F.array_repeat(
        F.concat(F.lit("System "), "id"), 60
    )
    # Arrow imports pandas when it builds its first array, so start measuring after that.
    allocated_blocks = F.when(F.col("id") >= 1000, F.col("table.objects"))
    growth, match_count = parsed_df.agg(
        F.max(allocated_blocks) - F.min(allocated_blocks), F.count_if(names_match_id)
    ).first()
    assert match_count == 5000
    assert growth < 100_000


def peak_task_bytes(spark, template, num_pages):
    """Return the peak memory of one parsing task in bytes. Each page must have its number in its first cell."""

    def measure_memory(table):
        page_number = int(table.rows[0][0].pieces[0])
        # Start tracing after Arrow has built its first array, which imports pandas.
        if page_number == 5:
            tracemalloc.start()
        current_bytes, _ = tracemalloc.get_traced_memory()
        if page_number == num_pages - 1:
            tracemalloc.stop()
        return page_number, current_bytes

    parsed_df = parse_html_tables(
        numbered_pages(spark, template, num_pages),
        "dbi",
        measure_memory,
        "struct<number: bigint, held: bigint>",
    )
    match_count, peak_bytes = parsed_df.agg(
        F.count_if(F.col("table.number") == F.col("id")), F.max("table.held")
    ).first()
    assert match_count == num_pages
    return peak_bytes


def test_page_scripts_do_not_accumulate_in_task_memory(spark, configure):
    configure({BATCH_SETTING: "1m"})
    page = (
        "<script>var page = {n};"
        + " " * 200_000
        + "</script><table class=dbi><tr><td>{n}</table>"
    )
    assert 0 < peak_task_bytes(spark, page, 300) < 12_000_000


def test_large_pages_do_not_accumulate_in_task_memory(spark, configure):
    configure({BATCH_SETTING: "1m"})
    page = "<table class=dbi><tr><td>{n}<td>" + "x" * 1_000_000 + "</table>"
    assert 0 < peak_task_bytes(spark, page, 30) < 12_000_000


def test_large_page_repeated_between_small_pages_is_parsed_once(spark):
    parsed_names = []

    def count_parses(table):
        parsed_names.append(table.rows[0][0].pieces[0])
        return parsed_names[-1], parsed_names.count(parsed_names[-1])

    large_page = F.lit(
        "<table class=dbi><tr><td>long<td>" + "x" * 1_000_000 + "</table>"
    )
    pages_df = numbered_pages(spark, "<table class=dbi><tr><td>short {n}</table>", 6)
    pages_df = pages_df.withColumn(
        "html", F.when(F.col("id") % 2 == 0, large_page).otherwise(F.col("html"))
    )
    parsed_df = parse_html_tables(
        pages_df, "dbi", count_parses, "struct<name: string, parses: int>"
    )
    assert_rows(
        parsed_df.select("id", "table.*"),
        [(n, f"short {n}" if n % 2 else "long", 1) for n in range(6)],
    )


def test_arrow_batch_size_defaults_to_4_mib_unless_configured(spark, configure):
    def get_effective_batch_size():
        parse_html_tables(
            numbered_pages(spark, RANKING_PAGE, 1),
            "dbi",
            lambda table: len(table.rows),
            "int",
        )
        return spark.conf.get(BATCH_SETTING)

    configure({BATCH_SETTING: "9m"})
    assert get_effective_batch_size() == "9m"
    spark.conf.unset(BATCH_SETTING)
    assert get_effective_batch_size() == str(4 << 20)


def large_fetch(fetch_id, html):
    fetch = dict(
        fetch_id=fetch_id,
        snapshot_month="202607",
        fetched_at=datetime(2026, 7, 1),
        http_status=200,
    )
    return dict(
        fetch,
        ranking_id=fetch_id,
        db_name=f"System {fetch_id}",
        url=f"page{fetch_id}",
        html=html + " " * 200_000,
    )


def test_info_export_is_complete_with_small_batches(spark, tmp_path):
    page = "<table class=tools><tr><td class=attribute>Name<td class=value>System {n}</table>"
    data_dir = write_tables(
        tmp_path, info_pages=[large_fetch(n, page.format(n=n)) for n in range(60)]
    )
    spark.conf.unset(BATCH_SETTING)
    assert_rows(
        exports.info_csv_export(spark, data_dir).select("Name"),
        [(f"System {n}",) for n in range(60)],
    )
    assert spark.conf.get(BATCH_SETTING) == str(4 << 20)


def test_ranking_export_is_complete_with_small_batches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ranking_pages=[large_fetch(n, RANKING_PAGE.format(n=n)) for n in range(60)],
    )
    spark.conf.unset(BATCH_SETTING)
    counts_df = (
        exports.ranking_csv_export(spark, data_dir).groupBy("url", "DBMS").count()
    )
    assert_rows(counts_df, [(f"page{n}", f"System {n}", 60) for n in range(60)])
    assert spark.conf.get(BATCH_SETTING) == str(4 << 20)
