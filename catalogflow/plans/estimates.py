"""Approximate distinct counts and quantiles that trade a small, known error for constant memory per group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.columns import ATTRIBUTE_COLUMNS, MONTH
from catalogflow.functions.months import month_to_index
from catalogflow.functions.text import list_items
from catalogflow.operators.keyed import normalize_name_key
from catalogflow.operators.systems import ranked_systems
from catalogflow.sources.inputs import read_table

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _hll_sketch(column_name: str) -> Column:
    # Hash the values first because HLL sketches ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column_name), F.xxhash64(column_name)), SKETCH_BITS
    )


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each info attribute, per month and overall ('all').

    This helps distinguish categorical columns from free text. The table is scanned once; the overall estimates come
    from merging the monthly sketches.
    """
    records = read_table(spark, data_dir, "info_records")
    monthly_sketches = records.groupBy(MONTH).agg(
        *(_hll_sketch(name).alias(name) for name in ATTRIBUTE_COLUMNS)
    )
    return (
        monthly_sketches.unpivot(
            MONTH, list(ATTRIBUTE_COLUMNS), "column_name", "sketch"
        )
        .withColumn(MONTH, F.explode(F.array(MONTH, F.lit("all"))))
        .groupBy(MONTH, "column_name")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate")
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper score percentiles per model and month, e.g. to find the top-half cutoff."""
    systems = ranked_systems(
        read_table(spark, data_dir, "ranking_rows"), ["score", "database_model"]
    )
    model_stats = (
        systems.dropna(subset="score")
        .withColumn(
            "model_label", F.explode(F.array_distinct(list_items("database_model")))
        )
        .groupBy(MONTH, "model_label")
        .agg(
            F.count("*").alias("system_count"),
            F.percentile_approx(
                "score", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_columns = {
        name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)
    }
    return model_stats.withColumns(quantile_columns).drop("quantiles")


def approx_systems_seen(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Estimate the number of distinct systems per model over a trailing window of `months` months.

    Rows are pre-aggregated into monthly sketches, which are then merged over the window.
    """
    monthly_sketches = (
        normalize_name_key(read_table(spark, data_dir, "ranking_rows"))
        .withColumn("model_label", F.explode(list_items("database_model")))
        .groupBy(MONTH, "model_label")
        .agg(F.hll_sketch_agg("dbms", SKETCH_BITS).alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("model_label")
        .orderBy(month_to_index(MONTH))
        .rangeBetween(1 - months, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window))
    return monthly_sketches.select(
        MONTH, "model_label", estimate.alias("systems_estimate")
    )
