"""Market trend reports derived from the catalogue: shares, top movers, cohorts and forecasts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.columns import MONTH, TECHNOLOGY_COLUMNS
from catalogflow.functions.codes import license_code
from catalogflow.functions.months import month_to_index
from catalogflow.functions.text import list_items
from catalogflow.operators.balance import lookup_join
from catalogflow.operators.classify import classify, explode_supported_labels
from catalogflow.operators.keyed import normalize_name_key
from catalogflow.operators.ordering import previous_month_value
from catalogflow.operators.recalc import RECALCULATED_COLUMNS, recalculate
from catalogflow.operators.small import max_month
from catalogflow.operators.systems import (
    system_info,
    ranked_systems,
    system_info_with_scores,
)
from catalogflow.plans.taxonomy import MODEL_COLUMNS
from catalogflow.sources.inputs import read_table
from catalogflow.sources.taxonomies import current_taxonomy
from catalogflow.workspace import materialize

NO_MODEL = "(none)"
ALL_MODELS = "(all)"


def _model_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate system counts and scores by month and model columns, so each combination is classified once."""
    systems = ranked_systems(
        read_table(spark, data_dir, "ranking_rows"), ["score", *MODEL_COLUMNS]
    )
    agg_exprs = F.count("*").alias("systems"), F.sum("score").alias("score")
    return materialize(systems.groupBy(MONTH, *MODEL_COLUMNS).agg(*agg_exprs))


def category_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each primary category's share of the total popularity score, month over month."""
    classified = classify(
        _model_combinations(spark, data_dir), current_taxonomy(spark, data_dir)
    )
    categories = classified.groupBy(
        MONTH, F.coalesce("category_label", F.lit(NO_MODEL)).alias("category_label")
    ).agg(
        F.sum("systems").alias("system_count"),
        F.zeroifnull(F.sum("score")).alias("total_score"),
    )
    month_totals = F.broadcast(
        categories.groupBy(MONTH).agg(F.sum("total_score").alias("month_score"))
    )
    shares = categories.join(month_totals, MONTH).withColumn(
        "score_share", F.try_divide("total_score", "month_score")
    )
    return shares.drop("month_score").withColumn(
        "previous_share", previous_month_value("score_share", ["category_label"])
    )


def model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly co-occurrence of each pair of database models across systems.

    overlap_share is the Jaccard index: systems supporting both models divided by systems supporting at least one.
    """
    taxonomy = current_taxonomy(spark, data_dir)
    supported = explode_supported_labels(
        classify(_model_combinations(spark, data_dir), taxonomy), taxonomy
    )
    label_counts = supported.groupBy(MONTH, "multi_model_info", "label").agg(
        F.sum("systems").alias("systems")
    )
    label_sets = label_counts.groupBy(MONTH, "multi_model_info", "systems").agg(
        F.collect_list("label").alias("labels")
    )
    # Include self-pairs to get each label's system count in the same pass.
    pair_counts = materialize(
        label_sets.select(
            "*", F.posexplode(F.sort_array("labels")).alias("index", "label_a")
        )
        .withColumn(
            "label_b",
            F.explode(
                F.slice(F.sort_array("labels"), F.col("index") + 1, F.size("labels"))
            ),
        )
        .groupBy(MONTH, "label_a", "label_b")
        .agg(F.sum("systems").alias("both_count"))
    )
    pairs = pair_counts.filter("label_a != label_b")
    self_pairs = pair_counts.filter("label_a = label_b")
    for side in "ab":
        label_totals = self_pairs.select(
            MONTH, f"label_{side}", F.col("both_count").alias(f"{side}_count")
        )
        pairs = lookup_join(pairs, label_totals, [MONTH, f"label_{side}"])
    return pairs.withColumn(
        "overlap_share", F.expr("both_count / (a_count + b_count - both_count)")
    )


def open_source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open-source and commercial systems by count and popularity, per month and model, with monthly totals."""
    model_col = "primary_database_model"
    rankings, info = (
        read_table(spark, data_dir, table) for table in ("ranking_rows", "info_records")
    )
    systems = system_info_with_scores(
        rankings, info.withColumn("code", license_code("license")), ["code", model_col]
    )
    is_open_source = F.col("code") == "Y"
    is_commercial = F.col("code") == "N"
    totals = (
        systems.fillna({model_col: NO_MODEL})
        .groupingSets([[MONTH, model_col], [MONTH]], MONTH, model_col)
        .agg(
            (F.grouping(model_col) == 1).alias("is_total"),
            F.count("*").alias("system_count"),
            F.count_if(is_open_source).alias("open_count"),
            F.count_if(is_commercial).alias("commercial_count"),
            F.sum(F.when(is_open_source, F.col("score"))).alias("open_score"),
            F.sum(F.when(is_open_source | is_commercial, F.col("score"))).alias(
                "licensed_score"
            ),
        )
    )
    return totals.select(
        MONTH,
        "is_total",
        F.coalesce(model_col, F.lit(ALL_MODELS)).alias(model_col),
        "system_count",
        "open_count",
        "commercial_count",
        F.try_divide(F.zeroifnull("open_score"), "licensed_score").alias(
            "open_score_share"
        ),
    )


def release_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open-source, cloud-only and recently updated systems by month and initial release year."""
    systems = recalculate(
        system_info(read_table(spark, data_dir, "info_records"), RECALCULATED_COLUMNS)
    )
    years_since_release = F.substring(MONTH, 1, 4).cast("int") - F.col(
        "current_release_recalc"
    )
    cohorts = systems.groupBy(
        MONTH, F.col("initial_release_recalc").alias("release_year")
    ).agg(
        F.count("*").alias("system_count"),
        F.count_if(F.col("license_recalc") == "Y").alias("open_count"),
        F.count_if(F.col("cloud_based_only_recalc") == "Y").alias("cloud_only_count"),
        F.count("current_release_recalc").alias("dated_count"),
        F.count_if(years_since_release.isin(0, 1)).alias("recent_count"),
    )
    return cohorts.dropna(subset="release_year")


def top_movers(spark: SparkSession, data_dir: str, *, places: int = 3) -> DataFrame:
    """Return the top gainers and losers per ranking and month, using stored scores rather than the reported change."""
    scores = ranked_systems(
        read_table(spark, data_dir, "ranking_rows"), ["score"], per_list=True
    )
    score_change = F.round(
        F.col("score") - previous_month_value("score", ["dbms", "ranking_id"]), 2
    )
    movers = scores.withColumn("score_change", score_change).filter("score_change != 0")
    window = Window.partitionBy(MONTH, "ranking_id", "direction").orderBy(
        F.abs("score_change").desc(), "dbms"
    )
    # Spark applies the row_number limit per task before the shuffle, so even a very large ranking shuffles few rows.
    return (
        movers.withColumn(
            "direction", F.when(F.col("score_change") > 0, "up").otherwise("down")
        )
        .select(
            MONTH,
            "ranking_id",
            "direction",
            F.row_number().over(window).alias("place"),
            "dbms",
            "score_change",
        )
        .filter(F.col("place") <= places)
    )


def technology_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the systems supporting each language, platform and access method, per month.

    system_share is relative to the systems that list at least one item in the same column.
    """
    group_cols = [MONTH, "column_name"]
    systems = system_info(
        read_table(spark, data_dir, "info_records"), TECHNOLOGY_COLUMNS
    )
    unpivoted = systems.unpivot(MONTH, list(TECHNOLOGY_COLUMNS), "column_name", "cell")
    items = unpivoted.select(
        *group_cols,
        F.posexplode(F.array_distinct(list_items("cell"))).alias("index", "item"),
    )
    counts = items.groupBy(*group_cols, "item").agg(
        F.count("*").alias("system_count"),
        F.count_if(F.col("index") == 0).alias("listed_first"),
    )
    # Each non-empty list has exactly one first item, so summing listed_first counts each system once.
    # There is only one total per month and column, so the totals are safe to broadcast.
    totals = counts.groupBy(*group_cols).agg(F.sum("listed_first").alias("systems"))
    share = (F.col("system_count") / F.col("systems")).alias("system_share")
    return counts.join(F.broadcast(totals), group_cols).select(
        *group_cols, "item", "system_count", share
    )


def developer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each developer's ranked systems per month and identify its top-scoring system.

    Developer names are normalized for case and whitespace.
    """
    rankings, info = (
        read_table(spark, data_dir, table) for table in ("ranking_rows", "info_records")
    )
    systems = system_info_with_scores(
        rankings, info, ["developer", "primary_database_model"]
    )
    sort_key = F.struct(F.isnull("score"), -F.col("score"), "system_name")
    return (
        normalize_name_key(
            systems.withColumn("developer_key", F.lower("developer")), "developer_key"
        )
        .groupBy(MONTH, "developer_key")
        .agg(
            F.count("*").alias("system_count"),
            F.zeroifnull(F.sum("score")).alias("total_score"),
            F.count_distinct("primary_database_model").alias("model_count"),
            F.min(sort_key)["system_name"].alias("top_system"),
        )
    )


def score_forecast(
    spark: SparkSession, data_dir: str, *, min_points: int = 3
) -> DataFrame:
    """Forecast each system's score for the month after the latest snapshot, using least-squares linear regression."""
    rankings = read_table(spark, data_dir, "ranking_rows")
    # Offsets are relative to the forecast month, so the regression intercept is the forecast.
    month_offset = (
        month_to_index(MONTH) - month_to_index(F.lit(max_month(rankings))) - 1
    )
    scores = ranked_systems(rankings, ["score"]).dropna(subset="score")
    forecasts = scores.groupBy("dbms").agg(
        F.count("*").cast("int").alias("point_count"),
        F.regr_slope("score", month_offset).alias("slope"),
        F.regr_intercept("score", month_offset).alias("forecast"),
    )
    return forecasts.filter(F.col("point_count") >= min_points)
