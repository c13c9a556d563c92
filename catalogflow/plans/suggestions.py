"""Jobs that train models on the info table and curator labels to suggest labels and peer groups."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import ATTRIBUTE_COLUMNS, FEATURE_COLUMNS, MONTH
from catalogflow.operators.balance import semi_join
from catalogflow.operators.keyed import normalize_name_key, latest_per_key
from catalogflow.operators.learning import (
    NO_LIMIT,
    cell_terms,
    cross_fit,
    held_out_accuracy,
    fit_term_vectorizer,
    words,
)
from catalogflow.operators.logistic import TermLogisticRegression
from catalogflow.operators.small import create_local_df
from catalogflow.operators.systems import current_labels
from catalogflow.session import concurrently
from catalogflow.sources.inputs import read_table
from catalogflow.sources.tables import write_table
from catalogflow.sources.taxonomies import stored_taxonomy
from catalogflow.workspace import materialize, output_folder

log = logging.getLogger(__name__)

# Convergence tolerance: training stops when an iteration changes the loss or the centroids by less than this.
TOLERANCE = 1e-5


def _load_examples(
    spark: SparkSession, data_dir: str, attributes: list[str], valid_labels: DataFrame
) -> DataFrame:
    """Load each system's latest `attributes`, with its latest label as known_label.

    known_label is null unless the label appears in the single-column DataFrame `valid_labels`.
    """
    info = normalize_name_key(
        read_table(spark, data_dir, "info_records"), "system_name"
    )
    labels = current_labels(
        read_table(spark, data_dir, "labelled_catalogue"), valid_labels.columns
    )
    labels = semi_join(labels, valid_labels, valid_labels.columns)
    systems = latest_per_key(info, ["system_name"], [MONTH, "record_id"], attributes)
    return systems.join(
        labels.toDF("system_name", "known_label"), "system_name", "left"
    )


def _write_outputs(
    suggestions: DataFrame, model: PipelineModel | None, out_dir: str
) -> DataFrame:
    """Write the `suggestions`, their held-out `accuracy` and the `model` (loadable with PipelineModel.load)."""

    def write_suggestions() -> DataFrame:
        stored = write_table(suggestions, f"{out_dir}/suggestions")
        log.info(
            "%s: %s",
            out_dir,
            write_table(held_out_accuracy(stored), f"{out_dir}/accuracy").first(),
        )
        return stored

    def save_model() -> None:
        if model is not None:
            model.write().overwrite().save(f"{out_dir}/model")

    return concurrently(suggestions.sparkSession, write_suggestions, save_model)[0]


def suggest_repo_flag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Predict whether each system has a public code repository, using curator labels as training data.

    A logistic regression on the attributes of each system's latest record estimates the probability of 'Y'. The model
    and its held-out accuracy are saved under `repo_flag`.
    """
    valid_labels = create_local_df(spark, [["Y"], ["N"]], "has_github_repo string")
    systems = _load_examples(spark, data_dir, list(ATTRIBUTE_COLUMNS), valid_labels)
    terms = F.transform(cell_terms(ATTRIBUTE_COLUMNS), lambda term: F.lower(term))
    # Features are not standardized, so regularization limits the influence of rare values.
    classifier = TermLogisticRegression(penalty=0.02, tolerance=tolerance)
    scored, model = cross_fit(
        systems.select("system_name", "known_label", terms.alias("terms")), classifier
    )

    probability = F.when(F.isnull("chances"), 0.5).otherwise(
        F.zeroifnull(F.col("chances")["Y"])
    )
    suggestions = scored.select(
        "system_name", "known_label", probability.alias("probability")
    ).withColumn("suggestion", F.when(F.col("probability") >= 0.5, "Y").otherwise("N"))
    return _write_outputs(
        suggestions, model, f"{output_folder(spark, out_dir)}/repo_flag"
    )


def suggest_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict categories from system descriptions, to suggest missing labels and surface likely mislabelled systems.

    Trains a naive Bayes classifier on the words of each system's latest description. The model and its held-out
    accuracy are saved under `category`.
    """
    valid_labels = stored_taxonomy(spark, data_dir).select("category_label")
    systems = _load_examples(spark, data_dir, ["description"], valid_labels).dropna(
        subset="description"
    )
    examples = systems.select(
        "system_name", "known_label", words("description").alias("terms")
    )
    # Most words are rare, so the default smoothing of 1 would dominate the term counts of small categories.
    scored, model = cross_fit(examples, NaiveBayes(smoothing=0.02))

    candidates = F.arrays_zip(
        F.map_values("chances").alias("confidence"),
        F.map_keys("chances").alias("suggestion"),
    )
    predictions = scored.withColumn("best", F.array_max(candidates))
    suggestions = predictions.select(
        "system_name", "known_label", "best.suggestion", "best.confidence"
    )
    return _write_outputs(
        suggestions, model, f"{output_folder(spark, out_dir)}/category"
    )


def feature_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = 8,
    seed: int = 1,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Cluster systems by technical features, giving curators peer groups that are independent of the site's labels.

    Runs k-means on one-hot encoded feature values, so squared distance reflects the number of features in which two
    systems differ. Each cluster's size and the most frequent value of each feature are written to `cluster_profiles`.
    """
    info = read_table(spark, data_dir, "info_records")
    systems = materialize(
        latest_per_key(
            info, ["system_name"], [MONTH, "record_id"], ["record_id", *FEATURE_COLUMNS]
        )
    )
    if systems.isEmpty():
        clustered = systems.withColumn("cluster_no", F.lit(0))
    else:
        with_terms = systems.withColumn("terms", cell_terms(FEATURE_COLUMNS))
        vectors = fit_term_vectorizer(with_terms, min_rows=1).transform(with_terms)
        kmeans = KMeans(
            k=clusters,
            seed=seed,
            maxIter=NO_LIMIT,
            tol=tolerance,
            predictionCol="cluster_no",
        )
        clustered = kmeans.fit(vectors).transform(vectors)

    profiles = (
        clustered.unpivot("cluster_no", list(FEATURE_COLUMNS), "feature", "value")
        .groupBy("cluster_no", "feature", "value")
        .count()
        .groupBy("cluster_no", "feature")
        .agg(
            F.sum("count").alias("cluster_size"),
            F.max(F.struct("count", "value"))["value"].alias("commonest_value"),
            F.max("count").alias("systems_with_it"),
        )
    )
    write_table(profiles, f"{output_folder(spark, out_dir)}/cluster_profiles")
    return clustered.select("system_name", "record_id", "cluster_no")
