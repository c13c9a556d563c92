"""Train Spark ML classifiers to predict curated labels from the terms that describe a system.

Each term gets its own feature index. Terms unique to one system are excluded: they could appear in training or in
scoring but never both, and such terms (full descriptions, for example) are the ones that grow with the data.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from catalogflow.functions.text import constant
from catalogflow.session import concurrently
from catalogflow.workspace import materialize

FOLDS = 3
# Used for Spark ML limits that cannot be disabled, so fitting stops on the convergence tolerance instead.
NO_LIMIT = 2**31 - 1


def words(text: Column | str) -> Column:
    """Tokenize the full text into lowercase words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def cell_terms(columns: Sequence[str]) -> Column:
    """Build one 'column=value' term per column. Null is treated as a distinct value."""
    return F.array(*(F.concat_ws("=", F.lit(name), name) for name in columns))


def fit_term_vectorizer(df: DataFrame, min_rows: int) -> CountVectorizerModel:
    """Fit a binary vectorizer from `terms` to `features`, keeping terms that occur in at least `min_rows` rows."""
    params = {"inputCol": "terms", "outputCol": "features", "binary": True}
    vectorizer = CountVectorizer(minDF=min_rows, vocabSize=NO_LIMIT, **params).fit(df)
    return (
        vectorizer
        if vectorizer.vocabulary
        else CountVectorizerModel.from_vocabulary([""], **params)
    )


def cross_fit(
    examples: DataFrame, classifier: Estimator
) -> tuple[DataFrame, PipelineModel | None]:
    """Compute out-of-fold scores for (system_name, terms, known_label) rows.

    Labelled systems are hashed into folds by name, and each fold is scored by a model trained on the others, giving
    a fair accuracy estimate. Unlabelled systems are scored by a model trained on all labels, which is also returned.
    The score is `chances`, a map from label to probability, and is null where there was no training data.
    """
    examples = materialize(examples)
    vectorizer = fit_term_vectorizer(examples, min_rows=2)
    examples = materialize(vectorizer.transform(examples).drop("terms"))
    fold, label_counts = _assign_folds(examples)
    fold_ids = [*sorted({row.fold for row in label_counts}), None]

    def train_excluding_fold(fold_id: int | None) -> PipelineModel | None:
        labels = sorted(
            {row.known_label for row in label_counts if row.fold != fold_id}
        )
        return _train(
            examples.filter(fold.isNotNull() & ~fold.eqNullSafe(fold_id)),
            labels,
            vectorizer,
            classifier,
        )

    models = concurrently(
        examples.sparkSession,
        *(partial(train_excluding_fold, fold_id) for fold_id in fold_ids)
    )
    scored = [
        _score(examples.filter(fold.eqNullSafe(fold_id)), model)
        for fold_id, model in zip(fold_ids, models)
    ]
    return reduce(DataFrame.union, scored).drop("features"), models[-1]


def _assign_folds(examples: DataFrame) -> tuple[Column, list[Row]]:
    """Return the fold expression and per-fold label counts. Reseed if multiple labelled rows all hash to one fold."""
    for seed in count():
        fold = F.when(
            F.isnotnull("known_label"),
            F.pmod(F.xxhash64("system_name", F.lit(seed)), F.lit(FOLDS)),
        )
        per_label = (
            examples.dropna(subset="known_label")
            .groupBy(fold.alias("fold"), "known_label")
            .count()
        )
        counts = per_label.collect()  # One row per fold and class.
        if (
            len({row.fold for row in counts}) > 1
            or sum(row["count"] for row in counts) < 2
        ):
            return fold, counts


def _train(
    examples: DataFrame,
    labels: list[str],
    vectorizer: CountVectorizerModel,
    classifier: Estimator,
) -> PipelineModel | None:
    if not labels:
        return None
    label_index = (
        F.array_position(constant(labels, "array<string>"), F.col("known_label")) - 1
    )
    model = classifier.copy().fit(
        examples.select("features", label_index.alias("label"))
    )
    if isinstance(model, HasTrainingSummary):
        # The summary references the session, which Spark 4.1 cannot serialize once it has observed any metric.
        model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    decoder = IndexToString(
        inputCol="prediction", outputCol="suggestion", labels=labels
    )
    return PipelineModel([vectorizer, model, decoder])


def _score(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("chances", F.lit(None).cast("map<string, double>"))
    _, classifier, decoder = model.stages
    labels = decoder.getLabels()
    probabilities = F.slice(vector_to_array(F.col("probability")), 1, len(labels))
    label_probabilities = F.map_from_arrays(
        constant(labels, "array<string>"), probabilities
    )
    return classifier.transform(df).select(
        *df.columns, label_probabilities.alias("chances")
    )


def held_out_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the labelled system count, the accuracy and the majority-class baseline."""
    per_label = (
        suggestions.dropna(subset="known_label")
        .groupBy("known_label")
        .agg(
            F.count("*").alias("systems"),
            F.count_if(F.col("suggestion") == F.col("known_label")).alias("hits"),
        )
    )
    return per_label.agg(
        F.zeroifnull(F.sum("systems")).alias("labelled_systems"),
        (F.sum("hits") / F.sum("systems")).alias("accuracy"),
        (F.max("systems") / F.sum("systems")).alias("commonest_label_share"),
    )
