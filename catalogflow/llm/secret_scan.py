"""Credential detection and redaction.

A broad regex extracts candidates, and a random forest trained on labelled findings filters out false positives. The
forest is compiled to a SQL expression, so the whole scan is a single pass of built-in functions with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.samples import bounded_sample
from catalogflow.llm.secret_features import CONTEXT_CHARS, features
from catalogflow.llm.secret_patterns import CANDIDATE_PATTERN, VALUE_PREFIX_PATTERN
from catalogflow.operators.small import create_local_df
from catalogflow.sources.manifests import read_output
from catalogflow.sources.tables import write_table
from catalogflow.workspace import materialize, scratch_scope

PLACEHOLDER = "[REDACTED]"

_FINDING_COLUMNS = ["value", "path", "before", "after"]


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL over the feature array `f`: 1 for a secret, 0 for a false positive."""

    trees: tuple[str, ...]

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> "SecretForest":
        """Compile the trees of a fitted model to SQL."""
        return cls(
            tuple(
                _subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
                for tree in model.trees
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretForest":
        """Load the forest most recently saved to `path`."""
        return cls(
            tuple(sorted(row.tree for row in read_output(spark, path).collect()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest so that later scans can reuse it without retraining."""
        write_table(create_local_df(spark, zip(self.trees), "tree string"), path)

    def votes(self, features_col: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature array in `features_col`."""
        return F.expr(
            f"transform({features_col}, f -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def train_forest(
    findings: DataFrame,
    n_trees: int = 25,
    max_depth: int = 12,
    max_findings: int = 100_000,
    seed: int = 0,
) -> SecretForest:
    """Train on up to `max_findings` labelled findings with columns value, path, before, after and is_secret.

    Unlabelled and duplicate findings are dropped. If none remain, the forest classifies every candidate as a secret.
    """
    with scratch_scope(findings.sparkSession):
        labelled = materialize(
            findings.filter("is_secret IS NOT NULL")
            .select(*_FINDING_COLUMNS, "is_secret")
            .distinct()
        )
        sample = bounded_sample(labelled, max_findings, *labelled.columns, seed=seed)
        label = F.col("is_secret").cast("double").alias("label")
        train_df = materialize(
            sample.select(
                features(*map(F.col, _FINDING_COLUMNS)).alias("features"), label
            )
        )
        if train_df.isEmpty():
            return SecretForest(("1",))
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.75",
            seed=seed,
        )
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector(F.col("features")))
        )
    return SecretForest.of(model)


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `findings` and `redacted_text`, in which each secret is replaced with `PLACEHOLDER`.

    Each finding has start (a zero-based code point offset), length, value, before, after, probability and is_secret.
    Rejected candidates are included so that reviewed findings can be used for retraining. `path_col` names the column
    holding the document's source path.

    Each row is scanned in full and independently, so duplicate rows and null ids are preserved. Null text has no
    findings and stays null, and a null path is treated as empty. Existing `findings` and `redacted_text` columns are
    overwritten, and all others are preserved. Empty input returns no rows.
    """
    scanned = _scan(docs, forest, path_col, threshold)
    row = (
        F.col("row")
        .withField("findings", F.col("findings"))
        .withField("redacted_text", F.col("redacted"))
    )
    return scanned.select(row.alias("row")).select("row.*")


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the same rows and columns, with `text` redacted as in `scan_secrets`."""
    row = F.col("row").withField("text", F.col("redacted"))
    return (
        _scan(docs, forest, path_col, threshold)
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan(
    docs: DataFrame, forest: SecretForest, path_col: str, threshold: float
) -> DataFrame:
    """Split each text into candidates (`hits`) and surrounding `gaps`, classify the hits and rebuild it redacted."""
    text = F.col("row.text")
    hits = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(CANDIDATE_PATTERN), 0
    )
    segmented = docs.select(
        F.struct("*").alias("row"),
        F.col(path_col).cast("string").alias("path"),
        hits.alias("hits"),
    )
    segmented = segmented.withColumn(
        "gaps", F.when(F.size("hits") > 0, F.split(text, CANDIDATE_PATTERN))
    )
    end_offsets = _prefix_sums(
        F.transform("hits", lambda hit, i: F.length(F.get("gaps", i)) + F.length(hit))
    )

    def build_candidate(end: Column, i: Column) -> Column:
        hit = F.get("hits", i)
        value = F.regexp_replace(hit, VALUE_PREFIX_PATTERN, "")
        before = F.concat(
            F.right(F.get("gaps", i), F.lit(CONTEXT_CHARS)),
            F.regexp_extract(hit, VALUE_PREFIX_PATTERN, 0),
        )
        return F.struct(
            (end - F.length(value)).alias("start"),
            F.length(value).alias("length"),
            value.alias("value"),
            before.alias("before"),
            F.left(F.get("gaps", i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        )

    def extract_features(candidate: Column) -> Column:
        return features(
            candidate["value"], F.col("path"), candidate["before"], candidate["after"]
        )

    def classify(candidate: Column, probability: Column) -> Column:
        return candidate.withField("probability", probability).withField(
            "is_secret", probability >= threshold
        )

    def redact_segment(finding: Column, i: Column) -> Column:
        replacement = F.when(finding["is_secret"], PLACEHOLDER).otherwise(
            finding["value"]
        )
        return F.concat(
            F.regexp_extract(F.get("hits", i), VALUE_PREFIX_PATTERN, 0),
            replacement,
            F.get("gaps", i + 1),
        )

    with_candidates = segmented.withColumn(
        "candidates", F.transform(end_offsets, build_candidate)
    )
    with_features = with_candidates.withColumn(
        "features", F.transform("candidates", extract_features)
    )
    classified = with_features.withColumn(
        "findings", F.zip_with("candidates", forest.votes("features"), classify)
    )
    redacted = F.concat(
        F.get("gaps", 0), F.array_join(F.transform("findings", redact_segment), "")
    )
    return classified.select(
        "row", "findings", F.coalesce(redacted, text).alias("redacted")
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums by stride doubling, since appending one element at a time is quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda total, i: total + F.zeroifnull(F.get(acc, i - stride))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))),
        values.cast("array<int>"),
        scan_step,
    )


def _subtree_to_sql(lines: Iterator[str]) -> str:
    """Convert a `toDebugString` subtree to SQL: either a leaf, or a split with two branches separated by 'Else'."""
    line = next(lines)
    if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        left = _subtree_to_sql(lines)
        _ = next(lines)
        right = _subtree_to_sql(lines)
        return f"if(f[{split[1]}] <= {split[2]}D, {left}, {right})"
    return str(round(float(line.split(":")[1])))
