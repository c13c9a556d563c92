"""Score toxicity by matching clauses against a weighted finite-state grammar.

The lexicon classifies words, the grammar scores each clause containing an insult or a harm verb, and a logistic
calibration curve maps a document's total weight and weight per word to a probability. Training on labels adds insults
to the lexicon and fits the curve; without labels, the built-in English lexicon and the default curve are used.
"""

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.network import sigmoid
from catalogflow.llm.samples import clean_labels
from catalogflow.llm.sharing import (
    WorkerCachedObject,
    join_sparse_lookup,
    materialize_narrow,
)
from catalogflow.llm.texts import any_of, make_text_udf, iter_text_slices
from catalogflow.llm.toxicity_grammar import (
    TRIGGERS,
    Grammar,
    attack_grammar,
    clause_symbols,
)
from catalogflow.llm.toxicity_lexicon import (
    MAX_INSULTS,
    Lexicon,
    Words,
    learn_insults,
    with_matching_insults,
)
from catalogflow.workspace import materialize_result, release, scratch_scope

THRESHOLD = 0.7
# Intercept and coefficients for the two `_feature_columns`. One targeted insult in a short text exceeds the threshold.
DEFAULT_CURVE = (-5.0, 2.0, 1.7)
# Lower bound on the word count used for density, so a single word cannot inflate it in a very short text.
MIN_WORDS = 20

_MATCH_FIELDS = "n_words long, n_clauses long, weight double, worst_clause string"
_CLAUSE_END = any_of(b".!?;\n")
_PAUSE_PUNCTUATION = any_of(b",:")
# A double quote directly after a digit is an inch mark and does not open a quotation.
_QUOTATION = re.compile(rb'"(?<![0-9]")[^"\n]*+"')


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon (or an insults DataFrame too large to broadcast) and a calibration curve. Defaults need no training."""

    lexicon: Lexicon | DataFrame = field(default_factory=lambda: Lexicon({}))
    curve: tuple[float, float, float] = DEFAULT_CURVE


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_insults: int = MAX_INSULTS
) -> ToxicityModel:
    """Train on all documents with a label (doc_id, toxic). Above `max_insults` terms, the lexicon is a DataFrame.

    Features come from the text only. Null labels are ignored, and an id with conflicting labels is treated as toxic.
    Texts are never truncated, null texts are treated as empty, and duplicate rows count as separate examples. Returns
    the default model if there are no rows or labels.
    """

    def join_labels() -> DataFrame:
        labelled_docs = join_sparse_lookup(
            docs.select("doc_id", "text"),
            materialize_narrow(clean_labels(labels, "toxic")),
            "doc_id",
        )
        return labelled_docs.select(
            "doc_id", F.make_valid_utf8("text").alias("text"), "label"
        )

    examples = materialize_result(docs.sparkSession, join_labels)
    insults = learn_insults(examples.drop("doc_id"), max_insults)
    lexicon = Lexicon(insults) if isinstance(insults, dict) else insults
    with scratch_scope(docs.sparkSession):
        # Rounded log features have at most a few thousand distinct values, regardless of the number of examples.
        features = [F.round(feature, 1) for feature in _feature_columns(F.col("found"))]
        histogram = (
            _matched(examples, lexicon)
            .select(*features, "row.label")
            .toDF("weight", "density", "label")
        )
        counts = sorted(histogram.groupBy(histogram.columns).count().collect())
    release(examples)
    return ToxicityModel(
        lexicon, _fit_calibration(np.array(counts, float).reshape(-1, 4))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id, score (0 to 1), n_clauses matched, their total weight and the lowercased worst_clause.

    Texts are never truncated. Null or empty texts have no matches and get the minimum score. Duplicate rows and null
    ids are preserved. Ties for worst_clause go to the first clause. Extra columns are ignored, and empty input returns
    no rows.
    """
    matches = _matched(docs.select("doc_id", "text"), model.lexicon)
    score = _toxicity_probability(F.col("found"), model.curve).alias("score")
    return matches.select(
        "row.doc_id", score, "found.n_clauses", "found.weight", "found.worst_clause"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`, preserving all columns."""
    return (
        _matched(docs, model.lexicon)
        .filter(_toxicity_probability(F.col("found"), model.curve) < threshold)
        .select("row.*")
    )


def _matched(docs: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Return each input `row` with its grammar match results in `found`.

    If the lexicon is a DataFrame, each task receives only the insults that occur in its texts.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.make_valid_utf8("text").alias("text")
    )
    if isinstance(lexicon, Lexicon):
        lexicon_and_grammar = WorkerCachedObject(
            docs.sparkSession, (lexicon, attack_grammar())
        )
        match_col = make_text_udf(
            lambda batch: _match_grammar(Words(batch), *lexicon_and_grammar.value),
            _MATCH_FIELDS,
        )("text")
        return rows.select("row", match_col.alias("found"))
    grammar = WorkerCachedObject(docs.sparkSession, attack_grammar())

    def match_batch(texts: pa.Array, insults: pa.Array) -> pa.Array:
        results = []
        for row_slice in iter_text_slices(texts):
            slice_lexicon = Lexicon(
                {
                    entry["key"]: entry["weight"]
                    for entry in insults[row_slice].flatten().to_pylist()
                }
            )
            results.append(
                pa.record_batch(
                    _match_grammar(
                        Words(texts[row_slice]), slice_lexicon, grammar.value
                    )
                ).to_struct_array()
            )
        return pa.concat_arrays(results)

    match_col = F.arrow_udf(match_batch, _MATCH_FIELDS)("text", "insults")
    return with_matching_insults(rows, lexicon).select("row", match_col.alias("found"))


def _match_grammar(
    words: Words, lexicon: Lexicon, grammar: Grammar
) -> dict[str, np.ndarray | pa.Array]:
    """Run the grammar on clauses that contain a trigger word. Quotations must open and close on the same line."""
    texts = words.texts
    word_starts = words.spans.starts
    n_texts = len(words.spans.counts)
    symbols, weights = lexicon.look_up(words)
    clause_bounds = np.append(-1, np.flatnonzero(texts.flags(_CLAUSE_END)))
    candidate_clauses = np.unique(
        np.searchsorted(clause_bounds, word_starts[np.isin(symbols, TRIGGERS)])
    )
    clause_starts = clause_bounds[candidate_clauses - 1] + 1
    clause_ends = clause_bounds[candidate_clauses]
    quote_offsets = np.array(
        [(match.start(), match.end() - 1) for match in _QUOTATION.finditer(texts.data)],
        np.int64,
    ).ravel()
    doc_indices = np.searchsorted(texts.offsets, clause_starts, "right") - 1
    after_pause = np.zeros(len(word_starts) + 1, bool)
    after_pause[
        word_starts.searchsorted(np.flatnonzero(texts.flags(_PAUSE_PUNCTUATION)))
    ] = True

    n_clauses = np.zeros(n_texts, np.int64)
    total_weights = np.zeros(n_texts)
    max_weights = np.zeros(n_texts)
    worst_clauses: list[str | None] = [None] * n_texts
    for doc_index, start, end in zip(doc_indices, clause_starts, clause_ends):
        word_slice = slice(*word_starts.searchsorted((start, end)))
        is_quoted = quote_offsets.searchsorted(word_starts[word_slice]) % 2 == 1
        columns = (
            symbols[word_slice],
            weights[word_slice],
            is_quoted,
            after_pause[word_slice],
        )
        weight = grammar.score(
            clause_symbols(zip(*(column.tolist() for column in columns)))
        )
        n_clauses[doc_index] += weight > 0
        total_weights[doc_index] += weight
        if weight > max_weights[doc_index]:
            max_weights[doc_index], worst_clauses[doc_index] = (
                weight,
                texts.data[start:end].decode().strip(),
            )
    return {
        "n_words": words.spans.counts,
        "n_clauses": n_clauses,
        "weight": total_weights,
        "worst_clause": pa.array(worst_clauses, pa.string()),
    }


def _feature_columns(match_col: Column) -> list[Column]:
    return [
        F.log1p(match_col["weight"]),
        F.log1p(
            100
            * match_col["weight"]
            / F.greatest(match_col["n_words"], F.lit(MIN_WORDS))
        ),
    ]


def _toxicity_probability(
    match_col: Column, coefs: tuple[float, float, float]
) -> Column:
    log_odds = sum(
        (
            coef * feature
            for coef, feature in zip(coefs[1:], _feature_columns(match_col))
        ),
        F.lit(coefs[0]),
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit_calibration(histogram: np.ndarray) -> tuple[float, float, float]:
    """Fit logistic regression to (weight, density, label, count) rows, with a unit Gaussian prior at DEFAULT_CURVE."""
    features, (labels, counts) = (
        np.insert(histogram[:, :2], 0, 1, axis=1),
        histogram[:, 2:].T,
    )

    def loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + np.square(coefs - DEFAULT_CURVE).sum() / 2
        )

    coefs, step = np.array(DEFAULT_CURVE), np.ones(3)
    while np.abs(step).max() > 1e-6:
        predicted = sigmoid(features @ coefs)
        gradient = features.T @ (counts * (predicted - labels)) + coefs - DEFAULT_CURVE
        step = np.linalg.solve(
            features.T * (counts * predicted * (1 - predicted)) @ features + np.eye(3),
            gradient,
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    return tuple(coefs.tolist())
