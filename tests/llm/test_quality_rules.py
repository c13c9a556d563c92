import random
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from catalogflow.llm.jobs import quality_verdicts
from catalogflow.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    compute_ablations,
    apply_policy,
    build_metrics_table,
    rule_mask,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_words
from tests.support.compare import assert_rows
from tests.support.tables import load

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic texts, each mapped to the quality rules it fails.
QUALITY_CASES = {
    prose(1, 100): [],
    prose(2, 19): ["too_short"],
    prose(3, 40).replace("\n", " ") * 2: ["repeated_passages"],
    prose(4, 100).replace(" ", "# "): ["symbol_heavy"],
    prose(5, 100).upper(): ["shouting"],
    prose(6, 10).upper(): ["too_short", "shouting"],
    " ".join(f"{word} {word}" for word in prose(7, 40).split()): ["stuttering"],
    " ".join(map(str, range(1000, 1040))): ["digit_heavy"],
    prose(8, 150).replace(".", ""): ["unpunctuated"],
    prose(9, 150)
    .replace(".", "")
    .replace(" ", "longerending "): ["unpunctuated", "odd_word_length"],
}


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_naive_counts(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "A ",
        "\n",
        " ",
        "é#",
        "\r\n",
        "a-word-of-over-sixteen-bytes\n",
        " ",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, "".join(rng.choices(parts[: n % 11 + 1], k=n % 70)))
            for n in range(100, 900)
        ),
    ]
    metrics = build_metrics_table(documents(spark, rows))
    assert_rows(
        metrics.select(BASE_COLUMNS),
        [(doc_id, *measured(text)) for doc_id, text in rows],
    )


def test_saved_metrics_support_all_policies_and_ablations(spark, out_dir):
    build_metrics_table(documents(spark, enumerate(QUALITY_CASES)), path=out_dir)
    metrics = spark.read.parquet(out_dir)
    assert_rows(
        metrics.select("doc_id", "failure_bits"),
        enumerate(map(rule_mask, QUALITY_CASES.values())),
    )
    assert_rows(
        apply_policy(metrics).filter("kept").select("doc_id", "policy_version"),
        [(0, 2), (8, 2)],
    )
    assert (
        apply_policy(apply_policy(metrics), BASE_POLICY)
        .filter("kept AND policy_version = 1")
        .count()
        == 7
    )

    report = {row.rule: row for row in compute_ablations(metrics).collect()}
    for rule in RULES:
        fatal, warnings = (
            tuple(set(names) - {rule})
            for names in (CURRENT_POLICY.fatal, CURRENT_POLICY.warnings)
        )
        ablated_policy = replace(CURRENT_POLICY, fatal=fatal, warnings=warnings)
        assert (
            report[rule].regained
            == metrics.filter(ablated_policy.keeps(F.col("failure_bits"))).count() - 2
        )
        assert report[rule].failing == sum(
            rule in failed_rules for failed_rules in QUALITY_CASES.values()
        )
    assert (report["shouting"].ever_with, report["shouting"].always_with) == (
        rule_mask(["too_short"]),
        0,
    )
    assert report["odd_word_length"].always_with == rule_mask(["unpunctuated"])


def test_verdicts_match_sample_labels(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    expected_metrics = [
        (row["doc_id"], *measured(row["text"])) for row in load(sample_dir, "documents")
    ]
    expected_rows = [
        (*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected_metrics
    ]
    assert_rows(verdicts.select(*BASE_COLUMNS, "base_failed"), expected_rows)
    assert verdicts.filter("base_failed AND kept").isEmpty()
    labelled = verdicts.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert labelled.filter("kept != (quality = 1)").count() <= 0.02 * labelled.count()


def test_handles_empty_input(no_docs):
    metrics = build_metrics_table(no_docs)
    assert apply_policy(metrics).count() == compute_ablations(metrics).count() == 0
