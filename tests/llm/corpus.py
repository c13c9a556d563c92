"""Synthetic documents for tests."""

import random
import re

from pyspark.sql import functions as F

from catalogflow.operators.small import create_local_df

VOCABULARY = [
    a + b + c
    for a in "bdfglmprstv"
    for b in ("a", "e", "i", "o", "ü")
    for c in ("l", "n", "rin", "sken")
]

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = """
    block carried cell copy failure_bits features findings found gaps group hits key kept label length n_rows n_tokens
    n_words offset path probability redacted row score selected shard size slice slot start topic
""".split()


def prose(seed, n_words):
    rng = random.Random(seed)
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"])
        for word in rng.choices(VOCABULARY, k=n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\v\f"),
    (4, "one"),
    (5, "ONE"),
    (6, "Ünï cödé \N{ROCKET} 数据 库 \0 x\x1cy"),
    (7, prose(7, 200_000)),
    (8, "y" * 300_000),
    (9, prose(9, 60)),
    (9, prose(9, 60)),
    (-(2**63), prose(9, 60)),
    (2**63 - 1, prose(10, 60)),
    (None, prose(11, 60)),
]


def documents(spark, rows):
    """Build a corpus DataFrame from (doc_id, text) rows, adding partly null metadata and colliding column names."""
    df = create_local_df(spark, rows, "doc_id long, text string").withColumns(
        {
            "lang": F.when(F.col("doc_id") % 3 != 0, "en"),
            "source": F.when(F.col("doc_id") % 2 != 0, "web"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS}).coalesce(
        3
    )


def plan_uses_python(df):
    return re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        df._jdf.queryExecution().executedPlan().toString(),
    )
