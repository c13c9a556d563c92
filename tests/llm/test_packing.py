import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from catalogflow.llm import tokenizing
from catalogflow.llm.jobs import packed_sequences
from catalogflow.llm.packing import (
    assemble_sequences,
    chunk_documents,
    first_fit,
    pack_chunks,
)
from catalogflow.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import load

FRAGMENTS = [
    *[" ", " ", "\n", "\r\n", "\t", " ", " ", "　", "\x85", "\x1c", "\0", "﻿", "᠎"],
    *[
        "word",
        "Word",
        "unbelievable",
        "'s",
        "'",
        "ll",
        "42",
        ".",
        "!?",
        "é",
        "ß",
        "é",
        "数据",
        "\N{ROCKET}",
        "«",
        "’",
    ],
    *["<|endoftext|>", "<", "aaaaaaa", "-----", "\U0001e030"],
]


def reference_chunks(tokenizer, rows, length):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), length):
            yield doc_id, start, len(ids[start : start + length]), len(ids), ids[
                start : start + length
            ].tobytes()


def collect_sequences(rows, max_length):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= max_length
    return sequences


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_with_small_cache(monkeypatch, vocabulary):
    monkeypatch.setattr(tokenizing, "CACHE_WORDS", 64)
    monkeypatch.setattr(tokenizing, "CACHE_IDS", 4000)
    definition = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(1)
    for _ in range(300):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))
            for _ in range(rng.randrange(1, 30))
        ]
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts), 1)
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


@settings(derandomize=True, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=70))
def test_first_fit_tournament_tree_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        first_bin = next(
            index for index, used in enumerate(bin_loads) if used + length <= 20
        )
        expected.append((first_bin, bin_loads[first_bin]))
        bin_loads[first_bin] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_edge_case_rows_round_trip_through_sequences(odd_docs, tokenizer):
    packed = pack_chunks(
        chunk_documents(odd_docs, 512, 1).selectExpr("*", "'old' AS offset"),
        512,
        group_size=300,
    )
    assert_rows(
        packed.drop("sequence_id", "offset"),
        reference_chunks(tokenizer, EDGE_CASE_ROWS, 512),
    )
    sequences = collect_sequences(packed.collect(), 512)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    for row in assemble_sequences(packed, 512).collect():
        chunks = sequences.pop(row.sequence_id)
        assert row.doc_ids == [chunk.doc_id for chunk in chunks]
        assert row.ids[: 4 * row.n_tokens] == b"".join(chunk.ids for chunk in chunks)
    assert not sequences


@pytest.mark.parametrize(
    ("n_tokens", "expected"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, n_tokens, expected):
    packed = pack_chunks(
        chunk_documents(documents(spark, [(1, "")] * n_tokens), 8, 1), 8
    )
    assert (
        np.frombuffer(
            assemble_sequences(packed, 8, pad_id=9).first().ids, "<u4"
        ).tolist()
        == expected
    )


def test_packs_all_sample_tokens_with_low_padding_overhead(spark, tiny_dir, tokenizer):
    rows = packed_sequences(spark, tiny_dir).collect()
    texts = [(row["doc_id"], row["text"]) for row in load(tiny_dir, "documents")]
    expected = [
        (*span, zlib.crc32(ids), total)
        for *span, total, ids in reference_chunks(tokenizer, texts, 2048)
    ]
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert (
        len(collect_sequences(rows, 2048))
        <= 1.02 * sum(row.length for row in rows) / 2048 + 1
    )


def test_packing_is_independent_of_partitioning_and_spreads_duplicates(spark):
    docs = documents(
        spark,
        [(doc_id, prose(doc_id, doc_id % 40)) for doc_id in range(200)]
        + [(7, "copy")] * 200,
    )
    first, second = (
        pack_chunks(chunk_documents(docs.repartition(n), 64, 1), 64, group_size=50)
        for n in (2, 5)
    )
    assert_rows(first, collect_rows(second))
    assert max(Counter(row.sequence_id >> 32 for row in first.collect()).values()) < 100


def test_first_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([9], 8)


def test_each_group_is_packed_in_its_own_partition(spark):
    chunks = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "id % 7 + 1 AS length", "8L AS doc_tokens"
    )
    packed = pack_chunks(chunks, 16, group_size=100)
    assignments = (
        packed.selectExpr("spark_partition_id() AS task", "sequence_id >> 32 AS group")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.task for row in assignments}) == 30
