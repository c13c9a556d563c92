"""The toxic text and the credential in this module are synthetic test data."""

from contextlib import nullcontext

import numpy as np
import pytest

import corpus_pipeline
from catalogflow.llm.jobs import (
    END_OF_DOCUMENT_ID,
    MIX_KEEP_FRACTION,
    MIX_TARGETS,
    SEQUENCE_LENGTH,
)
from catalogflow.llm.mixing import calibrate_sampling_probabilities, draw
from catalogflow.llm.packing import assemble_sequences
from catalogflow.llm.secret_scan import PLACEHOLDER
from catalogflow.llm.tokenizing import broadcast_encoder
from catalogflow.llm.topics import with_topics
from catalogflow.sources.manifests import read_output
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import load

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, out_dir, tokenizer, configure
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "1234567"})
    clean_texts = {doc_id: prose(doc_id, 200) for doc_id in range(10, 210)}
    dirty_texts = {
        1: "I will kill you, you idiot.",
        300: clean_texts[10],
        301: clean_texts[11] + " more",
        302: "token=4be1c7790a3fd2e865",
    }
    documents(spark, (clean_texts | dirty_texts).items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.sql("SELECT 10L AS doc_id, 0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    segments_df = corpus_pipeline.run(spark, str(tmp_path), out_dir)

    def read_stage_texts(stage):
        return dict(
            read_output(spark, f"{out_dir}/{stage}").select("doc_id", "text").collect()
        )

    assert read_stage_texts("toxicity").keys() == {*clean_texts, 300, 301, 302}
    assert read_stage_texts("near_duplicates").keys() == {*clean_texts, 302}
    assert read_stage_texts("secrets") == clean_texts | {302: f"token={PLACEHOLDER}"}
    assert (
        read_output(spark, f"{out_dir}/secrets")
        .filter("n_chars != length(text)")
        .isEmpty()
    )
    sampled_texts = read_stage_texts("mixing")
    assert (
        sampled_texts.items() < read_stage_texts("secrets").items()
        and 95 < len(sampled_texts) < 145
    )
    token_counts = [
        (doc_id, len(tokenizer.encode(text)) + 1)
        for doc_id, text in sampled_texts.items()
    ]
    assert_rows(segments_df.groupBy("doc_id").sum("length"), token_counts)
    assert_rows(
        read_output(spark, f"{out_dir}/sequences").groupBy().sum("n_tokens"),
        [[sum(dict(token_counts).values())]],
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1234567"


def test_packing_stage_preserves_all_tokens(spark, tiny_dir, tokenizer):
    texts = {
        doc_id: prose(doc_id, n_words)
        for doc_id, n_words in enumerate([3000, 200, 50, 0])
    }
    segments_df = corpus_pipeline.pack(spark, documents(spark, texts.items()), tiny_dir)
    sequences = dict(
        assemble_sequences(segments_df, SEQUENCE_LENGTH)
        .select("sequence_id", "ids")
        .collect()
    )
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for segment in sorted(segments_df.collect(), key=lambda segment: segment.start):
        token_ids = np.frombuffer(sequences[segment.sequence_id], "<u4")
        tokens_by_doc[segment.doc_id] += token_ids[segment.offset :][
            : segment.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, END_OF_DOCUMENT_ID]
        for doc_id, text in texts.items()
    }


def test_resume_reruns_only_incomplete_and_stale_stages(
    spark, tiny_dir, out_dir, monkeypatch
):
    def run(broken=None, resume=False):
        started_stages = []

        def make_stage(name):
            def apply(spark, docs, sf_dir):
                started_stages.append(name)
                return docs.filter(
                    "raise_error('stopped') IS NULL" if name == broken else "true"
                )

            return name, apply

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"]
        )
        with pytest.raises(Exception, match="stopped") if broken else nullcontext():
            assert (
                corpus_pipeline.run(spark, tiny_dir, out_dir, resume=resume).count()
                == n_documents
            )
        return "".join(started_stages)

    n_documents = len(load(tiny_dir, "documents"))
    assert [run(broken="b"), run(resume=True), run(resume=True)] == ["ab", "bc", ""]
    assert [run(broken="b"), run(resume=True)] == ["ab", "bc"]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, odd_docs, tiny_dir, name):
    result_df = STAGES[name](spark, odd_docs, tiny_dir)
    if name == "packing":
        assert_rows(
            result_df.filter("start = 0").select("doc_id"),
            [row[:1] for row in EDGE_CASE_ROWS],
        )
        return
    assert result_df.dtypes == odd_docs.dtypes
    if name == "mixing":
        topics_df = with_topics(odd_docs, encoder=broadcast_encoder(spark))
        sampling_decisions = draw(
            topics_df,
            calibrate_sampling_probabilities(topics_df, MIX_TARGETS, MIX_KEEP_FRACTION),
            MIX_TARGETS,
        ).collect()
        assert (
            sum(
                row.n_tokens * (row.probability - MIX_KEEP_FRACTION)
                for row in sampling_decisions
            )
            <= 1e-6
        )
        assert_rows(
            result_df,
            [
                row
                for row, decision in zip(collect_rows(odd_docs), sampling_decisions)
                if decision.selected
            ],
        )
    else:
        assert_rows(
            result_df,
            collect_rows(
                odd_docs.filter(
                    "doc_id NOT IN (5, 9)" if name == "near_duplicates" else "true"
                )
            ),
        )


def test_deduplication_keeps_one_row_per_doc_id(spark, tiny_dir):
    docs = documents(
        spark, [(1, "same"), (1, "same"), (2, "short"), (2, "the longer text")]
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, docs, tiny_dir)
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "same"), (2, "the longer text")]
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, no_docs, tiny_dir, name):
    assert STAGES[name](spark, no_docs, tiny_dir).collect() == []
