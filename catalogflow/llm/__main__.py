"""The command line of the corpus jobs: python -m catalogflow.llm list, or run JOB DATA_DIR."""

import argparse
from collections.abc import Sequence

from catalogflow.cli import run_command
from catalogflow.llm import jobs

JOBS = (
    jobs.near_duplicate_components,
    jobs.embedding_neighbours,
    jobs.quality_verdicts,
    jobs.rule_ablations,
    jobs.token_file_counts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.secret_findings,
    jobs.source_mix,
    jobs.balanced_shards,
    jobs.packed_sequences,
    jobs.deduplicated_lines,
    jobs.conversation_prefixes,
    jobs.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus CLI."""
    parser = argparse.ArgumentParser(
        prog="catalogflow.llm", description="Prepare a text corpus for training."
    )
    run_command(parser, {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
