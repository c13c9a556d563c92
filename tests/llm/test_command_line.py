from catalogflow.llm.__main__ import JOBS, main
from tests.support.compare import assert_rows
from tests.support.tables import load


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        job.__name__ for job in JOBS
    ]


def test_run_saves_job_output(spark, tiny_dir, out_dir):
    main(["run", "quality_verdicts", tiny_dir, "--save", out_dir])
    assert_rows(
        spark.read.parquet(out_dir).select("doc_id"),
        [(row["doc_id"],) for row in load(tiny_dir, "documents")],
    )
