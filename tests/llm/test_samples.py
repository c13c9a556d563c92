from pyspark.sql import functions as F

from catalogflow.llm.samples import bounded_sample
from catalogflow.llm.topics import with_topics
from tests.llm.corpus import documents, prose
from tests.support.compare import assert_rows, collect_rows


def test_sample_reaches_udf_in_hash_order_without_extra_shuffle(spark, as_if_large):
    sample = bounded_sample(spark.range(5000), 300, "id")
    udf_output = sample.select(
        F.arrow_udf(lambda hashes: hashes, "long")(F.xxhash64("id", F.lit(0)))
    )
    hashes = udf_output.toArrow().column(0).to_pylist()
    assert hashes == sorted(hashes) and 250 < len(hashes) <= 300
    assert "Limit" not in udf_output._jdf.queryExecution().executedPlan().toString()


def test_topics_do_not_depend_on_partitioning(spark, as_if_large):
    docs = documents(
        spark, [(doc_id, prose(doc_id, 40)) for doc_id in range(300)]
    ).select("doc_id", "text")
    assert_rows(
        with_topics(docs.repartition(7), sample_size=60),
        collect_rows(with_topics(docs, sample_size=60)),
    )
