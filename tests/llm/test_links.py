from pyspark.sql import functions as F

from catalogflow.llm import links
from catalogflow.operators.components import component_roots
from tests.support.compare import assert_rows


def test_resolves_connected_components_across_multiple_partitions(spark, monkeypatch):
    partition_ids = set()

    def component_roots_spy(edges):
        partition_ids.update(edges.select(F.spark_partition_id()).collect())
        return component_roots(edges)

    monkeypatch.setattr(links, "component_roots", component_roots_spy)
    chains = spark.range(60).filter("id % 10 != 0").selectExpr("id AS a", "id - 1 AS b")
    assert_rows(
        links.find_connected_components(chains),
        [(node, node - node % 10) for node in range(60) if node % 10],
    )
    assert len(partition_ids) >= min(spark.sparkContext.defaultParallelism, 2)
