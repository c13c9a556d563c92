"""Compute connected components from verified edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from catalogflow.llm.sharing import materialize_narrow
from catalogflow.operators.components import component_roots

EDGE_BATCH_SIZE = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), map each `node` to the smallest node in its component (`root`). Roots have no row.

    Like a map-side combiner, each task first contracts the edges in its own partition, in batches of bounded size.
    This reduces the number of iterations that the distributed contraction needs.
    """
    materialized_edges = materialize_narrow(edges.filter("a != b"))
    return component_roots(
        materialized_edges.mapInArrow(_contract_partition_edges, "a long, b long")
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Connect each node directly to the smallest node in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.record_batch({"a": nodes, "b": nodes[parent]})
