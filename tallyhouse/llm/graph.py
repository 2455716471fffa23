"""Connected components of the near-duplicate graph.

Each task first contracts its local edges in chunks of bounded size. The distributed passes then only
need to merge the local components that share a node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialize


def connected_components(edges_df: DataFrame, chunk_size: int = 2**20) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the ``lowest`` node in its component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield _contract_edges(buffer)
                    buffer = []
        if buffer:
            yield _contract_edges(buffer)

    edges_df = materialize(edges_df)
    node_type = edges_df.schema[0].dataType.simpleString()
    coalesced_df = edges_df.coalesce(1 + edges_df.count() // chunk_size)
    local_components_df = materialize(
        coalesced_df.mapInArrow(
            contract_partition, f"node {node_type}, root {node_type}"
        )
    )
    global_components_df = find_connected_components(
        local_components_df, member="root", link="node"
    )
    node_roots_df = local_components_df.groupBy("node").agg(F.min("root").alias("root"))
    labelled_df = salted_join(
        node_roots_df, global_components_df, ["root"], "left", ["node"]
    )
    return materialize(labelled_df.select("node", F.col("group_id").alias("lowest")))


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given edges ``src`` to ``dst``."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_batches(batches).columns
    nodes = pa.concat_arrays(endpoints).unique().sort()
    src, dst = (pc.index_in(column, nodes).to_numpy() for column in endpoints)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(find_component_roots(len(nodes), src, dst))}
    )
