"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import mix64
from kerbline.llm.steps import Store
from kerbline.llm.tasks import Columns, map_groups


def connected_components(
    edges: DataFrame, store: Store, shard_edges: int = 1_000_000, level: int = 0
) -> DataFrame:
    """Label each `node` of the materialized (`a`, `b`) edges with a node of its `component`.

    Edges are hash-partitioned into shards of about `shard_edges` rows, which spreads a node's edges
    over all shards. Each shard merges its locally connected nodes, and the contracted graph is then
    processed recursively. Nodes merge towards the lowest hash, which is salted with the level, so
    the number of levels is logarithmic regardless of the graph's shape.
    """
    num_shards = edges.count() // shard_edges + 1
    sharded_df = edges.withColumn(
        "shard", F.pmod(F.xxhash64("a", "b"), F.lit(num_shards))
    )
    schema = "node bigint, root bigint, lot bigint"
    roots = store(
        map_groups(sharded_df, "shard", partial(_find_component_roots, level), schema)
    )
    if num_shards == 1:
        return roots.select("node", F.col("root").alias("component"))
    parents = store(roots.groupBy("node").agg(F.min_by("root", "lot").alias("parent")))
    contracted_edges = (
        roots.join(parents.toDF("node", "a"), "node")
        .join(parents.toDF("root", "b"), "root")
        .filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    parent_components = connected_components(
        store(contracted_edges), store, shard_edges, level + 1
    )
    labelled_df = parents.join(
        parent_components.toDF("parent", "component"), "parent", "left"
    )
    return store(
        labelled_df.select("node", F.coalesce("component", "parent").alias("component"))
    )


def _find_component_roots(level: int, edges: pa.Table) -> Columns:
    """Map each node to the node with the lowest hash (`lot`) in its component within this shard."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    endpoint_hashes = mix64(mix64(endpoints) + np.uint64(level)).view(np.int64)
    node_hashes, first_indices, node_indices = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    root = np.arange(len(node_hashes))
    pairs = node_indices.reshape(2, -1)
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return {
        "node": endpoints[first_indices],
        "root": endpoints[first_indices][root],
        "lot": node_hashes[root],
    }
