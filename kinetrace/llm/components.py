"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from kinetrace.llm.corpus import Columns, map_batches
from kinetrace.llm.words import mix64
from kinetrace.session import materialize_as_parquet


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left`` and ``right`` pairwise; ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_local_leaders(edges: pa.RecordBatch, step: int) -> Iterator[Columns]:
    """For each node, find the node with the lowest hash that is reachable within the batch."""
    endpoints = np.concatenate([edges["one"].to_numpy(), edges["other"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(step)).view(np.int64)
    hashes, first_indices, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = union_sets(np.arange(len(hashes)), *np.split(local_ids, 2))
    nodes = endpoints[first_indices]
    yield {"node": nodes, "leader": nodes[roots], "draw": hashes[roots]}


def _replace_with_leader(
    df: DataFrame, column: str, leaders_df: DataFrame
) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    lookup_df = leaders_df.toDF(column, "followed")
    joined_df = df.join(lookup_df, column, "left").withColumn(
        column, coalesce("followed", column)
    )
    return joined_df.select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``leader`` for every endpoint in the 64-bit columns ``one`` and ``other``.

    Two nodes have the same leader if and only if they are connected; the leader is an arbitrary
    member of the component. Each iteration contracts nodes into newly randomised leaders, so the
    number of iterations is logarithmic in the size of the largest component, regardless of its
    diameter. A node's edges are never collected in one place: leaders come from a partial min
    aggregation, and adaptive query execution splits the skewed joins of high-degree nodes.
    """
    edges = materialize_as_parquet(edges.select("one", "other"), "edges")
    leader_dfs = []
    while not edges.isEmpty():
        find_leaders = partial(_find_local_leaders, step=len(leader_dfs))
        candidates_df = map_batches(
            edges, find_leaders, "node bigint, leader bigint, draw bigint"
        )
        leaders_df = candidates_df.groupBy("node").agg(
            min_by("leader", "draw").alias("leader")
        )
        leader_dfs.append(materialize_as_parquet(leaders_df, "leaders"))
        contracted_df = _replace_with_leader(
            _replace_with_leader(edges, "one", leader_dfs[-1]), "other", leader_dfs[-1]
        ).filter("one != other")
        canonical_df = contracted_df.select(
            least("one", "other"), greatest("one", "other")
        )
        edges = materialize_as_parquet(
            canonical_df.toDF("one", "other").distinct(), "edges"
        )
    result_df = leader_dfs.pop() if leader_dfs else edges.toDF("node", "leader")
    for previous_df in reversed(leader_dfs):
        result_df = _replace_with_leader(previous_df, "leader", result_df)
    return result_df
