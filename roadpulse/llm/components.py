"""Compute connected components of any size or diameter from an edge list."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.joins import sort_merge_join
from roadpulse.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, component)` for a two-column edge list, labeling components by minimum ID.

    The root (minimum ID) of a component has no output row. Each task first contracts its partition
    into star graphs. While stars overlap, each edge is reconnected to its endpoints' minimum
    neighbours, which halves path lengths. The joins in that step split the edges of skewed,
    high-degree nodes across tasks.
    """
    src_col, dst_col = df.columns
    edges_df = materialize(_orient_edges(df, src_col, dst_col), "links")
    contract_fn = partial(_contract_edges, limit=links_per_task)
    while num_edges := edges_df.count():
        coalesced_df = edges_df.coalesce(ceil(num_edges / links_per_task))
        edges_df = materialize(
            coalesced_df.mapInArrow(contract_fn, "node BIGINT, parent BIGINT"), "stars"
        )
        if _are_disjoint_stars(edges_df):
            break
        edges_df = materialize(_link_to_min_neighbours(edges_df), "links")
    return edges_df.withColumnRenamed("parent", "component")


def local_connected_components(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node IDs of an in-memory edge list and each node's minimum reachable ID."""
    nodes, node_indices = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _orient_edges(edges_df: DataFrame, src_expr: str, dst_expr: str) -> DataFrame:
    return edges_df.selectExpr(
        f"bigint(greatest({src_expr}, {dst_expr})) AS node",
        f"bigint(least({src_expr}, {dst_expr})) AS parent",
    ).filter("node != parent")


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, roots = local_connected_components(
        edges["node"].to_numpy(), edges["parent"].to_numpy()
    )
    return pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def _are_disjoint_stars(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    overlap_df = endpoints_df.groupBy("id").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    )
    return overlap_df.filter("tangled").count() == 0


def _link_to_min_neighbours(edges_df: DataFrame) -> DataFrame:
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
    grandparents_df = min_parents_df.selectExpr("node AS parent", "smallest AS onward")
    joined_df = sort_merge_join(
        sort_merge_join(edges_df, min_parents_df, ["node"]),
        grandparents_df,
        ["parent"],
        "left",
    )
    relinked_df = _orient_edges(
        joined_df, "if(parent = smallest, node, smallest)", "nvl(onward, parent)"
    )
    return relinked_df.distinct()
