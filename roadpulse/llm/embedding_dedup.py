"""Find near-duplicate embeddings by cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import iter_slices
from roadpulse.llm.components import connected_components, local_connected_components
from roadpulse.llm.projection_forest import ProjectionForest
from roadpulse.llm.texts import Texts
from roadpulse.llm.tiles import (
    assign_tiles,
    get_comparison_pairs,
    map_tiles,
    plan_tiles,
)
from roadpulse.llm.training import bounded_sample
from roadpulse.operators.joins import join_by_size, sort_merge_join
from roadpulse.storage.scratch import materialize_and_clean_up, materialize

_ROUTING_SLICE = 1 << 17
_LEAVES_PER_PRODUCT = 1 << 10
_MEMBERSHIP_COLUMNS = ("tile", "side", "node", "place")
_IS_FINITE_NONZERO = (
    "forall(embedding, x -> nvl(abs(x) < double('Infinity'), false)) "
    "AND exists(embedding, x -> x != 0)"
)


def find_embedding_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    leaf_size: int = 256,
    block_size: int = 1024,
    sample_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Group rows into connected components by the cosine similarity of `embedding`.

    Two rows match if their similarity, computed in double precision, is at least `threshold`.
    Returns one row per input row with `vec_id`, `n_links` (the number of other rows it matches
    directly), `component_id` (the smallest id in its component) and `kept` (true for that id).
    Other input columns are ignored. Rows with a null id never match, nor do vectors that are null,
    empty, all zeros or contain a null or non-finite element. Vectors of different dimensions never
    match. Duplicate rows match each other, and different vectors with the same id are evaluated
    independently.

    Identical vectors are deduplicated first. Each distinct vector is routed through a forest of
    spill trees, fitted on at most `sample_size` vectors, and compared with all other vectors in its
    leaves. There are no false positives. Trees are added until the forest reaches `recall` on
    synthetic pairs generated from the sample exactly at the threshold; recall is higher for more
    similar pairs. Embeddings that share a dominant direction therefore need more trees and take
    longer. Leaves with more than `block_size` vectors are split into tiles and still compared
    exhaustively.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")

    def build() -> DataFrame:
        hash_expr = (
            "named_struct('high', xxhash64(embedding), 'low', xxhash64(1, embedding))"
        )
        rows_df = vectors.selectExpr(
            "bigint(vec_id) AS vec_id",
            "embedding",
            f"if(vec_id IS NOT NULL AND {_IS_FINITE_NONZERO}, {hash_expr}, NULL) AS fingerprint",
        )
        distinct_df = rows_df.filter("fingerprint IS NOT NULL").groupBy(
            "fingerprint", "embedding"
        )
        distinct_df = distinct_df.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        # Input ids may not be unique, so materialize a surrogate key with each vector.
        nodes_df = distinct_df.withColumn("node", F.monotonically_increasing_id())
        distinct_df = materialize(nodes_df, "vectors")
        forest = ProjectionForest.sized_for(
            distinct_df.count(), leaf_size, threshold, recall, seed
        )
        sample = bounded_sample(
            distinct_df, F.col("fingerprint"), [F.col("embedding")], sample_size
        )
        for _, matrix in _group_by_dimension(
            pa.array([row[0] for row in sample], pa.list_(pa.float64()))
        ):
            forest.grow(_l2_normalize(matrix), threshold, recall)
        matches_df = _compare_within_leaves(distinct_df, forest, threshold, block_size)
        return _join_components_to_rows(
            rows_df, distinct_df, materialize(matches_df, "neighbours")
        )

    return materialize_and_clean_up(vectors.sparkSession, build, "embedding-groups")


def _compare_within_leaves(
    distinct_df: DataFrame, forest: ProjectionForest, threshold: float, block_size: int
) -> DataFrame:
    """Find candidates in each leaf using int8 codes, then verify them at full precision."""
    vectors_df = distinct_df.select("node", "copies", "embedding")
    schema = vectors_df.selectExpr("*", "array(0L) AS leaves", "X'' AS code").schema
    routed_df = materialize(
        vectors_df.mapInArrow(partial(_route_to_leaves, forest=forest), schema),
        "leaves",
    )
    # Vectors with the same lowest leaf id are already compared in that leaf, so a large cluster is
    # compared once rather than in every tree.
    members_df = routed_df.selectExpr(
        "*", "posexplode(leaves) AS (place, leaf)"
    ).selectExpr(
        "node", "code", "place", "leaf", "if(place = 0, node, leaves[0]) AS label"
    )
    oversized_df = members_df.groupBy("leaf").count().filter(f"count > {block_size}")
    oversized_members_df = join_by_size(
        members_df, materialize(oversized_df, "crowded"), ["leaf"], "left_semi"
    )
    plans_df = materialize(
        plan_tiles(oversized_members_df, ["leaf"], block_size), "tiling"
    )
    tiles_df = assign_tiles(
        join_by_size(members_df, plans_df, ["leaf"], "left"), ["leaf"], "node"
    )
    prefilter = partial(_filter_candidates, threshold=threshold)
    candidates_df = map_tiles(
        tiles_df.select(*_MEMBERSHIP_COLUMNS, "code"), prefilter, _MEMBERSHIP_COLUMNS
    )
    tiles_df = join_by_size(
        routed_df, materialize(candidates_df, "survivors"), ["node"]
    ).selectExpr(
        "tile",
        "side",
        *vectors_df.columns,
        "slice(leaves, 1, int(place)) AS smaller_leaves",
    )
    return map_tiles(
        tiles_df,
        partial(_verify_candidates, threshold=threshold),
        ["node", "links", "root"],
    )


def _join_components_to_rows(
    rows_df: DataFrame, distinct_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    components_df = connected_components(matches_df.select("node", "root"))
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = (
        distinct_df.join(degrees_df.join(components_df, "node", "left"), "node", "left")
        .selectExpr(
            "fingerprint",
            "first_id",
            "copies - 1 + nvl(links, 0) AS links",
            "nvl(component, node) AS component",
        )
        .filter("links > 0")
    )
    min_ids_df = linked_df.groupBy("component").agg(F.min("first_id").alias("name"))
    labeled_df = sort_merge_join(linked_df, min_ids_df, ["component"]).select(
        "fingerprint", "links", "name"
    )
    joined_df = join_by_size(
        rows_df, materialize(labeled_df, "linked"), ["fingerprint"], "left"
    )
    return joined_df.selectExpr(
        "vec_id",
        "nvl(links, 0) AS n_links",
        "nvl(name, vec_id) AS component_id",
        "nvl(name = vec_id, true) AS kept",
    )


def _route_to_leaves(
    batches: Iterator[pa.RecordBatch], forest: ProjectionForest
) -> Iterator[pa.RecordBatch]:
    # More trees mean more leaves per vector, so route fewer vectors at a time as the forest grows.
    slice_size = max(1, _ROUTING_SLICE * forest.trees // forest.most_trees)
    for batch in batches:
        for row_slice in iter_slices(batch["embedding"], slice_size):
            for indices, matrix in _group_by_dimension(batch["embedding"][row_slice]):
                rows, leaves = forest.leaves(_l2_normalize(matrix))
                offsets = rows.searchsorted(np.arange(len(indices) + 1)).astype(
                    np.int32
                )
                leaf_lists = pa.ListArray.from_arrays(offsets, leaves)
                routed = (
                    batch[row_slice].take(indices).append_column("leaves", leaf_lists)
                )
                yield routed.append_column("code", _quantize_int8(matrix))


def _quantize_int8(matrix: np.ndarray) -> pa.Array:
    """Scale each vector to a maximum absolute value of 127 and round it to int8."""
    quantized = np.rint(
        127 * matrix / np.abs(matrix).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return pa.array([code.tobytes() for code in quantized], pa.binary())


def _filter_candidates(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, ...] | None:
    """Return the rows that may have a match in this tile, based on their quantized codes.

    Rounding changes each element by at most 0.5, which bounds the angle between a code and its
    original vector. The threshold is relaxed accordingly, so the filter has no false negatives.
    """
    codes = (
        Texts.of(tile["code"]).data.view(np.int8).reshape(len(tile), -1).astype(float)
    )
    norms = np.linalg.norm(codes, axis=1, keepdims=True)
    max_angle_error = np.arcsin(min(0.5 * codes.shape[1] ** 0.5 / norms.min(), 1))
    min_cosine = np.cos(min(np.arccos(threshold) + 2 * max_angle_error, np.pi))
    left, right, pair_mask = get_comparison_pairs(tile)
    codes /= norms
    is_candidate = pair_mask & (codes[left] @ codes[right].T >= min_cosine)
    if not is_candidate.any():
        return None
    rows = np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
    return tuple(tile[name].to_numpy()[rows] for name in _MEMBERSHIP_COLUMNS)


def _verify_candidates(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, ...] | None:
    """Return each matched vector's node id, matching row count and component root in this tile.

    A pair is counted only in its lowest-numbered shared leaf, so counts can be summed across tiles.
    """
    [(_, matrix)] = _group_by_dimension(tile["embedding"])
    left, right, pair_mask = get_comparison_pairs(tile)
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    cosines = (
        matrix[left]
        @ matrix[right].T
        / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
    )
    is_match = pair_mask & (cosines >= threshold)
    if not is_match.any():
        return None
    left_mask = is_match.any(axis=1)
    right_mask = is_match.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_match = is_match[left_mask][:, right_mask]
    src, dst = np.nonzero(
        is_match & ~_shares_earlier_leaf(tile["smaller_leaves"], left, right)
    )
    if not len(src):
        return None
    src, dst = left[src], right[dst]
    node_ids = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    degrees = np.bincount(src, row_counts[dst], len(node_ids))
    degrees += np.bincount(dst, row_counts[src], len(node_ids))
    rows, roots = local_connected_components(src, dst)
    return node_ids[rows], degrees[rows].astype(np.int64), node_ids[roots]


def _shares_earlier_leaf(
    earlier_leaves: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the pairs whose leaf lists intersect.

    Leaves are processed in chunks so that matrix sizes do not grow with the number of trees.
    """
    leaf_lists = earlier_leaves.take(np.concatenate([left, right]))
    rows = pc.list_parent_indices(leaf_lists).to_numpy()
    leaves = leaf_lists.flatten().to_numpy()
    shared_leaves = np.intersect1d(leaves[rows < len(left)], leaves[rows >= len(left)])
    is_shared = np.isin(leaves, shared_leaves)
    chunks, columns = np.divmod(
        shared_leaves.searchsorted(leaves[is_shared]), _LEAVES_PER_PRODUCT
    )
    rows = rows[is_shared]
    shares_leaf = np.zeros((len(left), len(right)), bool)
    for chunk in np.unique(chunks):
        in_chunk = chunks == chunk
        membership = np.zeros(
            (len(leaf_lists), columns[in_chunk].max() + 1), np.float32
        )
        membership[rows[in_chunk], columns[in_chunk]] = 1
        shares_leaf |= membership[: len(left)] @ membership[len(left) :].T > 0
    return shares_leaf


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and embedding matrix for each distinct vector dimension.

    Each vector is rescaled losslessly by a power of two so that squaring it cannot overflow.
    """
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            embeddings.take(rows)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(rows), dim)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
