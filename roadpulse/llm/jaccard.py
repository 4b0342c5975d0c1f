"""Exact self-join of documents by the Jaccard similarity of their word shingles.

1. Sketch each document as its shingle set size, a bitmap signature and a prefix of its rarest
   shingles. Two sets that meet the threshold always share a prefix shingle (prefix filtering).
   Identical sets are deduplicated to one representative.
2. Group documents that share a prefix shingle within a size band, keyed by their smallest node id.
   A cluster of near-duplicates therefore forms a few groups rather than one per shingle.
3. Split groups into bounded tiles. Signature popcounts give an upper bound on each pair's overlap,
   and text is fetched only for documents that still have a candidate match.
4. Verify the remaining candidates by intersecting sorted arrays of 64-bit shingle hashes.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle width yields one shingle. Null and blank texts have no shingles and never match; rows with a
null id never match either. Different texts with the same id are separate documents. Columns other
than `doc_id` and `text` are ignored.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import (
    with_arrow_columns,
    to_list_array,
    iter_slices,
    text_bytes,
)
from roadpulse.llm.components import connected_components
from roadpulse.llm.shingles import (
    EDGE_COLUMNS,
    SURVIVOR_COLUMNS,
    Similarity,
    sorted_unique,
    bitmap_signature,
    shingle_hashes,
    size_band,
)
from roadpulse.llm.texts import Texts
from roadpulse.llm.tiles import assign_tiles, map_tiles, plan_tiles
from roadpulse.operators.joins import join_by_size, sort_merge_join
from roadpulse.storage.scratch import materialize_and_clean_up, materialize

# Join key from a result row back to its source document.
ROW_KEY = ["doc_id", "text_hash"]

BLOCK_DOCUMENTS = 512
_BLOCK_SHINGLES = 1 << 20

# Shingles are counted in 2 ** 21 hash buckets (cells), indexed by the leading bits of the hash.
_CELL_BITS = 21
_CELL_SHIFT = np.uint64(64 - _CELL_BITS)
_STRIPES = 64

# A cell is sparse if its count is at most this value or twice the mean, whichever is larger.
_SPARSE_COUNT_THRESHOLD = 256

_GROUP_KEY = ["leader", "band"]


def find_jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Returns `doc_id`, `n_shingles` and `component_id` (the smallest id in the component) for each
    row. The threshold is inclusive. `kept` flags one text per component: the one with the smallest
    id, with ties broken by the smallest `text_hash` (the `xxhash64` of the text). Duplicate input
    rows each produce an identical output row.

    Pairs that are already connected are skipped, so the cost of a near-duplicate cluster is linear
    in its size rather than quadratic. `block_documents` affects only the tile size.
    """

    def build() -> DataFrame:
        join = _SimilarityJoin(docs, width, threshold, block_documents)
        rows_df = join.classes.selectExpr(
            "doc_id", "text_hash", "size", "nvl(original, node) AS node"
        )
        labeled_df = join_by_size(rows_df, join.components(), ["node"], "left")
        return _assign_component_ids(
            labeled_df.withColumn("component", F.coalesce("component", "node"))
        )

    return materialize_and_clean_up(docs.sparkSession, build, "jaccard")


def find_jaccard_edges(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_documents: int = BLOCK_DOCUMENTS,
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct shingle sets, and each document's representative.

    Edges are `(doc_id, other_id, similarity)` between representatives, with the smaller id first.
    The membership DataFrame has one `(doc_id, representative_id)` row per input row.
    """
    join = _SimilarityJoin(docs, width, threshold, block_documents)
    members_df = join.members.withColumn("label", F.col("node"))
    edges_df = join.links(join.remaining_tiles(members_df), spanning=False).selectExpr(
        "least(one_id, other_id) AS doc_id",
        "greatest(one_id, other_id) AS other_id",
        "shared / either AS similarity",
    )
    membership_df = join.classes.selectExpr(
        "doc_id", "nvl(original_id, doc_id) AS representative_id"
    )
    return edges_df.distinct(), membership_df


class _SimilarityJoin:
    """Materialized intermediate tables and comparison passes for one similarity self-join.

    Input ids may not be unique, so each row has a surrogate key, `node`, stored with its sketch.
    """

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, block_documents: int
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and a threshold above 0 and up to 1"
            )
        self._similarity = Similarity(
            width, Fraction(threshold).limit_denominator(1_000_000)
        )
        texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
        self._texts = texts.withColumn("text_hash", F.xxhash64("text"))
        # Use smaller blocks for long documents so that tile size is also bounded in bytes.
        self._block = (
            f"greatest(1, least({block_documents}, {_BLOCK_SHINGLES}L >> band))"
        )
        sketches_df = _sketch_documents(self._texts, self._similarity)
        nodes_df = sketches_df.withColumn("node", F.monotonically_increasing_id())
        self._sketches = materialize(nodes_df, "sketches")
        duplicate_sets_df = materialize(_find_duplicate_sets(self._sketches), "copies")
        self.classes = join_by_size(
            self._sketches, duplicate_sets_df, ["fingerprint"], "left"
        )
        self.members = materialize(self._group_members(), "groups")
        key_counts_df = (
            self._sketches.filter("doc_id IS NOT NULL").groupBy(*ROW_KEY).count()
        )
        self._rows_are_unique = key_counts_df.filter("count > 1").isEmpty()

    def components(self) -> DataFrame:
        """Find components within each block first, then compare the pairs still disconnected."""
        sizes_df = self.members.groupBy(*_GROUP_KEY).count()
        oversized_df = sizes_df.selectExpr(
            *_GROUP_KEY, f"ceil(count / {self._block}) AS blocks"
        )
        oversized_df = materialize(oversized_df.filter("blocks > 1"), "crowded")
        block_edges_df = self.links(
            self._single_block_tiles(oversized_df), spanning=True
        )
        components_df = connected_components(block_edges_df.select("one", "other"))
        if oversized_df.isEmpty():
            return components_df
        members_df = join_by_size(self.members, oversized_df, _GROUP_KEY, "left_semi")
        members_df = join_by_size(
            members_df, components_df, ["node"], "left"
        ).selectExpr(*_GROUP_KEY, "node", "nvl(component, node) AS label")
        remaining_edges_df = self.links(
            self.remaining_tiles(materialize(members_df, "labels")), spanning=True
        )
        return connected_components(
            remaining_edges_df.select("one", "other").union(components_df)
        )

    def remaining_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in each group, except within its most frequent label."""
        plans_df = plan_tiles(members_df, _GROUP_KEY, self._block).filter("blocks > 0")
        planned_df = join_by_size(
            members_df, materialize(plans_df, "tiling"), _GROUP_KEY
        )
        return assign_tiles(planned_df, _GROUP_KEY, "node").select(
            "tile", "side", "node", "label"
        )

    def links(self, tiles_df: DataFrame, spanning: bool) -> DataFrame:
        """Find edges by filtering tiles on signatures and verifying candidates on full text."""
        signatures_df = self._sketches.select("node", *ROW_KEY, "size", "bitmap")
        with_signatures_df = sort_merge_join(tiles_df, signatures_df, ["node"])
        candidates_df = map_tiles(
            with_signatures_df, self._similarity.screen, SURVIVOR_COLUMNS
        )
        with_texts_df = join_by_size(
            self._texts, materialize(candidates_df, "survivors"), ROW_KEY
        )
        if not self._rows_are_unique:
            # Duplicate input rows fan out in the join, but tiles are sized for one copy of each.
            with_texts_df = with_texts_df.distinct()
        verify = partial(self._similarity.verify, spanning=spanning)
        return map_tiles(with_texts_df, verify, EDGE_COLUMNS)

    def _single_block_tiles(self, oversized_df: DataFrame) -> DataFrame:
        """Assign one tile per small group; split larger groups with two salts so blocks overlap."""
        salted_df = join_by_size(
            self.members, oversized_df, _GROUP_KEY, "left"
        ).selectExpr("*", "explode(if(blocks IS NULL, array(0), array(0, 1))) AS deal")
        return salted_df.selectExpr(
            "xxhash64(leader, band, deal, pmod(xxhash64(node, deal), nvl(blocks, 1))) AS tile",
            "0Y AS side",
            "node",
            "node AS label",
        )

    def _group_members(self) -> DataFrame:
        representatives_df = self.classes.filter(
            "doc_id IS NOT NULL AND node = nvl(original, node)"
        )
        postings_df = (
            materialize(_get_shared_prefix_shingles(representatives_df), "shingles")
            .selectExpr(
                "node", "shingle", "explode(sequence(low_band, high_band)) AS band"
            )
            .selectExpr("shingle ^ band AS key", "band", "node")
        )
        leaders_df = (
            postings_df.groupBy("key")
            .agg(F.min("node").alias("leader"), F.count("*").alias("holders"))
            .filter("holders > 1")
            .drop("holders")
        )
        return (
            sort_merge_join(postings_df, leaders_df, ["key"])
            .select(*_GROUP_KEY, "node")
            .distinct()
        )


def _get_shared_prefix_shingles(sketches_df: DataFrame) -> DataFrame:
    """Return each set's prefix shingles, excluding those known to occur in no other prefix.

    Nearly all fall in sparse cells, where the cell count bounds the document frequency, so a single
    shuffle can filter them without skew. Shingles in dense cells have unbounded document frequency
    and are all retained.
    """
    node_columns = ["node", "low_band", "high_band"]
    sparse_df = sketches_df.select(*node_columns, F.explode("sparse").alias("shingle"))
    dense_df = sketches_df.select(*node_columns, F.explode("dense").alias("shingle"))
    counted_df = sparse_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY shingle) AS holders"
    )
    return counted_df.filter("holders > 1").drop("holders").union(dense_df)


def _assign_component_ids(rows_df: DataFrame) -> DataFrame:
    """Label each component with its smallest `doc_id` and flag its smallest row key as `kept`."""
    row_key = F.struct(*ROW_KEY)
    min_keys_df = (
        rows_df.groupBy("component")
        .agg(F.min(row_key).alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    min_key = F.coalesce("first", row_key)
    return sort_merge_join(rows_df, min_keys_df, ["component"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        min_key["doc_id"].alias("component_id"),
        min_key.eqNullSafe(row_key).alias("kept"),
        "text_hash",
    )


def _find_duplicate_sets(sketches_df: DataFrame) -> DataFrame:
    """Return the smallest `doc_id`, and a node with that id, for each duplicated shingle set."""
    return (
        sketches_df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("original_id"),
            F.min_by("node", "doc_id").alias("original"),
            F.count("*").alias("rows"),
        )
        .filter("rows > 1")
        .drop("rows")
    )


def _sketch_documents(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's signature, candidate size bands, and sparse and dense prefix shingles."""
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(
        _rank_cells(texts, similarity.width)
    )
    fields = (
        "size LONG, fingerprint BINARY, bitmap BINARY, low_band INT, high_band INT, "
        "sparse ARRAY<LONG>, dense ARRAY<LONG>"
    )
    sketches_df = with_arrow_columns(
        texts,
        [F.col("text")],
        fields,
        lambda: partial(_sketch_batch, similarity, *broadcast_ranks.value),
    )
    valid_fingerprint = F.expr("if(size > 0 AND doc_id IS NOT NULL, fingerprint, NULL)")
    return sketches_df.withColumn("fingerprint", valid_fingerprint).drop("text")


def _sketch_batch(
    similarity: Similarity, ranks: np.ndarray, n_sparse: int, texts: pa.Array
) -> tuple:
    rows = []
    low_bits_mask = (np.uint64(1) << _CELL_SHIFT) - np.uint64(1)
    max_sparse_hash = (np.uint64(n_sparse - 1) << _CELL_SHIFT) | low_bits_mask
    for hashes in shingle_hashes(Texts.of(texts), similarity.width):
        # Replacing the cell index with its rank keeps hashes distinct and sorts rare ones first.
        cell_ranks = ranks[(hashes >> _CELL_SHIFT).view(np.int64)].astype(np.uint64)
        shingles = sorted_unique((cell_ranks << _CELL_SHIFT) | (hashes & low_bits_mask))
        size = len(shingles)
        min_overlap = similarity.least_overlap(len(shingles))
        signature = (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            bitmap_signature(shingles).tobytes(),
        )
        prefix = shingles[: size - min_overlap + 1].view(np.int64)
        dense_start = shingles.searchsorted(max_sparse_hash, side="right")
        bands = size_band(min_overlap), size_band(size)
        rows.append(
            (size, *signature, *bands, prefix[:dense_start], prefix[dense_start:])
        )
    *scalar_columns, sparse, dense = zip(*rows, strict=True)
    return *scalar_columns, to_list_array(sparse), to_list_array(dense)


def _rank_cells(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return each cell's rank by corpus shingle frequency, and the number of sparse cells.

    The ranks take 8 MB regardless of corpus size. Any shingle ordering produces the same edges;
    ordering by frequency keeps boilerplate out of the candidate groups.
    """
    schema = "stripe INT, counts ARRAY<BIGINT>"
    partial_counts_df = texts.select("text").mapInArrow(
        partial(_count_cells, width=width), schema
    )
    stripes = (
        partial_counts_df.repartition("stripe")
        .mapInArrow(_merge_stripes, schema)
        .toArrow()
    )
    counts = _sum_stripe_counts(stripes.to_batches()).ravel()
    ranks = np.empty(len(counts), np.uint32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(ranks))
    return ranks, int(
        np.count_nonzero(counts <= max(_SPARSE_COUNT_THRESHOLD, 2 * counts.mean()))
    )


def _count_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _CELL_BITS, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            hashes = np.concatenate(
                list(shingle_hashes(Texts.of(batch["text"][row_slice]), width))
            )
            np.add.at(counts, (hashes >> _CELL_SHIFT).view(np.int64), 1)
    yield from _emit_nonempty_stripes(counts.reshape(_STRIPES, -1))


def _merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _emit_nonempty_stripes(_sum_stripe_counts(batches))


def _sum_stripe_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros((_STRIPES, (1 << _CELL_BITS) // _STRIPES), np.int64)
    for batch in batches:
        for stripe, values in zip(
            batch["stripe"].to_pylist(), batch["counts"], strict=True
        ):
            counts[stripe] += values.values.to_numpy()
    return counts


def _emit_nonempty_stripes(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    stripes = np.flatnonzero(counts.any(axis=1)).astype(np.int32)
    if len(stripes):
        yield pa.record_batch(
            {"stripe": stripes, "counts": to_list_array(counts[stripes])}
        )
