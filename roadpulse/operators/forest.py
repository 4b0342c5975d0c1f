"""Find the root of every node in a forest of arbitrary depth, using pointer jumping."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadpulse.operators.joins import sort_merge_join, with_bloom_filter_flag
from roadpulse.storage.scratch import materialize

# Each iteration doubles the path length covered, so only a cycle can exceed this limit.
_MAX_ITERATIONS = 48

# Nodes per in-memory chunk. Denser data puts more rows between a node and its parent.
_CHUNK_ROWS = 500_000


def find_roots(nodes: DataFrame, locality_cols: Sequence[str]) -> DataFrame:
    """Add `root` and `depth` to rows with a unique `node` id and a `parent` id (null for roots).

    Every parent must exist in `nodes`. Sorting by `locality_cols` should place a node near its
    parent: links within a chunk are then resolved in memory, and only the rest need joins. Each
    join doubles the path length covered, and resolved nodes are excluded from further jumps.
    """
    pointers = nodes.selectExpr(
        "* EXCEPT (parent)",
        "nvl(parent, node) AS root",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NULL AS _done",
    )
    partitioned = pointers.repartitionByRange(*locality_cols).sortWithinPartitions(
        *locality_cols
    )
    compress_paths = partial(_compress_paths_in_chunks, chunk_rows=_CHUNK_ROWS)
    current = materialize(
        partitioned.mapInPandas(compress_paths, pointers.schema), "roots"
    )
    resolved_parts = []
    for _ in range(_MAX_ITERATIONS):
        all_nodes = reduce(DataFrame.unionByName, resolved_parts, current)
        unresolved = current.where("NOT _done")
        if unresolved.isEmpty():
            return all_nodes.select(*pointers.columns).drop("_done")
        resolved_parts.append(current.where("_done"))
        current = materialize(_jump_pointers(unresolved, all_nodes), "roots")
    raise ValueError("the parent links hold a cycle")


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Replace each unresolved node's pointer with its ancestor's pointer, accumulating depth."""
    ancestors = all_nodes.selectExpr(
        "node AS root", "struct(root, depth, _done) AS _onward"
    )
    candidates = with_bloom_filter_flag(
        ancestors, unresolved, ["root"], "_wanted"
    ).where("_wanted")
    return sort_merge_join(unresolved, candidates.drop("_wanted"), ["root"]).selectExpr(
        "* EXCEPT (root, depth, _done, _onward)",
        "_onward.root AS root",
        "depth + _onward.depth AS depth",
        "_onward._done AS _done",
    )


def _compress_paths_in_chunks(
    batches: Iterator[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    for batch in _rebatch(batches, chunk_rows):
        node_ids = pd.Index(batch["node"])
        root, depth, done = (
            batch[name].to_numpy(copy=True) for name in ("root", "depth", "_done")
        )
        for _ in range(_MAX_ITERATIONS):
            ancestor_idx = node_ids.get_indexer(root)
            active_idx = np.flatnonzero(~done & (ancestor_idx >= 0))
            if not active_idx.size:
                break
            target_idx = ancestor_idx[active_idx]
            depth[active_idx] += depth[target_idx]
            root[active_idx], done[active_idx] = root[target_idx], done[target_idx]
        else:
            raise ValueError("the parent links hold a cycle")
        yield batch.assign(root=root, depth=depth, _done=done)


def _rebatch(
    batches: Iterator[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= chunk_rows:
            yield pd.concat(buffer, ignore_index=True)
            buffer, row_count = [], 0
    if buffer:
        yield pd.concat(buffer, ignore_index=True)
