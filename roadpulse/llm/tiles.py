"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each group is split into blocks, and a tile compares one block with itself or with another block.
Pairs exist only as matrix cells inside a task and are never materialized as rows. Members with the
same `label` need no comparison, so those with a group's most frequent label are compared only
against members with other labels.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import rebatch_by_key

_TILES_PER_BATCH = 32


def plan_tiles(
    members: DataFrame, group_cols: Sequence[str], block_size: int | str
) -> DataFrame:
    """Compute the tiling plan for each group.

    Returns the row count (`total`), the most frequent label (`main_label`), and the number of
    blocks for that label (`main_blocks`) and for the remaining rows (`blocks`).
    """
    return (
        members.groupBy(*group_cols, "label")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("total"),
            F.max(F.struct("count", "label")).alias("main"),
        )
        .selectExpr(
            *group_cols,
            "total",
            "main.label AS main_label",
            f"ceil(main.count / {block_size}) AS main_blocks",
            f"ceil((total - main.count) / {block_size}) AS blocks",
        )
    )


def assign_tiles(
    members_with_plan: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Replicate each member to its tiles. Groups without a plan use a single tile.

    The input must already be joined with the tiling plan. Adds `tile` and `side`, where `side` is
    0 for single-block tiles and -1 or 1 otherwise.
    """
    id_hash = f"xxhash64({id_col})"
    block_id = f"if(label = main_label, blocks + pmod({id_hash}, main_blocks), pmod({id_hash}, blocks))"
    num_paired_blocks = "if(label = main_label, blocks, blocks + main_blocks)"
    exploded_df = members_with_plan.filter("blocks IS DISTINCT FROM 0").selectExpr(
        "*",
        f"nvl({block_id}, 0) AS own",
        f"explode(sequence(0, nvl({num_paired_blocks}, 1) - 1)) AS other",
    )
    return exploded_df.selectExpr(
        *members_with_plan.columns,
        f"xxhash64({', '.join(group_cols)}, least(own, other), greatest(own, other)) AS tile",
        "tinyint(sign(own - other)) AS side",
    )


def get_comparison_pairs(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask selecting each pair exactly once."""
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    return left, right, (side[left, None] != side[right]) | (left[:, None] < right)


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], Sequence[np.ndarray] | None],
    output_cols: Sequence[str],
) -> DataFrame:
    """Repartition by tile and apply `compare` to each. It must return integer columns or None."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(None, map(compare, rebatch_by_key(batches, "tile")))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            columns = [
                np.concatenate(c, dtype=np.int64) for c in zip(*chunk, strict=True)
            ]
            yield pa.record_batch(columns, names=list(output_cols))

    tiles = members.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(
        process_partition, ", ".join(f"{name} BIGINT" for name in output_cols)
    )
