"""Connected-component labelling of occupied grid cells."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadpulse.functions.measures import (
    Measures,
    aggregate_measures,
    merge_partial_measures,
    alias_expressions,
)
from roadpulse.functions.road import bucket
from roadpulse.storage.scratch import materialize

# Edges are undirected, so only four of the eight neighbour offsets are needed.
_NEIGHBOURS = ((1, -1), (1, 0), (1, 1), (0, 1))


def summarize_regions(
    cells: DataFrame, keys: Sequence[str], measures: Measures, tile_size: int = 256
) -> DataFrame:
    """Return one row of `keys` and `measures` per 8-connected region of cells.

    `cells` must have 64-bit coordinates `x` and `y`, unique per key, and a unique 64-bit `cell_id`.

    Each grid is split into square tiles that overlap by one cell, and each tile is labelled in
    memory. Cells shared between tiles identify equivalent labels. Only those label pairs, at most
    one per border cell, are grouped by key and merged.
    """

    def explode_tiles(axis: str) -> str:
        return f"explode(sequence({bucket(f'{axis} - 1', tile_size)}, {bucket(axis, tile_size)}))"

    tiled = cells.selectExpr("*", f"{explode_tiles('x')} AS tile_x").selectExpr(
        "*", f"{explode_tiles('y')} AS tile_y", "cell_id AS label"
    )
    labelled = materialize(
        tiled.groupBy(*keys, "tile_x", "tile_y").applyInPandas(
            _label_tile, tiled.schema
        ),
        "tiles",
    )
    is_primary_tile = (
        f"tile_x = {bucket('x', tile_size)} AND tile_y = {bucket('y', tile_size)}"
    )
    partial_regions = (
        labelled.where(is_primary_tile)
        .groupBy(*keys, "label")
        .agg(*aggregate_measures(measures))
    )
    label_to_region = (
        labelled.where(f"x % {tile_size} = 0 OR y % {tile_size} = 0")
        .selectExpr(*keys, "label", "min(label) OVER (PARTITION BY cell_id) AS other")
        .where("label <> other")
        .distinct()
        .groupBy(*keys)
        .applyInPandas(_merge_labels, "label BIGINT, region BIGINT")
    )
    return (
        partial_regions.join(label_to_region, "label", "left")
        .groupBy(*keys, *alias_expressions(_region="nvl(region, label)"))
        .agg(*merge_partial_measures(measures))
        .drop("_region")
    )


def _label_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Label each cell with the minimum `cell_id` of its connected component within the tile."""
    tile = tile.sort_values("cell_id")
    x, y = ((tile[axis] - tile[axis].min() + 1).to_numpy() for axis in "xy")
    cell_idx = np.arange(len(tile))
    grid = np.full((x.max() + 2, y.max() + 2), -1)
    grid[x, y] = cell_idx
    neighbour_idx = np.concatenate([grid[x + dx, y + dy] for dx, dy in _NEIGHBOURS])
    has_neighbour = neighbour_idx >= 0
    roots = _connected_components(
        len(tile),
        np.tile(cell_idx, len(_NEIGHBOURS))[has_neighbour],
        neighbour_idx[has_neighbour],
    )
    return tile.assign(label=tile["cell_id"].to_numpy()[roots])


def _merge_labels(pairs: pd.DataFrame) -> pd.DataFrame:
    labels = np.union1d(pairs["label"], pairs["other"])
    src, dst = (np.searchsorted(labels, pairs[column]) for column in ("label", "other"))
    roots = _connected_components(len(labels), src, dst)
    return pd.DataFrame({"label": labels, "region": labels[roots]})


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's connected component.

    Nodes are numbered `0 .. num_nodes - 1`, and `src` and `dst` hold the edge endpoints.
    """
    parents = np.arange(num_nodes)
    while not np.array_equal(src_roots := parents[src], dst_roots := parents[dst]):
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
