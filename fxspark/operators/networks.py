"""Spanning forests and connected components of each base currency's correlation graph.

An edge that closes a cycle of higher-weight edges belongs to no maximum spanning forest and does
not affect connectivity. Each tile therefore keeps only its own forest, and the forests of a base
are merged the same way (Lattanzi et al., "Filtering: a method for solving graph problems in
MapReduce", 2011). The result is exact after two passes regardless of graph diameter. The merge
streams its edges, retaining about one per currency in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from fxspark.operators.correlation import CORRELATION_PLACES, correlate_tile
from fxspark.operators.packed import (
    BLOCK_SIZE,
    MIN_QUOTES,
    PairMetrics,
    Tile,
    map_tiles,
    pack_series,
)
from fxspark.schemas import BASE, SERIES_KEY, TARGET
from fxspark.shipping import register_pickle_by_value
from fxspark.workspace import materialize

register_pickle_by_value(__name__)

_CLUSTERS_SCHEMA = (
    f"{BASE} STRING, {TARGET} STRING, cluster_id STRING, cluster_size LONG"
)
_EDGE_SORT_KEYS = [
    ("correlation", "descending"),
    ("currency1", "ascending"),
    ("currency2", "ascending"),
]


def maximum_spanning_forest(
    returns: DataFrame, min_overlap: int = MIN_QUOTES, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the edges of the maximum spanning forest of each base's correlation graph.

    Edges are ranked by signed, rounded correlation, with ties broken by currency code.
    """

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_forests(batches).to_batches()

    edges = _build_tile_forests(
        materialize(pack_series(returns)), -np.inf, min_overlap, block_size
    )
    return edges.groupBy(BASE).applyInArrow(merge_group, edges.schema)


def correlation_clusters(
    returns: DataFrame,
    threshold: float = 0.8,
    min_overlap: int = MIN_QUOTES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster currencies into connected components using correlations above `threshold`.

    The cluster ID is the component's smallest currency code, and isolated series form singleton
    clusters. The algorithm is non-iterative, so it cannot return an unconverged result.
    """

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = _merge_forests(batches)
        codes, src, dst = _index_edges(forest)
        _, roots = _union_find(src, dst, len(codes))
        yield pa.record_batch(
            {
                BASE: pa.repeat(forest[BASE][0], len(codes)),
                TARGET: codes,
                "cluster_id": codes.take(roots),
                "cluster_size": np.bincount(roots)[roots],
            }
        )

    packed = materialize(pack_series(returns))
    edges = _build_tile_forests(packed, threshold, min_overlap, block_size)
    components = edges.groupBy(BASE).applyInArrow(label_components, _CLUSTERS_SCHEMA)
    return packed.join(components, list(SERIES_KEY), "left").select(
        *SERIES_KEY,
        coalesce("cluster_id", TARGET).alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_tile_forests(
    packed: DataFrame, threshold: float, min_overlap: int, block_size: int
) -> DataFrame:
    """Build each tile's maximum spanning forest from the correlations above `threshold`."""

    def build_forest(tile: Tile) -> PairMetrics:
        src, dst, metrics = correlate_tile(tile, min_overlap)
        weights = metrics["correlation"].round(CORRELATION_PLACES) + 0.0
        edge_idx = np.lexsort((dst, src, -weights))
        edge_idx = edge_idx[metrics["correlation"][edge_idx] > threshold]
        in_forest, _ = _union_find(src[edge_idx], dst[edge_idx], len(tile.series))
        forest_idx = edge_idx[in_forest]
        return PairMetrics(
            src[forest_idx], dst[forest_idx], {"correlation": weights[forest_idx]}
        )

    return map_tiles(packed, [BASE], build_forest, "correlation DOUBLE", block_size)


def _merge_forests(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    forest_batches: list[pa.RecordBatch] = []
    for batch in batches:
        edges = pa.Table.from_batches([*forest_batches, batch]).sort_by(_EDGE_SORT_KEYS)
        codes, src, dst = _index_edges(edges)
        in_forest, _ = _union_find(src, dst, len(codes))
        forest_batches = edges.filter(in_forest).to_batches()
    return pa.Table.from_batches(forest_batches)


def _index_edges(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct currency codes and each edge's endpoints as indices into them."""
    endpoints = edges["currency1"], edges["currency2"]
    codes = (
        pa.chunked_array([*endpoints[0].chunks, *endpoints[1].chunks]).unique().sort()
    )
    return codes, *(pc.index_in(endpoint, codes).to_numpy() for endpoint in endpoints)


def _union_find(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find over the edges in order.

    Returns a mask of the edges that merged two components, and each node's root, which is the
    smallest node in its component.
    """
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    in_forest = np.zeros(len(src), dtype=bool)
    for edge_idx, endpoints in enumerate(zip(src.tolist(), dst.tolist())):
        min_root, max_root = sorted(map(find_root, endpoints))
        if min_root != max_root:
            parent[max_root] = min_root
            in_forest[edge_idx] = True
    return in_forest, np.array(
        [find_root(node) for node in range(num_nodes)], dtype=np.int64
    )
