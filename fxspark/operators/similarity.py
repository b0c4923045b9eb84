"""Approximate nearest neighbour search for series with similar returns, across all bases.

An inverted file (IVF) index fitted on all series partitions them into cells, and each series is
compared exactly with the candidates in its nearest cells. The number of cells grows with the data.
The probe count is adaptive: it doubles while the results improve enough, and after that only for
series that still have too few matches.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from fxspark.operators.groups import join_group_aggregate
from fxspark.operators.kmeans import PointExtractor, Quantizer, top_k_indices
from fxspark.operators.packed import (
    MIN_QUOTES,
    filter_active_series,
    pack_series,
    slice_batches,
    to_matrix,
)
from fxspark.schemas import BASE, SERIES_KEY, TARGET
from fxspark.shipping import register_pickle_by_value
from fxspark.sources.tables import empty_table
from fxspark.workspace import materialize

register_pickle_by_value(__name__)

_INITIAL_PROBES = 2
_OTHER_SERIES_KEY = ("other_base", "other_target")
_MATCH_SCHEMA = ", ".join(
    [
        *(f"{name} STRING" for name in (*SERIES_KEY, *_OTHER_SERIES_KEY)),
        "similarity DOUBLE",
    ]
)


def similar_series(
    returns: DataFrame,
    count: int = 5,
    min_quotes: int = MIN_QUOTES,
    min_gain: float = 0.015,
    cell_size: int = 128,
    branching: int = 64,
) -> DataFrame:
    """Find each series' `count` nearest neighbours in other bases by cosine similarity of returns.

    Only series with more than `min_quotes` quotes and a nonzero return are included; missing
    returns are treated as 0. Similarities are exact, but neighbour selection is approximate: the
    search stops when doubling the probes improves total similarity by less than the fraction
    `min_gain`. Well-clustered data needs only a few probes. On data without similar series, no
    index helps and many cells are probed.
    """
    members = materialize(filter_active_series(pack_series(returns), min_quotes))
    total = members.count()
    if not total:
        return _top_k_matches(empty_table(returns.sparkSession, _MATCH_SCHEMA), count)
    calendar = np.sort(
        members.select(explode("days")).distinct().toArrow()[0].to_numpy()
    )
    vectors_of = partial(_to_unit_vectors, calendar=calendar)
    index = Quantizer.fit(
        members, vectors_of, len(calendar), ceil(total / cell_size), branching
    )

    probes = _INITIAL_PROBES
    routed_df = materialize(_route(members, index, vectors_of, probes))
    matches_df = materialize(
        _top_k_matches(
            _search_probed_cells(routed_df, routed_df, count, cell_size), count
        )
    )
    is_improving = True
    score = _total_similarity(matches_df)
    while probes < index.cells:
        queries_df = (
            members
            if is_improving
            else materialize(
                _find_undermatched_series(members, matches_df, count, total)
            )
        )
        if queries_df.isEmpty():
            break
        probes *= 2
        new_matches_df = _search_probed_cells(
            _route(queries_df, index, vectors_of, probes), routed_df, count, cell_size
        )
        matches_df = materialize(
            _top_k_matches(
                matches_df.drop("similarity_rank").unionByName(new_matches_df), count
            )
        )
        previous_score = score
        score = _total_similarity(matches_df)
        is_improving = score > (1 + min_gain) * previous_score
    return matches_df


def _total_similarity(matches_df: DataFrame) -> float:
    return matches_df.agg(F.sum(greatest("similarity", lit(0.0)))).first()[0] or 0.0


def _find_undermatched_series(
    members: DataFrame, matches_df: DataFrame, count: int, total: int
) -> DataFrame:
    """Return series with fewer than `count` matches that still have candidates in other bases."""
    max_rank = least(lit(count), total - F.count("*")).alias("similarity_rank")
    expected_df = join_group_aggregate(
        members, members.groupBy(BASE).agg(max_rank), [BASE]
    )
    undermatched_df = expected_df.where("similarity_rank > 0").join(
        matches_df, [*SERIES_KEY, "similarity_rank"], "anti"
    )
    return undermatched_df.select(members.columns)


def _route(
    members: DataFrame, index: Quantizer, vectors_of: PointExtractor, probes: int
) -> DataFrame:
    """Add each series' `cells` to probe, nearest first, excluding those probed in earlier rounds."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vectors = vectors_of(batch)
            row_keys = np.arange(len(batch))[:, None] * index.cells
            cells = index.nearest_cells(vectors, probes)
            previous_probes = probes
            is_new = np.ones(cells.shape, bool)
            while (previous_probes := previous_probes // 2) >= _INITIAL_PROBES:
                probed_cells = index.nearest_cells(vectors, previous_probes)
                is_new &= ~np.isin(row_keys + cells, row_keys + probed_cells)
            offsets = np.append(0, is_new.sum(axis=1).cumsum()).astype(np.int32)
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells[is_new])
            )

    return members.mapInArrow(
        add_cells, f"{members.schema.toDDL()}, cells ARRAY<BIGINT>"
    )


def _search_probed_cells(
    queries_df: DataFrame, routed_df: DataFrame, count: int, cell_size: int
) -> DataFrame:
    """Compare each query series with the candidates in `routed_df` whose nearest cell it probes.

    To handle skew, a cell's queries and candidates are each split into shards. Each pair of
    shards forms one tile, so no comparison involves more than a small multiple of `cell_size` series.
    """
    vector_cols = (*SERIES_KEY, "days", "values")
    is_query = col("seeks")
    candidates_df = routed_df.select(
        *vector_cols, col("cells")[0].alias("cell"), lit(False).alias("seeks")
    )
    probes_df = queries_df.select(
        *vector_cols, explode("cells").alias("cell"), lit(True).alias("seeks")
    )
    combined_df = candidates_df.unionByName(probes_df)
    shard_counts_df = combined_df.groupBy("cell").agg(
        F.ceil(count_if(is_query) / (8 * cell_size)).alias("visitor_shards"),
        F.ceil(count_if(~is_query) / (8 * cell_size)).alias("resident_shards"),
    )
    # Safe to broadcast: two counts per cell are far smaller than the centroids already sent to every task.
    tiles_df = combined_df.join(
        broadcast(shard_counts_df.where("visitor_shards * resident_shards > 0")), "cell"
    )
    for side, is_on_side in (("visitor", is_query), ("resident", ~is_query)):
        num_shards = col(f"{side}_shards")
        own_shard = array(pmod(xxhash64(*SERIES_KEY), num_shards))
        all_shards = sequence(lit(0), num_shards - 1)
        tiles_df = tiles_df.withColumn(
            f"{side}_shard", explode(when(is_on_side, own_shard).otherwise(all_shards))
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        query_mask = tile["seeks"].to_numpy()
        return _find_nearest_neighbors(
            tile.filter(query_mask), tile.filter(~query_mask), count
        )

    grouped_tiles = tiles_df.groupBy("cell", "visitor_shard", "resident_shard")
    return grouped_tiles.applyInArrow(search_tile, _MATCH_SCHEMA)


def _top_k_matches(matches_df: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(
        desc("similarity"), *_OTHER_SERIES_KEY
    )
    rank = row_number().over(rank_window).alias("similarity_rank")
    ranked_df = matches_df.select(*SERIES_KEY, rank, *_OTHER_SERIES_KEY, "similarity")
    return ranked_df.where(col("similarity_rank") <= count)


def _find_nearest_neighbors(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    """Return each query's `count` most similar candidates from other bases."""
    combined = pa.concat_tables(
        [side.select([BASE, "days", "values"]) for side in (queries, candidates)],
        promote_options="permissive",
    )
    query_vectors, candidate_vectors = np.split(
        _to_unit_vectors(combined), [len(queries)]
    )
    base_ids = combined[BASE].combine_chunks().dictionary_encode().indices.to_numpy()
    query_bases, candidate_bases = np.split(base_ids, [len(queries)])

    scores = query_vectors @ candidate_vectors.T
    scores[query_bases[:, None] == candidate_bases] = -np.inf
    top_indices = top_k_indices(scores, count)
    query_indices, positions = np.nonzero(
        np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
    )
    candidate_indices = top_indices[query_indices, positions]
    return pa.table(
        {
            BASE: queries[BASE].take(query_indices),
            TARGET: queries[TARGET].take(query_indices),
            "other_base": candidates[BASE].take(candidate_indices),
            "other_target": candidates[TARGET].take(candidate_indices),
            "similarity": scores[query_indices, candidate_indices].clip(-1, 1),
        }
    )


def _to_unit_vectors(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Convert packed returns to L2-normalised rows, whose dot products are cosine similarities."""
    values, _ = to_matrix(series, calendar)
    with np.errstate(all="ignore"):
        return np.nan_to_num(
            values / np.linalg.norm(values, axis=1, keepdims=True), copy=False
        )
