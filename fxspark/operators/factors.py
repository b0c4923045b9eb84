"""Extract the dominant factor (first principal component) of each base's currency returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fxspark.operators.groups import join_group_aggregate
from fxspark.operators.packed import (
    BLOCK_SIZE,
    MIN_QUOTES,
    list_array_to_matrix,
    filter_active_series,
    pack_series,
    matrix_to_list_array,
    to_matrix,
    with_base_calendar,
    with_blocks,
)
from fxspark.schemas import BASE, SERIES_KEY, TARGET
from fxspark.shipping import register_pickle_by_value
from fxspark.workspace import materialize

register_pickle_by_value(__name__)

# Loadings of anti-correlated currencies can cancel; this stops rounding making their sum negative.
_ROUNDING_MARGIN = 1e-13
_SUMMARY_SCHEMA = f"{BASE} STRING, rows ARRAY<ARRAY<DOUBLE>>, total ARRAY<DOUBLE>"
_FACTOR_SCHEMA = f"{BASE} STRING, eigenvalue DOUBLE, weights ARRAY<DOUBLE>"
_LOADINGS_SCHEMA = (
    f"{BASE} STRING, {TARGET} STRING, members LONG, eigenvalue DOUBLE, loading DOUBLE"
)


def dominant_factor(
    returns: DataFrame, min_quotes: int = MIN_QUOTES, block_size: int = 16 * BLOCK_SIZE
) -> DataFrame:
    """Compute each series' loading on the leading eigenvector of its base's correlation matrix.

    Only series with over `min_quotes` quotes and a nonzero return are included; missing returns
    are treated as 0. Loadings have unit norm and a non-negative sum. `explained_share` is the
    factor's explained variance ratio.

    The correlation matrix is never materialised. QR decomposition reduces each block of
    standardised series to at most one row per day, preserving its singular values. An SVD of the
    stacked summaries gives the factor's daily time series, and projecting each series onto it
    gives that series' loading.
    """
    active_series = materialize(filter_active_series(pack_series(returns), min_quotes))
    blocks = with_blocks(with_base_calendar(active_series), [BASE], block_size)
    summaries = blocks.groupBy(BASE, "block").applyInArrow(
        _summarise_block, _SUMMARY_SCHEMA
    )
    factors = summaries.groupBy(BASE).applyInArrow(_leading_factor, _FACTOR_SCHEMA)
    loadings = (
        join_group_aggregate(blocks, factors, [BASE])
        .groupBy(BASE, "block")
        .applyInArrow(_compute_loadings, _LOADINGS_SCHEMA)
    )
    explained_share = (col("eigenvalue") / col("members")).alias("explained_share")
    return loadings.select(*SERIES_KEY, "members", explained_share, "loading")


def _standardise_block(block: pa.Table) -> np.ndarray:
    """Centre and normalise each series over the base's calendar, so dot products are correlations."""
    values, _ = to_matrix(block, block["calendar"][0].values.to_numpy())
    with np.errstate(all="ignore"):
        centred = values - values.mean(axis=1, keepdims=True)
        return np.nan_to_num(centred / np.linalg.norm(centred, axis=1, keepdims=True))


def _qr_reduce(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.qr(matrix, mode="r") if len(matrix) > matrix.shape[1] else matrix


def _summarise_block(block: pa.Table) -> pa.Table:
    standardised = _standardise_block(block)
    summary = matrix_to_list_array(_qr_reduce(standardised))
    return pa.table(
        {
            BASE: block[BASE][:1],
            "rows": pa.ListArray.from_arrays([0, len(summary)], summary),
            "total": matrix_to_list_array(standardised.sum(axis=0, keepdims=True)),
        }
    )


def _leading_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reduced, daily_totals = [], 0.0
    for batch in batches:
        base = batch[BASE][:1]
        daily_totals = daily_totals + list_array_to_matrix(batch["total"]).sum(axis=0)
        reduced = [
            _qr_reduce(
                np.vstack([*reduced, list_array_to_matrix(batch["rows"].flatten())])
            )
        ]
    _, singular_values, right_vectors = np.linalg.svd(reduced[0], full_matrices=False)
    weights = right_vectors[:1] * np.copysign(
        1 / singular_values[0], daily_totals @ right_vectors[0]
    )
    yield pa.record_batch(
        {
            BASE: base,
            "eigenvalue": singular_values[:1] ** 2,
            "weights": matrix_to_list_array(weights),
        }
    )


def _compute_loadings(block: pa.Table) -> pa.Table:
    loadings = _standardise_block(block) @ block["weights"][0].values.to_numpy()
    loadings = (loadings + _ROUNDING_MARGIN).clip(-1, 1)
    return block.select([*SERIES_KEY, "members", "eigenvalue"]).append_column(
        "loading", [loadings]
    )
