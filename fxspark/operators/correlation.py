"""Pairwise correlations between the target currencies of a base, over overlapping dates."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    quarter,
    row_number,
    struct,
    when,
    year,
)

from fxspark.functions.taxonomy import correlation_strength
from fxspark.operators.groups import sort_without_recompute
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

PAIR = (BASE, "currency1", "currency2")
CORRELATION_PLACES = 4
# A variance this small relative to its sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-6


def pair_correlations(
    returns: DataFrame,
    min_overlap: int = MIN_QUOTES,
    by: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute Pearson correlations per base for target pairs sharing over `min_overlap` dates.

    `currency1` is the code that sorts first. The correlation is null if either series is constant
    on the shared dates. Columns in `by` split the series into periods that are compared separately.
    """
    return map_tiles(
        materialize(pack_series(returns, by=by)),
        [BASE, *by],
        partial(correlate_tile, min_overlap=min_overlap),
        "overlapping_days LONG, correlation DOUBLE",
        block_size,
    )


def with_correlation_strength(pairs: DataFrame, min_abs: float = 0.3) -> DataFrame:
    """Return pairs with absolute correlation above `min_abs`, strongest first within each base.

    The strength label is assigned before the correlation is rounded.
    """
    correlated_pairs = pairs.where(F.abs("correlation") > min_abs)
    return sort_without_recompute(
        correlated_pairs, PAIR, BASE, F.abs("correlation").desc()
    ).select(
        *PAIR,
        F.round("correlation", CORRELATION_PLACES).alias("correlation"),
        "overlapping_days",
        correlation_strength(col("correlation")).alias("correlation_strength"),
    )


def diversification_partners(pairs: DataFrame, count: int = 3) -> DataFrame:
    """Return the `count` partners with the lowest rounded correlation for each currency."""
    currency_cols = PAIR[1:]
    directed_pairs = array(
        *(
            struct(
                col(target_col).alias(TARGET),
                col(partner_col).alias("partner_currency"),
            )
            for target_col, partner_col in (currency_cols, currency_cols[::-1])
        )
    )
    partners = pairs.where(col("correlation").isNotNull()).select(
        BASE,
        inline(directed_pairs),
        F.round("correlation", CORRELATION_PLACES).alias("correlation"),
        "overlapping_days",
    )
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "correlation", "partner_currency"
    )
    rank = row_number().over(rank_window).alias("partner_rank")
    ranked = partners.select(
        *SERIES_KEY, rank, "partner_currency", "correlation", "overlapping_days"
    )
    return ranked.where(col("partner_rank") <= count)


def quarterly_correlation_drift(
    returns: DataFrame, min_overlap: int = MIN_QUOTES
) -> DataFrame:
    """Return each pair's quarterly correlation alongside that of the previous calendar quarter."""
    period_cols = {"year": year("trade_date"), "quarter": quarter("trade_date")}
    pairs = pair_correlations(
        returns.withColumns(period_cols), min_overlap, by=list(period_cols)
    )
    pair_window = Window.partitionBy(*PAIR).orderBy("period")
    is_consecutive = lag("period").over(pair_window) == col("period") - 1
    previous = when(is_consecutive, lag("correlation").over(pair_window))
    return pairs.withColumn("period", 4 * col("year") + col("quarter")).select(
        *PAIR,
        *period_cols,
        "overlapping_days",
        "correlation",
        previous.alias("previous_correlation"),
    )


def correlate_tile(tile: Tile, min_overlap: int) -> PairMetrics:
    """Compute one tile's correlations. Multiplying by the masks restricts sums to shared dates."""
    x = tile.values[tile.left]
    y = tile.values[tile.right]
    has_x = tile.quoted[tile.left].astype(float)
    has_y = tile.quoted[tile.right].astype(float)
    overlap_counts = has_x @ has_y.T
    pair_indices = np.nonzero(tile.own_pairs() & (overlap_counts > min_overlap))
    left = tile.left[pair_indices[0]]
    right = tile.right[pair_indices[1]]
    days = overlap_counts[pair_indices]

    with np.errstate(all="ignore"):
        sum_x = (x @ has_y.T)[pair_indices]
        sum_y = (has_x @ y.T)[pair_indices]
        sum_sq_x = (x**2 @ has_y.T)[pair_indices]
        sum_sq_y = (has_x @ (y**2).T)[pair_indices]
        sum_sq_dev_x = sum_sq_x - sum_x**2 / days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / days
        correlation = ((x @ y.T)[pair_indices] - sum_x * sum_y / days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )

        is_stable = (sum_sq_dev_x >= _CANCELLATION_THRESHOLD * sum_sq_x) & (
            sum_sq_dev_y >= _CANCELLATION_THRESHOLD * sum_sq_y
        )
        for pair in np.flatnonzero(~is_stable):
            correlation[pair] = _centred_correlation(tile, [left[pair], right[pair]])

    metrics = {
        "overlapping_days": days.astype(np.int64),
        "correlation": correlation.clip(-1, 1),
    }
    return PairMetrics(np.minimum(left, right), np.maximum(left, right), metrics)


def _centred_correlation(tile: Tile, row_indices: list[int]) -> float:
    """Correlate one pair by a slower method that is numerically stable for near-constant returns."""
    values = tile.values[row_indices][:, tile.quoted[row_indices].all(axis=0)]
    return np.corrcoef(values)[0, 1] if np.ptp(values, axis=1).all() else np.nan
