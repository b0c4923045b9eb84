"""Long-only minimum-variance portfolio of each base's currencies.

After centering and scaling, each series is a vector whose norm is its standard deviation, and the
optimal portfolio is the minimum-norm point of the vectors' convex hull. That point needs at most
one more asset than there are days, so a task only holds the current portfolio and a batch of
candidates. Iteration stops when no asset can improve the portfolio. Most bases need one iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    lit,
    row_number,
    size,
    zip_with,
)

from fxspark.operators.groups import join_group_aggregate
from fxspark.operators.packed import (
    BLOCK_SIZE,
    MIN_QUOTES,
    list_array_to_matrix,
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

# Convergence thresholds: minimum relative improvement, and the volatility treated as zero.
_TOLERANCE, _NEGLIGIBLE = 1e-4, 1e-7
_RETURN_VECTOR_SCHEMA = (
    f"{BASE} STRING, {TARGET} STRING, member_volatility DOUBLE, path ARRAY<DOUBLE>"
)
_PORTFOLIO_SCHEMA = f"{_RETURN_VECTOR_SCHEMA}, weight DOUBLE, portfolio_volatility DOUBLE, mix ARRAY<DOUBLE>"


def minimum_risk_portfolio(
    returns: DataFrame, min_quotes: int = MIN_QUOTES, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each asset's volatility and `weight`, and its base's optimal portfolio volatility.

    Assets are non-constant series with more than `min_quotes` returns. Volatility is computed over
    all of the base's dates, with missing returns filled with 0. Each iteration considers up to
    `block_size` new candidates per base.
    """
    series = with_base_calendar(materialize(pack_series(returns))).where(
        (size("days") > min_quotes) & (array_min("values") < array_max("values"))
    )
    blocks = with_blocks(series, [BASE], block_size).groupBy(BASE, "block")
    assets = materialize(
        blocks.applyInArrow(_build_return_vectors, _RETURN_VECTOR_SCHEMA)
    )

    def select_candidates(df: DataFrame, order_by: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(BASE).orderBy(order_by, TARGET))
        ranked = df.withColumn("rank", rank).where(col("rank") <= block_size)
        return ranked.select(
            *assets.columns, lit(float("inf")).alias("portfolio_volatility")
        )

    candidates = select_candidates(assets, "member_volatility")
    while True:
        holdings = materialize(
            candidates.groupBy(BASE).applyInArrow(
                _optimize_portfolio, _PORTFOLIO_SCHEMA
            )
        )
        portfolios = holdings.where(col("mix").isNotNull()).select(
            BASE, "portfolio_volatility", "mix"
        )
        products = zip_with("path", "mix", lambda x, y: x * y)
        scored = join_group_aggregate(assets, portfolios, [BASE]).withColumn(
            "covariance", aggregate(products, lit(0.0), lambda acc, x: acc + x)
        )
        reduces_variance = (
            col("covariance") < (1 - _TOLERANCE) * col("portfolio_volatility") ** 2
        )
        next_candidates = materialize(
            select_candidates(scored.where(reduces_variance), "covariance")
        )
        if next_candidates.isEmpty():
            break
        new_assets = next_candidates.join(holdings, list(SERIES_KEY), "anti")
        candidates = holdings.select(next_candidates.columns).unionByName(new_assets)

    weighted = assets.join(
        holdings.select(*SERIES_KEY, "weight"), list(SERIES_KEY), "left"
    ).drop("path")
    portfolio_volatilities = holdings.select(BASE, "portfolio_volatility").distinct()
    return join_group_aggregate(
        weighted.fillna(0.0, ["weight"]), portfolio_volatilities, [BASE]
    )


def _build_return_vectors(block: pa.Table) -> pa.Table:
    values, _ = to_matrix(block, block["calendar"][0].values.to_numpy())
    vectors = (values - values.mean(axis=1, keepdims=True)) / np.sqrt(
        values.shape[1] - 1
    )
    keys = {name: block[name] for name in SERIES_KEY}
    norms = np.hypot.reduce(vectors, axis=1)
    return pa.table(
        {**keys, "member_volatility": norms, "path": matrix_to_list_array(vectors)}
    )


def _optimize_portfolio(offered: pa.Table) -> pa.Table:
    """Return the optimal holdings, with the portfolio vector in the first row until convergence."""
    offered = offered.sort_by(TARGET)
    vectors = list_array_to_matrix(offered["path"])
    norms = np.nan_to_num(
        offered["member_volatility"].to_numpy(), nan=np.inf, posinf=np.inf
    )
    with np.errstate(all="ignore"):
        weights = _solve_min_norm_weights(
            np.nan_to_num(vectors / norms[:, None]), norms
        )
    holding_indices = np.flatnonzero(weights)
    portfolio_vector = weights[holding_indices] @ vectors[holding_indices]
    volatility = np.hypot.reduce(portfolio_vector)
    may_improve = (
        _NEGLIGIBLE < volatility < offered["portfolio_volatility"].to_numpy().min()
    )
    mix_values = [
        portfolio_vector if may_improve and index == holding_indices[0] else None
        for index in holding_indices
    ]
    portfolio_columns = {
        "weight": weights[holding_indices],
        "portfolio_volatility": np.full(len(holding_indices), volatility),
        "mix": pa.array(mix_values, offered["path"].type),
    }
    return pa.table(
        {name: offered[name].take(holding_indices) for name in offered.column_names}
        | portfolio_columns
    )


def _solve_min_norm_weights(unit_vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Solve for convex weights using Lawson-Hanson non-negative least squares.

    The system targets a zero linear combination of the unit vectors whose implied weights sum
    to 1. Normalizing the least-squares weights to that sum gives the exact solution.
    """
    weight_scale = np.nan_to_num(norms.min() / norms, nan=1.0)
    design_matrix = np.vstack([np.linalg.qr(unit_vectors.T, mode="r"), weight_scale])
    rhs = np.append(np.zeros(len(design_matrix) - 1), 1.0)
    coeffs = np.zeros(len(norms))
    for _ in range(10 * len(norms)):
        active = coeffs > 0
        neg_gradient = np.where(
            active, 0, design_matrix.T @ (rhs - design_matrix @ coeffs)
        )
        if neg_gradient.max() <= 1e-15:
            break
        active[neg_gradient.argmax()] = True
        while True:
            trial_coeffs = np.zeros(len(norms))
            trial_coeffs[active] = np.linalg.lstsq(
                design_matrix[:, active], rhs, rcond=None
            )[0]
            blocking = np.flatnonzero(trial_coeffs < 0)
            if not len(blocking):
                break
            step_sizes = coeffs[blocking] / (coeffs[blocking] - trial_coeffs[blocking])
            coeffs = coeffs + step_sizes.min() * (trial_coeffs - coeffs)
            active[blocking[step_sizes.argmin()]] = False
        coeffs = trial_coeffs
    weights = coeffs * weight_scale
    return weights / weights.sum()
