"""Date-by-currency return grids per base currency, with covariance and correlation matrices.

Missing quotes are filled with a return of 0.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_from_unix_date,
    format_string,
    inline,
    lit,
    regexp_replace,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    zip_with,
)

from fxspark.operators.packed import (
    BLOCK_SIZE,
    PairMetrics,
    Tile,
    map_tiles,
    pack_series,
    with_base_calendar,
)
from fxspark.schemas import BASE, SERIES_KEY, TARGET
from fxspark.shipping import register_pickle_by_value
from fxspark.workspace import materialize

register_pickle_by_value(__name__)

MEASURES = ("correlation", "covariance")


def returns_grid(returns: DataFrame) -> DataFrame:
    """Return the grid in long format: one row per target and trading date of each base."""

    def build_cell(day: Column, value: Column, is_quoted: bool) -> Column:
        return struct(
            date_from_unix_date(day).alias("trade_date"),
            value.alias("daily_return"),
            lit(is_quoted).alias("is_quoted"),
        )

    quoted = zip_with("days", "values", lambda day, value: build_cell(day, value, True))
    gaps = transform(
        array_except("calendar", "days"), lambda day: build_cell(day, lit(0.0), False)
    )
    series = with_base_calendar(materialize(pack_series(returns)))
    return series.select(*SERIES_KEY, inline(concat(quoted, gaps)))


def returns_pivot(returns: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Pivot returns to one row per base and trading date, with one column per given currency."""
    agg_exprs = (
        avg(when(col(TARGET) == code, col("daily_return"))) for code in currencies
    )
    return returns.groupBy(BASE, "trade_date").agg(
        *(
            coalesce(expr, lit(0.0)).alias(code)
            for expr, code in zip(agg_exprs, currencies)
        )
    )


def return_matrices(returns: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute sample `covariance` and `correlation` for all ordered target pairs in each grid.

    Correlation is null if either target has zero variance. Covariance is null if the grid has
    only one date.
    """
    series = with_base_calendar(materialize(pack_series(returns)))
    series = series.withColumn("grid_days", size("calendar")).drop("calendar")
    metrics_schema = "correlation DOUBLE, covariance DOUBLE"
    return map_tiles(series, [BASE], _grid_moments, metrics_schema, block_size)


def square_csv_lines(matrices: DataFrame) -> DataFrame:
    """Format `return_matrices` output as CSV lines, with one square table per `measure` and base.

    Line 0 is the header; the others begin with their currency code. Rows and columns are sorted
    by currency code, and nulls are written as empty fields.
    """
    cells = sort_array(collect_list(struct("currency2", *MEASURES)))
    matrix_rows = matrices.groupBy(BASE, "currency1").agg(cells.alias("cells"))
    line_number = array_position("cells.currency2", col("currency1")).cast("int")
    header = concat_ws(",", lit("currency"), transform("cells.currency2", _csv_field))

    stack_args = []
    for measure in MEASURES:
        values = array_join(col(f"cells.{measure}").cast("array<string>"), ",", "")
        data_line = concat_ws(",", _csv_field(col("currency1")), values)
        stack_args += [lit(measure), lit(0), when(line_number == 1, header)]
        stack_args += [lit(measure), line_number, data_line]
    stacked = stack(lit(2 * len(MEASURES)), *stack_args).alias(
        "measure", "line_number", "csv_line"
    )
    return (
        matrix_rows.select(BASE, stacked)
        .where(col("csv_line").isNotNull())
        .select("measure", BASE, "line_number", "csv_line")
    )


def _csv_field(code: Column) -> Column:
    """Escape a code as a single-line CSV field, quoted unless it is all word characters."""
    escaped = regexp_replace(regexp_replace(code, r"\p{Cntrl}", " "), '"', '""')
    return when(code.rlike(r"\A\w+\z"), code).otherwise(format_string('"%s"', escaped))


def _grid_moments(tile: Tile) -> PairMetrics:
    """Compute pairwise correlation and covariance for a tile.

    Grid dates with no quotes in the tile are accounted for analytically as zero returns.
    """
    num_days = tile.series["grid_days"][0].as_py()
    num_missing_days = num_days - tile.values.shape[1]
    with np.errstate(all="ignore"):
        has_variance = (
            tile.values.any(axis=1)
            if num_missing_days
            else np.ptp(tile.values, axis=1) != 0
        )
        means = tile.values.sum(axis=1) / num_days
        centred = np.column_stack(
            [tile.values - means[:, None], -means * np.sqrt(num_missing_days)]
        )
        centred[~has_variance] = 0.0
        norms = np.linalg.norm(centred, axis=1)

        pair_idx = np.nonzero(tile.own_pairs(include_self=True))
        left = tile.left[pair_idx[0]]
        right = tile.right[pair_idx[1]]
        dot_products = (centred[tile.left] @ centred[tile.right].T)[pair_idx]
        correlation = (dot_products / (norms[left] * norms[right])).clip(-1, 1)
        covariance = dot_products / np.float64(num_days - 1)

    off_diagonal = left != right
    correlation[~off_diagonal & has_variance[left]] = 1.0
    return PairMetrics(
        np.append(left, right[off_diagonal]),
        np.append(right, left[off_diagonal]),
        {
            "correlation": np.append(correlation, correlation[off_diagonal]),
            "covariance": np.append(covariance, covariance[off_diagonal]),
        },
    )
