"""Pack series into arrays and run matrix operations on them in bounded-size tiles.

A self-join of returns on date produces one row per pair and day. Instead, each series is packed
into one row of arrays, each base's series are hash-partitioned into blocks, and each task multiplies
two blocks as dense matrices. A base with few currencies fits in one tile; larger ones span many.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
)

from fxspark.operators.groups import join_group_aggregate, distinct_days
from fxspark.schemas import BASE, SERIES_KEY, TARGET
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Series per block. Two blocks of 25 years of daily quotes fit in a matrix of under 40 MB.
BLOCK_SIZE = 256
# Co-movement statistics require more than this many quotes.
MIN_QUOTES = 50
# Maximum number of rows a task converts to a dense matrix at a time.
_MAX_BATCH_ROWS = 1024


class Tile(NamedTuple):
    """Two blocks of series sorted by currency code, with one column per day that has any quote."""

    series: pa.Table
    values: np.ndarray
    quoted: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def own_pairs(self, include_self: bool = False) -> np.ndarray:
        """Return a left-by-right mask that selects each pair exactly once across all tiles."""
        if self.left[0] != self.right[0]:
            return np.ones((len(self.left), len(self.right)), dtype=bool)
        return ~np.tri(len(self.left), k=-1 if include_self else 0, dtype=bool)


class PairMetrics(NamedTuple):
    """Row indices and metrics for pairs of series in a tile. NaN represents null."""

    first: np.ndarray
    second: np.ndarray
    figures: Mapping[str, np.ndarray]


def pack_series(
    df: DataFrame, column: str = "daily_return", by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series and `by` group, with date-sorted epoch `days` and `values`."""
    point = struct(unix_date("trade_date").alias("days"), col(column).alias("values"))
    grouped = df.where(col(column).isNotNull()).groupBy(*SERIES_KEY, *by)
    packed = grouped.agg(sort_array(collect_list(point)).alias("points"))
    return packed.select(*SERIES_KEY, *by, "points.days", "points.values")


def filter_active_series(packed: DataFrame, min_quotes: int = MIN_QUOTES) -> DataFrame:
    """Keep packed series with more than `min_quotes` returns and at least one non-zero return."""
    has_nonzero_return = (array_min("values") != 0) | (array_max("values") != 0)
    return packed.where((size("days") > min_quotes) & has_nonzero_return)


def build_base_calendars(packed: DataFrame) -> DataFrame:
    """Build each base's `calendar`: the sorted epoch days on which any of its series is quoted."""
    days = distinct_days(packed.select(BASE, explode("days").alias("day")), [BASE])
    return days.groupBy(BASE).agg(sort_array(collect_list("day")).alias("calendar"))


def with_base_calendar(packed: DataFrame) -> DataFrame:
    """Add the base's `calendar`. `packed` is read twice, so materialize it first."""
    return join_group_aggregate(packed, build_base_calendars(packed), [BASE])


def with_blocks(packed: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    """Add each group's `members` and `blocks` counts, and assign each series a `block` by hash."""
    df = join_group_aggregate(
        packed, packed.groupBy(*keys).agg(count("*").alias("members")), keys
    )
    num_blocks = ceil(col("members") / block_size).cast("int")
    return df.withColumns(
        {"blocks": num_blocks, "block": pmod(F.hash(TARGET), num_blocks)}
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices small enough to convert to a dense matrix."""
    for batch in batches:
        yield from (
            batch.slice(start, _MAX_BATCH_ROWS)
            for start in range(0, len(batch), _MAX_BATCH_ROWS)
        )


def to_matrix(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Convert packed rows to a series-by-day matrix (0 for missing quotes) and a validity mask."""
    days = pc.list_flatten(series["days"]).to_numpy()
    calendar = np.unique(days) if calendar is None else calendar
    row_indices = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    cell_indices = row_indices, np.searchsorted(calendar, days)
    values = np.zeros((len(series), len(calendar)))
    quote_mask = np.zeros(values.shape, dtype=bool)
    values[cell_indices] = pc.list_flatten(series["values"]).to_numpy()
    quote_mask[cell_indices] = True
    return values, quote_mask


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def map_tiles(
    packed: DataFrame,
    keys: Sequence[str],
    compute_metrics: Callable[[Tile], PairMetrics],
    metrics_schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `compute_metrics` to every pair of blocks within each group of `keys`.

    The result has the keys, `currency1`, `currency2` and the columns declared in `metrics_schema`.
    `packed` is read twice, so materialize it first.
    """

    def process_tile(series: pa.Table) -> pa.Table:
        series = series.sort_by(TARGET)
        block_ids = series["block"].to_numpy()
        side_indices = (
            np.flatnonzero(block_ids == series[side][0].as_py())
            for side in ("low", "high")
        )
        left, right = side_indices
        if not (len(left) and len(right)):
            return pa.table({})
        pairs = compute_metrics(Tile(series, *to_matrix(series), left, right))
        return pa.table(
            {
                **{key: series[key].take(pairs.first) for key in keys},
                "currency1": series[TARGET].take(pairs.first),
                "currency2": series[TARGET].take(pairs.second),
                **{
                    name: pa.array(v, from_pandas=True)
                    for name, v in pairs.figures.items()
                },
            }
        )

    paired_block = explode(sequence(lit(0), col("blocks") - 1))
    tiles = (
        with_blocks(packed, keys, block_size)
        .withColumn("partner", paired_block)
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    dtypes = dict(packed.dtypes)
    key_fields = [
        *(f"{key} {dtypes[key]}" for key in keys),
        "currency1 STRING, currency2 STRING",
    ]
    return tiles.groupBy(*keys, "low", "high").applyInArrow(
        process_tile, ", ".join([*key_fields, metrics_schema])
    )
