"""Scale scan and shuffle parallelism with input size, regardless of session configuration.

Adaptive query execution (AQE) sizes tasks by compressed bytes. Rates compress so well that one task
can hold millions of rows, so its sorts exceed first the CPU caches and then the available memory.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, unix_date

from fxspark.schemas import SERIES_KEY
from fxspark.session import MAX_PARTITIONS

# Roughly one to two million quotes stored as Parquet.
BYTES_PER_TASK = 12 * 2**20
# Roughly one million quotes as shuffle data.
_SHUFFLE_SIZE_PER_TASK = "32m"
_UNKNOWN_SIZE = 2**63 - 1
_MAX_PLAUSIBLE_PARTITION_BYTES = 256 * 2**20


def repartition_by_size(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition `rows` by `keys`, scaling the partition count with the input size.

    If the input is small or its size is unknown, AQE chooses the partition count.
    """
    num_tasks = _estimate_task_count(rows)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def repartition_by_series(quotes: DataFrame) -> DataFrame:
    """Repartition quotes by series and pre-sort them by series and date for window functions.

    With more map tasks, a series arrives from the shuffle more fragmented, and the window sort
    compares currency codes with poor memory locality. Pre-sorting on a single numeric key makes
    each series contiguous before that sort.
    """
    return repartition_by_size(quotes, *SERIES_KEY).sortWithinPartitions(
        quote_sort_key()
    )


def quote_sort_key() -> Column:
    """Return a numeric key that sorts quotes by series hash, then date. Series hashes can collide."""
    return shiftleft(F.hash(*SERIES_KEY).cast("long"), 31) + unix_date("trade_date")


def read_with_small_splits(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet in splits that are small enough to sort, down to single row groups.

    A temporary config override would be reverted before the lazy scan runs. However, a scan takes
    its split settings from the session that opened its files, so they are opened in a cloned
    session, leaving the caller's config unchanged.
    """
    df = spark.read.load(location, "parquet", schema)
    if not (num_tasks := _estimate_task_count(df)):
        return df
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set("spark.sql.files.minPartitionNum", str(num_tasks))
    jdf = cloned_session.read().schema(df._jdf.schema()).parquet(location)
    relation = jdf.queryExecution().analyzed().relation()
    return DataFrame(spark._jsparkSession.baseRelationToDataFrame(relation), spark)


def get_shuffle_settings(rows: DataFrame, bytes_per_task: int) -> dict[str, str]:
    """Return settings that scale an aggregation of `rows` as `repartition_by_size` does for windows.

    Repartitioning first would send every row with the same key to one task. These settings preserve
    map-side partial aggregation, and treat the session's shuffle partition count as a minimum.
    """
    session_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = str(
        max(session_partitions, _estimate_task_count(rows, bytes_per_task) or 0)
    )
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_SIZE_PER_TASK,
    }


def _estimate_task_count(
    rows: DataFrame, bytes_per_task: int | None = None
) -> int | None:
    """Estimate the task count as a multiple of the core count; return None if one wave is enough."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_waves = ceil(
        _estimate_source_bytes(rows) / ((bytes_per_task or BYTES_PER_TASK) * num_cores)
    )
    return min(num_waves * num_cores, MAX_PARTITIONS) if num_waves > 1 else None


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the size of the source tables of `rows` from plan statistics, without scanning them."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_known_bytes(sources.apply(i)) for i in range(sources.size()))


def _known_bytes(source) -> int:
    """Return a plan leaf's size in bytes, or 0 if it is unknown or unreliable.

    A checkpoint or unmaterialised cache has only an estimate, which is greatly inflated after a join.
    """
    node_name = source.nodeName()
    stats = source.stats()
    size = int(str(stats.sizeInBytes()))
    if node_name == "LogicalRDD":
        is_known = (
            size <= source.rdd().getNumPartitions() * _MAX_PLAUSIBLE_PARTITION_BYTES
        )
    elif node_name == "InMemoryRelation":
        is_known = stats.rowCount().isDefined()
    else:
        is_known = size < _UNKNOWN_SIZE
    return size if is_known else 0
