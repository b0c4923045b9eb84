"""Tests for JVM memory trimming and Arrow batch size limits for Python workers."""

import platform

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, rpad

from fxspark.llm.memory import small_batches, trim_jvm


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's arenas can be trimmed"
)
def test_trim_jvm_succeeds_and_session_remains_usable(spark):
    assert trim_jvm(spark)
    assert spark.range(3).count() == 3


def test_batch_size_is_limited_only_within_context(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def get_max_batch_sizes():
        texts_df = spark.range(0, 200, 1, 1).select(
            rpad("id", 100_000, "x").alias("text")
        )
        size_dfs = texts_df.select(batch_bytes("text")), texts_df.mapInArrow(
            get_batch_sizes, "bytes long"
        )
        return [max(df.collect())[0] for df in size_dfs]

    with small_batches(spark):
        assert max(get_max_batch_sizes()) < 5 * 2**20
    assert min(get_max_batch_sizes()) > 15 * 2**20
