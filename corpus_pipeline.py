"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, updating `n_chars` when the text changes. See each stage's
operator for how it handles nulls, duplicate rows and empty tables.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size, struct, when

from fxspark.llm import bpe, language, mixing
from fxspark.llm.memory import trim_jvm
from fxspark.llm.near_duplicates import with_duplicate_groups
from fxspark.llm.personal_data import redact_spans, with_personal_data
from fxspark.llm.queries import table
from fxspark.llm.words import word_count
from fxspark.workspace import scratch_dir, stage_as_parquet, staging_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_jvm_trim(apply: Stage) -> Stage:
    """Release JVM memory left over from earlier jobs, before and after building a stage."""

    @wraps(apply)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        trim_jvm(spark)
        result = apply(spark, docs, sf_dir)
        trim_jvm(spark)
        return result

    return wrapper


@_with_jvm_trim
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an ambiguous language and fill null `lang` values with the prediction.

    Dictionaries are fitted on documents labeled with a `lang`. If there are none, every document
    is dropped.
    """
    classified_df = language.with_language(
        _pack_columns(docs), language.fit_dictionaries(docs)
    )
    lang = coalesce("given.lang", "lang_pred")
    return _restore_columns(classified_df.where("accepted"), lang=lang)


@_with_jvm_trim
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap of five-word shingles)."""
    return _restore_columns(with_duplicate_groups(_pack_columns(docs)).where("kept"))


@_with_jvm_trim
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with its type label. No documents are dropped."""
    annotated_df = with_personal_data(_pack_columns(docs))
    redacted_df = annotated_df.withColumn(
        "text", redact_spans(col("text"), col("spans"))
    )
    return _restore_columns(redacted_df, n_chars=_updated_char_count(size("spans") > 0))


@_with_jvm_trim
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match cyclic source weights of 1, 2 and 3.

    Copies keep their `doc_id`. One copy per source may be truncated to fit the budget.
    """
    sized_df = _pack_columns(docs).withColumns(
        {"source": col("given.source"), "size": word_count()}
    )
    plan_df = mixing.plan_mix(
        sized_df, mixing.cyclic_weights(docs), identity=("doc_id", "text")
    )
    is_truncated = col("taken") < (col("epoch") + 1) * col("size")
    return _restore_columns(
        mixing.apply_mix(plan_df), n_chars=_updated_char_count(is_truncated)
    )


@_with_jvm_trim
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, a token count and the SHA-256 of the decoded tokens."""
    ranks = bpe.load_ranks()
    return (
        bpe.encode(docs, ranks)
        .drop("text")
        .withColumns(
            {
                "n_tokens": size("ids").cast("long"),
                "decoded_sha256": sha2(bpe.decode_tokens(col("ids"), ranks), 256),
            }
        )
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, staging intermediate results as Parquet.

    Only the final output is retained in the shared directory.
    """
    docs = table(spark, sf_dir, "documents")
    output_dir = scratch_dir(spark)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with staging_scope():
        for stage in upstream_stages:
            docs = stage_as_parquet(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a struct that protects input columns from being overwritten."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("given")
    )


def _restore_columns(df: DataFrame, **overrides: Column) -> DataFrame:
    """Unpack the original columns, applying the current `text` and any overrides."""
    packed = col("given")
    for name, value in {"text": col("text"), **overrides}.items():
        packed = packed.withField(name, value)
    return df.select(packed.alias("given")).select("given.*")


def _updated_char_count(is_changed: Column) -> Column:
    return when(is_changed, length("text")).otherwise(col("given.n_chars"))
