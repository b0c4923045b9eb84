"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from plain text in that language. A
document is compressed with every dictionary, and the smallest output determines its language. The
prediction is rejected if the margin over the runner-up is too small.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    substr,
    xxhash64,
)

from fxspark.llm.corpus import with_fields
from fxspark.llm.expressions import large_literal
from fxspark.llm.words import utf8, text_or_empty
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_PREDICTION = "lang_pred string, score double"
# Compress in chunks of this size so that a long text does not act as its own dictionary.
_CHUNK_BYTES = 4096
# Zstandard does not search for matches in the last bytes of its input.
_PADDING = bytes(32)
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def fit_dictionaries(
    labeled_df: DataFrame,
    *,
    excerpts: int = 1000,
    excerpt_chars: int = 512,
    max_languages: int = 250,
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang`, with the most common language first.

    Each dictionary contains up to `excerpts` distinct passages of up to `excerpt_chars` characters.
    Sampling is hash-based, so duplicates and partitioning do not affect the result. Rows with a
    null language or no letters are ignored. Raises `ValueError` if there are more than
    `max_languages` languages, which bounds the broadcast size.
    """
    text = text_or_empty()
    start = pmod(xxhash64(text), greatest(length(text) - excerpt_chars + 1, lit(1))) + 1
    passages = (
        labeled_df.where(col("lang").isNotNull() & text.rlike(r"\p{L}"))
        .select(
            col("lang").cast("string"),
            substr(text, start.cast("int"), lit(excerpt_chars))
            .cast("binary")
            .alias("passage"),
        )
        .withColumn("lot", xxhash64("passage") / 2.0**64 + 0.5)
    )
    counts_df = passages.groupBy("lang").agg(approx_count_distinct("lot"))
    counts = dict(counts_df.orderBy("lang").limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    # Downsample first so that each language shuffles only a few times the sample size.
    fractions = {lang: 4 * excerpts / count for lang, count in counts.items()}
    candidates = passages.where(
        col("lot") <= large_literal(fractions, "map<string,double>")[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "passage"))
    sample = (
        candidates.distinct().withColumn("place", rank).where(col("place") <= excerpts)
    )
    passages_by_lang = dict(
        sample.groupBy("lang").agg(sort_array(collect_list("passage"))).collect()
    )
    languages = sorted(passages_by_lang, key=lambda lang: (-counts[lang], lang))
    return {
        lang: _normalize_text(
            b" ".join(passages_by_lang[lang]).decode(errors="replace")
        )
        for lang in languages
    }


def with_language(
    documents: DataFrame, dictionaries: dict[str, bytes], *, min_margin: float = 0.01
) -> DataFrame:
    """Add `lang_pred`, `score` and `accepted`, based only on each document's full text.

    The score is the margin: the relative reduction in compressed size over the runner-up. A single
    language is compared against an empty dictionary. A prediction is accepted if its score is
    positive and at least `min_margin`. Ties resolve to the earlier language with score 0. Texts
    that are null or have no letters are labeled `und` and rejected, as are all texts if there are
    no dictionaries.
    """
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(dictionaries)

    @arrow_udf(_PREDICTION)
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = _make_predictor(broadcast_dictionaries.value)
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array([predict(text.as_py()) for text in texts], result_type)

    scored_df = with_fields(documents, predict_language(utf8()))
    return scored_df.withColumn(
        "accepted", (col("score") >= min_margin) & (col("score") > 0)
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase and strip language-neutral noise: ASCII non-letters and adjacent repeated words."""
    words = text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    return b" ".join([b"", *map(itemgetter(0), groupby(words)), b""])


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that relies only on matches, with a window covering all of `content`."""
    window_log = (len(content) + _CHUNK_BYTES).bit_length()
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        # Together, these two disable entropy coding of literals, which gives no language signal.
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        window_log=window_log,
        hash_log=window_log,
        chain_log=window_log,
        search_log=1,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _make_predictor(
    dictionaries: dict[str, bytes],
) -> Callable[[bytes], tuple[str, float]]:
    languages = list(dictionaries)
    baseline = [b""] if len(languages) == 1 else []
    compressors = [
        _make_compressor(content) for content in (*dictionaries.values(), *baseline)
    ]

    def predict(encoded: bytes) -> tuple[str, float]:
        text = encoded.decode(errors="replace")
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = memoryview(_normalize_text(text) + _PADDING)
        chunks = [
            data[start : start + _CHUNK_BYTES]
            for start in range(0, len(data), _CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        ]
        best_index = min(range(len(languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        return languages[best_index], max(1 - best_size / min(sizes), 0.0)

    return predict
