"""A baseline unigram language model with add-one (Laplace) smoothing."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from fxspark.llm.memory import small_batches
from fxspark.llm.scoring import Model
from fxspark.llm.tallies import ItemSplitter, count_items
from fxspark.shipping import register_pickle_by_value
from fxspark.workspace import stage_as_parquet

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class UnigramModel(Model):
    """Unigram model in which a token with count c has probability (c + 1) / (N + V + 1).

    N is the number of training tokens and V is the vocabulary size. Tokens are a text's words plus
    an end-of-text marker. Scoring adds `n_tokens`, `n_known` (seen in training), `train_tokens` (N)
    and `base_score` (log10 probability). With an empty training set, every score is 0.
    """

    tokens: int
    denominator: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "UnigramModel":
        """Fit the model on the token counts of all documents, including duplicate rows."""
        with small_batches(documents.sparkSession):
            counts = stage_as_parquet(count_items(documents, _tokenize, "binary"))
        num_tokens, vocab_size = counts.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        denominator = num_tokens + vocab_size + 1
        log_probs = counts.withColumn("log_p", log10((col("count") + 1) / denominator))
        return cls(log_probs, num_tokens, denominator)

    @property
    def items(self) -> ItemSplitter:
        return _tokenize

    def unseen(self, items: DataFrame) -> DataFrame:
        return items.withColumn("log_p", lit(math.log10(1 / self.denominator)))

    def report(self, sums: DataFrame) -> DataFrame:
        return sums.select(
            "row",
            col("items").alias("n_tokens"),
            col("seen").alias("n_known"),
            lit(self.tokens).cast("long").alias("train_tokens"),
            col("log_p").alias("base_score"),
        )


def _tokenize(texts: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased words and an empty end-of-text token per text, with their text indices."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words = word_lists.flatten().view(pa.binary())
    is_word = pc.not_equal(words, b"")
    text_indices = pc.list_parent_indices(word_lists).filter(is_word)
    return (
        pa.concat_arrays([words.filter(is_word), pa.repeat(b"", len(texts))]),
        np.concatenate([text_indices, np.arange(len(texts))]),
    )
