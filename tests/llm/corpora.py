"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

SYLLABLES = {
    "north": "sk vo rn ja ug ski dal fj or ek".split(),
    "south": "la mi no tu ré ça io pe zi ña".split(),
    "east": "жи ва ко ну ст ри да ле мо шь".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "no\u00a0break\u2028 and\x1c \x00 zero",
    "😀 astral 𝔘𝔫𝔦 é İß",
    "12 34 !!",
]
# Names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMNS = (
    "row _row _0 _fields given node key origin range count found settled a.b".split()
)


def make_vocabulary(language: str = "north") -> list[str]:
    rng = random.Random(language)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(2000)
    ]


def generate_words(seed: int, num_words: int, language: str = "north") -> list[str]:
    """Sample random words from the vocabulary of a synthetic language."""
    return random.Random(seed).choices(_VOCABULARIES[language], k=num_words)


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    return " ".join(generate_words(seed, num_words, language))


def replace_random_words(words: list[str], seed: int, num_replacements: int) -> str:
    """Join `words` into a string, substituting new words at `num_replacements` random positions."""
    positions = set(random.Random(seed).sample(range(len(words)), num_replacements))
    return " ".join(
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns,
) -> DataFrame:
    """Build a documents DataFrame with optional extra string columns. IDs default to 0, 1, 2, etc."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        **{
            name: pa.array(values, pa.string())
            for name, values in {"text": texts, **extra_columns}.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_edge_case_documents(
    spark: SparkSession, limit: int | None = None
) -> DataFrame:
    """Build up to `limit` documents covering nulls, duplicates, long text and column name conflicts."""
    rows = [
        (1, generate_text(1, 60), "north", "a"),
        (1, generate_text(1, 60), "north", "a"),
        (1, f"{generate_text(2, 60)} kim@example.org", "north", "a"),
        (None, generate_text(3, 80, "south"), "south", None),
        (None, generate_text(4, 80, "south"), None, None),
        (3, generate_text(5, 200, "south"), "south", "b"),
        (4, replace_random_words(generate_words(5, 200, "south"), 1, 2), "south", "b"),
        (5, generate_text(6, 50_000), "north", "b"),
        (None, None, None, None),
        *((10 + n, text, None, "b") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ][:limit]
    ids, texts, lang, source = ([row[i] for row in rows] for i in range(4))
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(rows))
    documents_df = make_documents(
        spark, texts, ids, lang=lang, source=source, **extra_columns
    )
    return documents_df.withColumn("n_chars", length("text").cast("long"))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


_VOCABULARIES = {language: make_vocabulary(language) for language in SYLLABLES}
