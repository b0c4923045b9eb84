"""Fuzz the strict parsers and compare their results with Python's standard library."""

import json
import random
import re
from datetime import date, datetime

from pyspark.sql.functions import col

from fxspark.functions.parsing import parse_json_number, parse_strict_date
from fxspark.schemas import RATE_PAYLOADS, RAW_FILES
from tests import market

NOW = datetime(2023, 1, 2)


def make_corrupted_variants(text: str, alphabet: str, count: int = 4000) -> list[str]:
    """Return every prefix of `text`, plus copies with one to three random edits."""
    rng = random.Random(0)
    variants = {text[:end] for end in range(len(text) + 1)}
    for _ in range(count):
        mutated = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randint(0, len(mutated))
            length = rng.choice([0, 1, 1, 2, 9])
            mutated = (
                mutated[:start]
                + rng.choice(["", *alphabet])
                + mutated[start + length :]
            )
        variants.add(mutated)
    return sorted(variants)


def try_load_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def run_parser(spark, parser, texts):
    df = market.frame(spark, ((text,) for text in texts), "text STRING")
    return dict(df.select("text", parser(col("text"))).collect())


def test_parse_strict_date_matches_stdlib(spark):
    def reference_parse(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None

    texts = make_corrupted_variants("2024-02-29", "0123456789-+ T\n")
    assert run_parser(spark, parse_strict_date, texts) == {
        text: reference_parse(text) for text in texts
    }


def test_parse_json_number_matches_stdlib(spark):
    def reference_parse(text):
        return (
            float(text)
            if text == text.strip() and try_load_json(text) is not None
            else None
        )

    texts = make_corrupted_variants("-10.25e2", "0123456789-+.eEdfx \n")
    assert run_parser(spark, parse_json_number, texts) == {
        text: reference_parse(text) for text in texts
    }
