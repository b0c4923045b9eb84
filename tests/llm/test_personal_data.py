"""Tests for PII: base spans against reference regexes, added spans, the label model and redaction.

All names, numbers, addresses and keys here are synthetic test data.
"""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from fxspark.llm.personal_data import redact_spans, with_personal_data
from fxspark.llm.weak_labels import fit_vote_classifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_valid_card_number(span):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(span)))
    )
    return 16 <= len(extract_digits(span)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_and_redact(spark, texts):
    annotated_df = with_personal_data(make_documents(spark, texts))
    return collect_sorted_by_id(
        annotated_df.withColumn("clean", redact_spans(col("text"), col("spans")))
    )


def test_base_spans_match_reference_and_only_detected_spans_are_redacted(spark):
    fragments = [
        *"0159 .-+@()_aé😀\ufeff\n",
        "255",
        "256",
        ".0001",
        "1.2.3.4",
        "x@y.z",
        "+49 30 ",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "0000"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    detected_kinds = set()
    for row, text in zip(detect_and_redact(spark, texts), texts, strict=True):
        base_spans = [
            (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["is_base"]
        ]
        assert base_spans == reference_spans(text)
        detected_kinds.update(kind for kind, *_ in base_spans)
        redacted_positions = {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        }
        remaining_text = "".join(
            char for i, char in enumerate(text or "") if i not in redacted_positions
        )
        assert re.sub(r"\[[A-Z]+\]", "", row["clean"] or "") == remaining_text
    assert detected_kinds == set(REFERENCE_RULES)


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1 " * 10**5,
        "Ab " * 10**4,
        "x@y" + ".z" * 10**5,
    ]
    rows = detect_and_redact(
        spark, [f"{run} é 10.0.0.1" for run in runs] + ["é a@b.co " * 30_000]
    )
    assert all(row["clean"].endswith(" é [IP]") for row in rows[:5])
    assert rows[5]["clean"] == "é [EMAIL] " * 30_000


def test_classifier_detects_additional_pii_and_ignores_non_pii(spark):
    pii_cases = {
        "Dear Maria Exemplar, welcome": "Dear [NAME], welcome",
        "signed by Quill Nobody today": "signed by [NAME] today",
        "call (555) 010-0199 now": "call [CONTACT] now",
        "write to kim [at] example [dot] org": "write to [CONTACT]",
        "card 4111 1111 1111 1112 declined": "card [ACCOUNT] declined",
        "card 4111 1111 1111 1111 accepted": "card [CARD] accepted",
        "order 4000123412341235": "order [ACCOUNT]",
        "SSN: 123-45-6789": "SSN: [IDENTITY]",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "lives at 12 Imaginary Lane now": "lives at [ADDRESS] now",
        "phone +1 (555) 010-0199, kim@example.org": "phone [PHONE], [EMAIL]",
    }
    non_pii_texts = [
        "under the General Public License, version 3.",
        "in commit 0123456789abcdef0123456789abcdef01234567",
        "ISBN 9780000000002, order 1000123412341235",
        "The The The, said Blue Mountain on 2024-07-01",
        "Thomas Imaginary University",
        generate_text(1, 500),
    ]
    rows = detect_and_redact(spark, [*pii_cases, *non_pii_texts])
    assert [row["clean"] for row in rows] == [*pii_cases.values(), *non_pii_texts]


def test_learns_reliabilities_from_agreement_and_uses_features_when_all_voters_abstain(
    spark,
):
    rng = np.random.default_rng(1)
    reliabilities = {"a": 0.95, "b": 0.8, "c": 0.65, "d": 0.65}
    labels = rng.choice([1, -1], 20_000)
    examples = pd.DataFrame(
        {
            name: labels
            * rng.choice([1, -1, 0], len(labels), p=[0.6 * p, 0.6 * (1 - p), 0.4])
            for name, p in reliabilities.items()
        }
    ).assign(truth=labels, trait=(labels > 0) ^ (rng.random(len(labels)) < 0.05))
    examples_df = spark.createDataFrame(examples)
    classifier = fit_vote_classifier(
        examples_df, list(reliabilities), ["trait"], base_rate=0.5
    )
    assert classifier.reliabilities == pytest.approx(reliabilities, abs=0.03)
    is_correct = (classifier.probability() > 0.5) == (col("truth") > 0)
    majority_vote_accuracy = (
        (examples[list(reliabilities)].sum(axis=1) > 0) == (labels > 0)
    ).mean()
    assert (
        examples_df.agg(avg(is_correct.cast("int"))).first()[0]
        > majority_vote_accuracy + 0.03
    )
    abstained_df = examples_df.where("a = 0 AND b = 0 AND c = 0 AND d = 0")
    assert abstained_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.9
