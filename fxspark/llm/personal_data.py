"""Detect and redact personal data (PII) with weak supervision, using only built-in functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them
(`labelers`). A classifier is trained on the votes for all spans in the corpus (`weak_labels`).
Email addresses, IP addresses, card numbers and phone numbers that pass their validation rule are
base spans and are always included. The classifier adds spans of other kinds.
"""

from codecs import BOM_UTF32_BE
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    desc,
    element_at,
    encode,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from fxspark.llm import labelers
from fxspark.llm.corpus import Corpus
from fxspark.llm.expressions import let
from fxspark.llm.labelers import DETECTORS, PII_KINDS
from fxspark.llm.weak_labels import fit_vote_classifier
from fxspark.llm.words import text_or_empty
from fxspark.workspace import stage_as_parquet

_CONTEXT_CHARS = 40


def with_personal_data(documents: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Add a `spans` column, sorted by kind (in `labelers.PII_KINDS` order) and then by start.

    Each span has `kind`, `start` and `end` (zero-based code point offsets, end exclusive),
    `is_base` and the classifier's `probability`. Base spans are the leftmost non-overlapping
    matches of each kind; a match that fails validation is dropped without trying a shorter one.
    Additional spans must exceed `min_probability` and not overlap a base span. Null or empty text
    has no spans.
    """
    corpus = Corpus.of(documents)
    votes = labelers.labeler_votes()
    features = labelers.span_features()
    candidates = _find_candidate_spans(corpus.select(text_or_empty().alias("text")))
    labeled = stage_as_parquet(
        candidates.withColumns(votes | features).drop("span", "before", "after")
    )
    classifier = fit_vote_classifier(labeled, list(votes), list(features))
    accepted = labeled.withColumns(
        {
            "is_base": col("holds").eqNullSafe(True),
            "probability": classifier.probability(),
        }
    ).where(coalesce("holds", col("probability") > min_probability))

    kind_order = array_position(lit(list(PII_KINDS)), col("kind")).alias("order")
    span = struct("kind", "start", "end", "is_base", "probability").alias("span")
    sorted_spans = sort_array(collect_list(struct(kind_order, span)))["span"].alias(
        "found"
    )
    spans_by_row = _drop_base_span_overlaps(accepted).groupBy("row").agg(sorted_spans)
    return corpus.with_facts(spans_by_row, spans=coalesce("found", array()))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`, merging overlaps."""
    # UTF-32 uses four bytes per code point, so the text can be sliced without counting characters.
    inputs = struct(
        encode(text, "UTF-32").alias("points"),
        sort_array(transform(spans, lambda s: struct(s["start"], s["kind"]))).alias(
            "spans"
        ),
        array_prepend(sort_array(spans["end"]), 0).alias("ends"),
    )

    def build_redacted_text(fields: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_points = substr(fields["points"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), code_points), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            # Starts and ends are sorted separately, so a gap occurs wherever a start is at or
            # after the previous end.
            gap = fields["ends"][index], span["start"]
            segment = concat(slice_text(*gap), lit("["), upper(span["kind"]), lit("]"))
            return when(gap[0] <= gap[1], segment)

        suffix = slice_text(element_at(fields["ends"], -1), length(text))
        return concat(
            array_join(transform(fields["spans"], redact_segment), ""), suffix
        )

    return when(size(spans) > 0, let(inputs, build_redacted_text)).otherwise(text)


def _find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return every detector match with its offsets, context and validation result (`holds`).

    Spark does not return match offsets, so they come from a running sum of match and gap lengths.
    """
    text = col("text")
    prefilter_cols = {
        detector.needs: f"may_match_{index}" for index, detector in enumerate(DETECTORS)
    }
    flagged = texts.withColumns(
        {
            name: reduce(or_, map(text.contains, substrings))
            for substrings, name in prefilter_cols.items()
        }
    )
    search_exprs = [
        when(
            col(prefilter_cols[detector.needs]) & text.rlike(detector.pattern),
            struct(
                regexp_extract_all(text, lit(detector.pattern), 0).alias("matches"),
                split(text, detector.pattern).alias("gaps"),
            ),
        )
        for detector in DETECTORS
    ]
    results = flagged.select(
        "row", posexplode(array(*search_exprs)).alias("finder", "search")
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        gaps = col("search.gaps")
        return struct(
            index.alias("number"),
            match.alias("span"),
            (length(gaps[index]) + length(match)).alias("advance"),
            right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    matches = results.select(
        "row", "finder", inline(transform("search.matches", build_match_struct))
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("row", "finder").orderBy("number"))
        .cast("int")
    )
    rules = (
        when(col("finder") == index, detector.rule(col("span")))
        for index, detector in enumerate(DETECTORS)
        if detector.rule
    )
    return matches.withColumn("end", end).select(
        "row",
        lit([detector.kind for detector in DETECTORS])[col("finder")].alias("kind"),
        (col("end") - length("span")).alias("start"),
        "end",
        coalesce(*rules).alias("holds"),
        "span",
        "before",
        "after",
    )


def _drop_base_span_overlaps(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that overlap a base span."""
    asc_window = Window.partitionBy("row").orderBy("start")
    desc_window = Window.partitionBy("row").orderBy(desc("start"))
    last_end = F.max(when(col("is_base"), col("end"))).over(asc_window)
    next_start = F.min(when(col("is_base"), col("start"))).over(desc_window)
    overlaps = ((last_end > col("start")) | (next_start < col("end"))).eqNullSafe(True)
    return spans.withColumn("overlaps", overlaps).where(
        col("is_base") | ~col("overlaps")
    )
