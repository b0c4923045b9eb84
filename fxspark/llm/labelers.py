"""Candidate PII span detectors and the labeling functions that vote on their matches.

Detectors with a `rule` cover the four base kinds, whose spans count as PII whenever the rule
passes. The others favor recall and leave the decision to the votes. Labeling functions read a
span's `kind`, its text (`span`), and the context `before` and `after` it.

All patterns run in linear time without growing the stack: matches start only at the beginning of
a character run, and quantifiers are possessive or bounded.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    upper,
    when,
)

# Gazetteers: short lists of common values, written as regex alternations.
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrea|Anna|Antonio|Barbara|Carlos|Carmen|Claire|Daniel|David|Elena|Elizabeth"
    "|Emily|Emma|Fatima|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan|Julia"
    "|Klaus|Laura|Linda|Luis|Maria|Marie|Mary|Michael|Mohammed|Nicolas|Olivia|Patricia|Paul|Peter"
    "|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William"
)
_INSTITUTIONS = (
    "Airport|Bank|Church|City|College|Commons|Company|Foundation|Group|Hospital|Institute|Kingdom"
    "|Library|Licence|License|Museum|Press|Public|Republic|School|Software|States|University"
)
_NAME_PREFIXES = "Ask|Call|Contact|Dear|Doctor|Dr|Frau|From|Hello|Herr|Hi|Madame|Monsieur|Mr|Mrs|Ms|The"
_STREET_SUFFIXES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
_TOP_LEVEL_DOMAINS = "com|de|edu|es|fr|gov|info|io|net|org|uk"
_ROLE_MAILBOXES = "abuse|admin|info|no-?reply|postmaster|sales|support|webmaster"
_CALLING_CODES = "1|7|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[1-5]|6[0245]"
_BANK_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
_KEY_PREFIXES = "AIza|AKIA|eyJ|gh[opsu]_|glpat-|[ps]k[-_]|xox[abp]-"

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
_EMAIL_KEYWORDS = "contact|correo|courriel|e-?mail|mail|reach|write"
_PHONE_KEYWORDS = "call|cell|fax|mobile|móvil|phone|tel|tel[eé]fono?|t[eé]l[eé]phone"
_PAYMENT_KEYWORDS = (
    "account|amex|card|carte|cuenta|iban|karte|konto|mastercard|tarjeta|visa"
)
_PII_KEYWORDS = {
    "email": _EMAIL_KEYWORDS,
    "ip": "address|client|host|ip|server",
    "card": _PAYMENT_KEYWORDS,
    "phone": _PHONE_KEYWORDS,
    "account": _PAYMENT_KEYWORDS,
    "contact": f"{_EMAIL_KEYWORDS}|{_PHONE_KEYWORDS}",
    "identity": "id|insurance|passport|security|ssn|tax",
    "secret": "apikey|auth|bearer|credentials?|key|passwd|password|pwd|secret|token",
    "name": "author|contact|dear|doctor|dr|frau|herr|madame|monsieur|mrs?|ms|name|señora?|signed",
    "address": "address|adresse|dirección|lives?|resides?|ship",
}
_NON_PII_KEYWORDS = (
    "build|checksum|commit|doi|invoice|isbn|md5|order|release|serial|sha[0-9]*|version"
)


class SpanDetector(NamedTuple):
    """Regex detector for one kind of span, applied only to texts containing one of `needs`."""

    kind: str
    pattern: str
    needs: tuple[str, ...]
    rule: Callable[[Column], Column] | None = None


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _has_valid_octets(span: Column) -> Column:
    return forall(
        split(span, r"\."), lambda n: (n.try_cast("int") <= 255).eqNullSafe(True)
    )


def _passes_luhn(span: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    digits = reverse(regexp_extract_all(span, lit("[0-9]"), 0))
    return (
        aggregate(transform(digits, weight_digit), lit(0), lambda acc, x: acc + x) % 10
        == 0
    )


def _digit_sequence_pattern(min_digits: int, max_digits: int) -> str:
    """Build a regex for a maximal digit sequence, allowing one space or hyphen between digits."""
    start = "[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])"
    return f"{start}(?:[ -]?[0-9]){{{min_digits - 1},{max_digits - 1}}}+(?![ -]?[0-9])"


_DIGITS = tuple("0123456789")
_MAILBOX = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]"
_KEY = "[A-Za-z0-9_-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"

DETECTORS = (
    SpanDetector(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_HOST}++(?:\.{_HOST}++)++",
        ("@",),
        lambda span: lit(True),
    ),
    SpanDetector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _DIGITS, _has_valid_octets
    ),
    SpanDetector("card", _digit_sequence_pattern(16, 19), _DIGITS, _passes_luhn),
    SpanDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        ("+",),
        lambda span: length(_extract_digits(span)).between(8, 15),
    ),
    SpanDetector(
        "account",
        r"(?<!\w)(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
        r"|[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        _DIGITS,
    ),
    SpanDetector(
        "contact",
        r"(?:\([0-9]{2,5}\) ?|(?<![0-9])[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        _DIGITS,
    ),
    SpanDetector(
        "contact",
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(]at[\])] ?{_HOST}++"
        rf"(?:(?:\.| ?[\[(]dot[\])] ?){_HOST}++)++",
        ("[at]", "(at)"),
    ),
    SpanDetector(
        "identity", r"[0-9](?<![0-9]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])", _DIGITS
    ),
    SpanDetector(
        "secret",
        rf"(?<!{_KEY})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z]){_KEY}{{20,}}+",
        _DIGITS,
    ),
    SpanDetector(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}0-9])(?!(?:{_NAME_PREFIXES}) )"
        rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}+",
        (" ",),
    ),
    SpanDetector(
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}(?: {_CAPITALISED}){{1,3}} (?:{_STREET_SUFFIXES})\b",
        _DIGITS,
    ),
)
PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))


def labeler_votes() -> dict[str, Column]:
    """Return each labeling function's vote: 1 for PII, -1 for non-PII, 0 to abstain."""
    span = col("span")
    before = lower("before")
    after = col("after")
    is_well_formed = _matches(
        span,
        account=r"^(?:[0-9]{16}|[0-9]{4}[ -].*|[A-Z].*)$",
        contact=r"^\(|^[0-9]{3}([.-])[0-9]{3}\1|at[\])]",
        identity=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
        secret=r"^(?![0-9a-f-]++$)(?:[^0-9]*+[0-9]++[_-]?){4}",
    )
    is_placeholder = _extract_digits(span).rlike(r"^([0-9])\1{3,}+$") | span.rlike(
        r"^(\p{L}++) \1(?!\p{L})"
    )
    in_gazetteer = _matches(
        span,
        email=rf"\.(?:{_TOP_LEVEL_DOMAINS})$",
        card=f"^(?:{_CARD_ISSUERS})",
        phone=rf"^\+(?:{_CALLING_CODES})",
        account=f"^(?:{_CARD_ISSUERS}|{_BANK_COUNTRIES})",
        contact=rf"\b(?:{_TOP_LEVEL_DOMAINS})$",
        secret=f"^(?:{_KEY_PREFIXES})",
        name=rf"\b(?:{_GIVEN_NAMES}) ",
        address=f" (?:{_STREET_SUFFIXES})$",
    )
    is_public = _matches(
        span,
        email=f"^(?:{_ROLE_MAILBOXES})@",
        ip=r"^(?:0|127|255)\.",
        name=rf"\b(?:{_INSTITUTIONS}|{_STREET_SUFFIXES})\b",
    )
    has_pii_keyword = _matches(
        before,
        **{
            kind: _left_context_pattern(keywords)
            for kind, keywords in _PII_KEYWORDS.items()
        },
    )
    is_partial_token = before.rlike(r"(?:[\p{L}0-9/]|[0-9][.,-])\z") | after.rlike(
        r"^(?:/|[.,-]?[0-9])"
    )
    return {
        "regex_rule": coalesce(col("holds").cast("int") * 2 - 1, lit(0)),
        "regex_format": _vote(is_well_formed, is_placeholder),
        "gazetteer": _vote(in_gazetteer, is_public),
        "context_cue": _vote(
            has_pii_keyword, before.rlike(_left_context_pattern(_NON_PII_KEYWORDS))
        ),
        "context_edge": _vote(before.rlike(r"""[:=] ?["']\z"""), is_partial_token),
    }


def span_features() -> dict[str, Column]:
    """Return the span kind and shape features that the classifier uses alongside the votes."""
    span = col("span")
    return {
        **{f"is_{kind}": col("kind") == kind for kind in PII_KINDS},
        "is_long": length(span) > 24,
        "is_grouped": span.rlike("[0-9][ .-][0-9]"),
        "has_both_cases": (span != lower(span)) & (span != upper(span)),
    }


def _left_context_pattern(keywords: str) -> str:
    """Build a regex for text that ends with a keyword followed by at most two other words."""
    return rf"(?<!\p{{L}})(?:{keywords})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"


def _matches(text: Column, **patterns: str) -> Column:
    """Check whether `text` matches the pattern for the span's kind."""
    matches = lit(False)
    for kind, pattern in patterns.items():
        matches |= (col("kind") == kind) & text.rlike(pattern)
    return matches


def _vote(is_pii: Column, is_non_pii: Column) -> Column:
    return when(is_non_pii, -1).when(is_pii, 1).otherwise(0)
