"""Strict parsers for dates, numbers and JSON. Invalid input returns null instead of raising."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import when

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
# The key is random so that input cannot forge the end of the envelope and hide trailing content.
_SENTINEL_KEY = f"end {secrets.token_hex(16)}"


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format. A plain cast also accepts `2023-1-5 x`."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number as a double. A plain cast also accepts `NaN`, `1d` and padded text."""
    return when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def json_envelope_sql(text: str, schema: str) -> str:
    """Build SQL that wraps the JSON in `text` in an envelope and parses it.

    On its own, `from_json` ignores trailing content, accepts an object where an array is expected
    and returns partial results for malformed documents. The envelope makes all three detectable
    by `json_document_sql`. Both steps return SQL strings so that views can reuse them, and are
    separate so that the text is parsed only once, however often the result is referenced.
    """
    return f"""from_json(
        concat('{{"parts":{{"document":', {text}, ',"{_SENTINEL_KEY}":null}}}}'),
        'parts MAP<STRING, {schema}>, malformed STRING',
        map('columnNameOfCorruptRecord', 'malformed',
            'allowSingleQuotes', 'false',
            'allowNonNumericNumbers', 'false'))"""


def json_document_sql(envelope: str) -> str:
    """Build SQL that extracts the document from a parsed envelope.

    The result is null unless there is exactly one complete document and it matches the schema.
    """
    return f"""CASE WHEN {envelope}.malformed IS NULL
        AND map_keys({envelope}.parts) = array('document', '{_SENTINEL_KEY}')
        THEN {envelope}.parts['document'] END"""
