"""Standard currency groupings and correlation strength labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, elt, lit, when

Taxonomy = Mapping[str, Sequence[str]]

# Fallback group for currencies not listed in a taxonomy.
OTHER = "OTHER"

# Currencies by geographic region.
REGIONS: Taxonomy = {
    "NORTH_AMERICA": ("USD", "CAD", "MXN"),
    "EUROPE": ("EUR", "GBP", "CHF", "SEK", "NOK"),
    "ASIA_PACIFIC": ("JPY", "CNY", "KRW", "SGD"),
    "OCEANIA": ("AUD", "NZD"),
    "LATIN_AMERICA": ("BRL", "ARS", "CLP"),
}

# Currencies by developed or emerging market group.
MARKET_GROUPS: Taxonomy = {
    "MAJOR_DEVELOPED": ("USD", "EUR", "GBP", "JPY", "CHF", "CAD", "AUD", "NZD"),
    "SCANDINAVIAN": ("SEK", "NOK", "DKK"),
    "ASIAN_DEVELOPED": ("SGD", "HKD", "KRW"),
    "EMERGING_MARKETS": ("CNY", "INR", "BRL", "RUB", "ZAR", "MXN", "TRY"),
    "EASTERN_EUROPE": ("PLN", "HUF", "CZK", "RON"),
}

# Exclusive lower bound for each correlation label.
CORRELATION_THRESHOLDS = {
    "VERY_STRONG_POSITIVE": 0.8,
    "STRONG_POSITIVE": 0.6,
    "MODERATE_POSITIVE": 0.4,
    "WEAK_POSITIVE": 0.2,
    "NEUTRAL": -0.2,
    "WEAK_NEGATIVE": -0.4,
    "MODERATE_NEGATIVE": -0.6,
    "STRONG_NEGATIVE": -0.8,
    "VERY_STRONG_NEGATIVE": float("-inf"),
}

# Risk levels for the volatility terciles within a base currency, from most to least volatile.
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")


def currency_group(code: Column, taxonomy: Taxonomy) -> Column:
    """Return the first group that contains the currency code, or `OTHER`."""
    matches = [when(code.isin(*codes), group) for group, codes in taxonomy.items()]
    return coalesce(*matches, lit(OTHER))


def correlation_strength(correlation: Column) -> Column:
    """Return the label of the highest threshold that the correlation exceeds."""
    return coalesce(
        *(
            when(correlation > threshold, label)
            for label, threshold in CORRELATION_THRESHOLDS.items()
        )
    )


def risk_level(tercile: Column) -> Column:
    """Map a 1-based volatility tercile to its risk level."""
    return elt(tercile, *map(lit, RISK_LEVELS))
