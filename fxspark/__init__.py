"""Foreign-exchange rate analytics on Spark, from provider responses to reports."""

__version__ = "0.1.0"
