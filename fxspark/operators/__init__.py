"""DataFrame transformations that can be chained with `transform`.

Raw records are unbounded per key, so they are always aggregated before they are shuffled.
After aggregation into quotes, a series has at most one row per calendar day, which bounds the
size of every per-series window and array.
"""
