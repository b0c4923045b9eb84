"""Test analysis job outputs and the sort order of query results."""

import csv
import re
import shutil
from itertools import groupby
from pathlib import Path

import pytest

from fxspark.functions.calendar import WEEKDAYS
from fxspark.plans.dashboard import refresh_dashboard
from fxspark.queries.index import QUERIES
from fxspark.schemas import BASE
from fxspark.sources.exports import CsvLayout, export_csv
from tests import market

# Export name -> (key columns, decimal places, regex of rounded columns). Files are sorted by key.
EXPORTS = {
    "summary_stats": (["target_currency"], 6, ".*"),
    "volatility_ranking": (["volatility_rank"], 6, ".*"),
    "performance_metrics": (["currency"], 4, "total_return_percent"),
    "correlation_matrix": (["currency1", "currency2"], None, ""),
    "covariance_matrix": (["currency1", "currency2"], None, ""),
    "rolling_stats_majors": (["currency", "trade_date"], None, ""),
    "next_day_forecast": (
        ["currency"],
        6,
        "predicted_rate|average_7_day|average_30_day",
    ),
}
HEADERS = {"average_7_day": "7_day_average", "average_30_day": "30_day_average"}


def read_export(export_dir: Path, pattern: str = "*.csv") -> list[dict[str, str]]:
    texts = (
        file.read_text(encoding="utf-8") for file in sorted(export_dir.glob(pattern))
    )
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def test_export_rounds_half_to_even_and_overwrites_previous_output(spark, tmp_path):
    for rows in ([("old", 1.0)], [("b ", 0.375), (" a", 0.125)]):
        df = market.frame(spark, rows, "code STRING, value DOUBLE").coalesce(1)
        export_csv(df, str(tmp_path), CsvLayout(["code"], places=2))

    exported_rows = [(row["code"], row["value"]) for row in read_export(tmp_path)]
    assert exported_rows == [(" a", "0.12"), ("b ", "0.38")]


def abs_correlation_sort_key(correlation):
    return 1 if correlation is None else -abs(correlation)


SORT_KEYS = {
    "monthly_performance": lambda row: (row.year, row.month, row.target_currency),
    "weekday_effect": lambda row: WEEKDAYS.index(row.day_of_week),
    "region_correlation": lambda row: abs_correlation_sort_key(
        row.inter_region_correlation
    ),
    "pair_correlation_strength": lambda row: abs_correlation_sort_key(row.correlation),
    "market_group_correlation": lambda row: (row.group1, row.group2),
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_rows_are_sorted_within_each_base_currency(spark, awkward_dir, name):
    rows = QUERIES[name](spark, awkward_dir).collect()
    by_base = groupby(rows, lambda row: row[BASE])
    groups = [(base, list(map(SORT_KEYS[name], group))) for base, group in by_base]
    assert len(groups) == len(dict(groups))
    assert all(keys == sorted(keys) for _, keys in groups)
