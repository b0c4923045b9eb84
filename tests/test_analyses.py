"""Tests for parameterized analyses and trailing returns."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from fxspark import cli
from fxspark.operators.features import enrich
from fxspark.operators.horizons import trailing_returns
from fxspark.plans.analyses import save_analysis
from fxspark.sources.tables import overwrite_monthly_table
from tests import market


def test_trailing_returns_use_latest_quote_as_of_period_start(spark):
    rows = [
        ("USD", date(2022, 1, 3), 1.0),
        ("USD", date(2023, 12, 31), 2.0),
        ("USD", date(2024, 1, 1), 3.0),
        ("USD", date(2024, 2, 29), 4.0),
        ("USD", date(2024, 3, 1), 5.0),
        ("USD", date(2024, 5, 24), 8.0),
        ("USD", date(2024, 5, 31), 10.0),
        ("USD", date(2024, 6, 1), 99.0),
        ("NEW", date(2024, 5, 20), 2.0),
        ("NEW", date(2024, 5, 25), 1.0),
        ("OLD", date(2021, 1, 4), 1.0),
        ("OLD", date(2021, 1, 5), 2.0),
    ]
    schema = "target_currency STRING, trade_date DATE, exchange_rate DOUBLE"
    quotes = market.frame(spark, rows, schema).withColumn("base_currency", lit("EUR"))
    result = trailing_returns(quotes, date(2024, 5, 31))
    assert sorted(
        result.select("target_currency", "horizon", "return_percent").collect()
    ) == [
        ("NEW", "1W", -50.0),
        ("USD", "1M", 100.0),
        ("USD", "1W", 25.0),
        ("USD", "1Y", 900.0),
        ("USD", "3M", 150.0),
        ("USD", "YTD", 400.0),
    ]


def test_save_analysis_overwrites_output_without_modifying_source_table(
    spark, tmp_path
):
    table_dir = tmp_path / "rates"
    output_dir = f"{tmp_path}/rates_out"
    records = [
        row
        for code in ("GBP", "USD")
        for row in market.series("EUR", code, [1, 2] * 20)
    ]
    overwrite_monthly_table(enrich(market.quotes(spark, records)), str(table_dir))
    mtimes_before = {file: file.stat().st_mtime_ns for file in table_dir.rglob("*")}

    forecast_args = (spark, "next_day_forecast", str(table_dir), output_dir)
    assert (
        save_analysis(*forecast_args, as_of=date(2024, 7, 1), since=None).count() == 2
    )
    cli.analysis(
        *forecast_args, date(2024, 7, 2), date(2000, 1, 1), '{"currencies": ["USD"]}'
    )
    saved = spark.read.parquet(output_dir).select("currency", "forecast_date")
    assert saved.collect() == [("USD", date(2024, 7, 3))]
    assert {
        file: file.stat().st_mtime_ns for file in table_dir.rglob("*")
    } == mtimes_before


@pytest.mark.parametrize("output", ["lake", "lake/rates/", "lake/rates/year=2024"])
def test_rejects_output_path_overlapping_source_table(spark, tmp_path, output):
    with pytest.raises(ValueError, match="overlaps"):
        save_analysis(
            spark, "rates_overview", f"{tmp_path}/lake/rates", f"{tmp_path}/{output}"
        )


def test_validates_parameters_before_reading_input(spark):
    with pytest.raises(ValueError, match="needs as_of"):
        save_analysis(spark, "trailing_returns", "nowhere", "out")
    with pytest.raises(ValueError, match="does not take colour"):
        save_analysis(spark, "rates_overview", "nowhere", "out", colour="red")
