"""Test models for agreement with reference implementations, holdout accuracy and data leakage."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, pmod, when

from fxspark.operators.features import enrich
from fxspark.operators.forecasting import ALPHAS, tune_smoothing
from fxspark.operators.models import (
    RiskLevelModel,
    VolatilityModel,
    monthly_risk,
    volatility_examples,
)
from fxspark.plans.training import train_risk_classifier, train_volatility_model
from fxspark.queries import inputs
from fxspark.queries.definitions import load_sql_definition
from fxspark.queries.inputs import HOLDOUT_START
from fxspark.schemas import QUOTE_KEY, SERIES_KEY
from tests.comparison import assert_same_rows, run_sql


def reference_smoothing(rates, alpha):
    level, sse = rates[0], 0.0
    for rate in rates[1:]:
        sse += (rate - level) ** 2
        level += alpha * (rate - level)
    return sse, level


def test_smoothing_matches_reference_implementation(spark, awkward_dir):
    quotes = inputs.quotes(spark, awkward_dir)
    actual = {row[:2]: row[2:] for row in tune_smoothing(quotes).collect()}
    series = (
        quotes.orderBy(*QUOTE_KEY)
        .toPandas()
        .groupby(list(SERIES_KEY))
        .exchange_rate.agg(list)
    )
    series = series[series.map(len) > 30]

    assert set(actual) == set(series.index)
    assert actual["EUR", "PEG"] == (1.0, 0.0, 0.1)
    for key, rates in series.items():
        fits = {alpha: reference_smoothing(rates, alpha) for alpha in ALPHAS}
        min_sse = min(sse for sse, _ in fits.values())
        alpha = max(alpha for alpha in fits if fits[alpha][0] <= min_sse * (1 + 1e-9))
        sse, level = fits[alpha]
        assert actual[key] == pytest.approx(
            (alpha, (sse / (len(rates) - 1)) ** 0.5, level)
        )


def perturb_future_rates(quotes, start_date):
    """Scale rates on or after `start_date` by a deterministic pseudo-random factor from 1 to 5."""
    noise = when(
        col("trade_date") >= start_date, 1 + pmod(F.hash(*QUOTE_KEY), 5)
    ).otherwise(1)
    return quotes.withColumn("exchange_rate", col("exchange_rate") * noise)


def test_volatility_model_beats_naive_baseline(spark, larger_sample_dir):
    rates = inputs.load_volatilities(spark, larger_sample_dir)
    evaluation = train_volatility_model(rates, HOLDOUT_START)
    predictions = evaluation.predictions.toPandas()

    errors = (predictions.predicted_volatility - predictions.future_volatility).abs()
    assert evaluation.score == pytest.approx(errors.mean())
    assert evaluation.score < evaluation.baseline


def test_volatility_model_predicts_all_holdout_examples_without_leakage(
    spark, awkward_dir
):
    quotes = inputs.quotes(spark, awkward_dir)
    cutoff_date = date(2024, 1, 20)
    actual, perturbed = (
        train_volatility_model(enrich(df), HOLDOUT_START).predictions
        for df in (quotes, perturb_future_rates(quotes, cutoff_date))
    )
    examples = run_sql(load_sql_definition("held_out_volatility_examples"), awkward_dir)
    assert_same_rows(actual.drop("predicted_volatility"), examples)
    assert actual.where("predicted_volatility BETWEEN 0 AND 1e6").count() == len(
        examples
    )

    before_cutoff = col("trade_date") < cutoff_date
    assert_same_rows(
        *(
            df.where(before_cutoff).drop("future_volatility")
            for df in (actual, perturbed)
        )
    )


def test_untrained_volatility_model_falls_back_to_naive_baseline(spark, awkward_dir):
    evaluation = train_volatility_model(
        inputs.load_volatilities(spark, awkward_dir), date(2000, 1, 1)
    )
    predictions = evaluation.predictions.toPandas()
    assert len(predictions) > 0 and predictions.predicted_volatility.equals(
        predictions.volatility_30d
    )


def test_risk_classifier_beats_naive_baseline(spark, larger_sample_dir):
    evaluation = train_risk_classifier(
        inputs.load_volatilities(spark, larger_sample_dir), HOLDOUT_START
    )
    predictions = evaluation.predictions.toPandas()

    assert evaluation.score == pytest.approx(
        (predictions.predicted_level == predictions.actual_level).mean()
    )
    assert evaluation.score > evaluation.baseline


def test_risk_classifier_predicts_all_holdout_examples_without_leakage(
    spark, awkward_dir
):
    quotes = inputs.quotes(spark, awkward_dir)
    actual, perturbed = (
        train_risk_classifier(enrich(df), HOLDOUT_START).predictions
        for df in (quotes, perturb_future_rates(quotes, date(2024, 2, 1)))
    )
    examples = run_sql(load_sql_definition("held_out_risk_examples"), awkward_dir)
    assert_same_rows(actual.drop("predicted_level"), examples)
    assert_same_rows(
        *(df.where("month <= 2").drop("actual_level") for df in (actual, perturbed))
    )


def test_untrained_risk_classifier_falls_back_to_naive_baseline(spark, awkward_dir):
    evaluation = train_risk_classifier(
        inputs.load_volatilities(spark, awkward_dir), date(1990, 1, 1)
    )
    predictions = evaluation.predictions.toPandas()
    assert len(predictions) > 0 and predictions.predicted_level.equals(
        predictions.previous_level
    )


def test_models_predict_unlabeled_examples(spark, sample_dir):
    rates = inputs.load_volatilities(spark, sample_dir)
    for model_cls, examples, label_col, prediction_col in (
        (
            VolatilityModel,
            volatility_examples(rates),
            "future_volatility",
            "predicted_volatility",
        ),
        (RiskLevelModel, monthly_risk(rates), "actual_level", "predicted_level"),
    ):
        unlabeled = (
            model_cls.fit(examples)
            .predict(examples)
            .where(isnull(label_col))
            .toPandas()
        )
        assert len(unlabeled) > 0 and unlabeled[prediction_col].notna().all()


def test_volatility_model_fits_small_sample_and_weights_bins_by_count(spark):
    # Nine examples have a future volatility of 1; a single example in the next bin has 4.
    schema = "volatility_30d DOUBLE, future_volatility DOUBLE, typical_move DOUBLE"
    examples = spark.createDataFrame(
        [(8.0, 1.0, 1.0)] * 9 + [(2**3.25 + 0.01, 4.0, 1.0)], schema
    )
    octaves = VolatilityModel.fit(examples).octaves_by_bin
    assert (octaves[12], octaves[13]) == pytest.approx((0.2 / 9.1, 2 / 1.9))
