"""Training jobs that fit a model on historical data and evaluate it on a holdout period."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from fxspark.operators.models import (
    RiskLevelModel,
    VolatilityModel,
    monthly_risk,
    volatility_examples,
)
from fxspark.session import SORT_SPLIT_SETTINGS, default_settings
from fxspark.workspace import materialize, stage_as_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A fitted model with its holdout predictions, score and naive (no-change) baseline score.

    Both scores are `None` if the holdout set is empty.
    """

    model: VolatilityModel | RiskLevelModel
    predictions: DataFrame
    score: float | None
    baseline: float | None


def train_volatility_model(processed: DataFrame, split_date: date) -> Evaluation:
    """Train on labels known before `split_date` and compute MAE on quotes from that date onward."""
    with default_settings(processed.sparkSession, SORT_SPLIT_SETTINGS):
        examples = stage_as_parquet(
            volatility_examples(processed).where(col("label_date").isNotNull())
        )
    model = VolatilityModel.fit(examples.where(col("label_date") < split_date))
    predictions = model.predict(examples.where(col("trade_date") >= split_date))
    prediction_cols = ("predicted_volatility", "volatility_30d")
    scores = predictions.agg(
        *(avg(F.abs(col(name) - col("future_volatility"))) for name in prediction_cols)
    ).first()
    log.info("volatility forecast: mean absolute error %s, baseline %s", *scores)
    return Evaluation(model, predictions, *scores)


def train_risk_classifier(processed: DataFrame, split_date: date) -> Evaluation:
    """Train on labels before the month of `split_date` and compute accuracy on the rest."""
    with default_settings(processed.sparkSession, SORT_SPLIT_SETTINGS):
        examples = materialize(monthly_risk(processed))
    is_training = col("next_month") < split_date.replace(day=1)
    model = RiskLevelModel.fit(examples.where(is_training))
    holdout = model.predict(examples.where(~is_training))
    predictions = materialize(holdout.where(col("actual_level").isNotNull()))
    prediction_cols = ("predicted_level", "previous_level")
    scores = predictions.agg(
        *(
            avg((col(name) == col("actual_level")).cast("int"))
            for name in prediction_cols
        )
    ).first()
    log.info("risk level forecast: accuracy %s, baseline %s", *scores)
    return Evaluation(model, predictions, *scores)
