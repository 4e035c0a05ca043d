"""Session outcome models: whether an impression is clicked, or a bid wins.

Both are logistic regressions over hashed features, so a model has a fixed size regardless of the
number of apps and ads, and can score unseen values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.kpis import BID, CLICK, IMPRESSION, WIN
from bidloom.functions.times import request_time
from bidloom.operators.execution import compute_once
from bidloom.schema import fill_null_sql

HASHED_FEATURES = 2**15
# The L2 penalty is weighted as this many examples, so regularization weakens as the training data grows.
PENALTY_EXAMPLES = 20.0
_PROBABILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class Outcome:
    """A model's prediction target and features.

    A session is an example if any of its events meets the SQL condition `example`, and its `label` is
    1 if any meets `success`. Features come only from the earliest example event: the log fields
    in `categories`, the hour of the day, and the numeric SQL expressions in `quantities`.
    """

    label: str
    example: str
    success: str
    categories: tuple[str, ...]
    quantities: Mapping[str, str] = field(default_factory=dict)


def _log_price(name: str) -> str:
    return f"CASE WHEN {name} > 0 AND {name} < double('Infinity') THEN ln({name} / 1000) END"


_PLACEMENT_FEATURES = ("adspacetype", "apptype", "adplatformproviderid", "client")
_BID_OVER_FLOOR = f"({_log_price('bidprice')} - {_log_price('bidfloor')})"

OUTCOMES = {
    "click": Outcome(
        label="clicked",
        example=IMPRESSION,
        success=CLICK,
        categories=(
            *_PLACEMENT_FEATURES,
            "appid",
            "advertisersid",
            "networkmannername",
            "iptype",
        ),
    ),
    "win": Outcome(
        label="won",
        example=BID,
        success=WIN,
        categories=(*_PLACEMENT_FEATURES, "cur"),
        quantities={
            "bid": _log_price("bidprice"),
            "bid_over_floor": _BID_OVER_FLOOR,
            "saturation": f"tanh({_BID_OVER_FLOOR} - 1)",
        },
    ),
}


def session_examples(events: DataFrame, outcome: Outcome) -> DataFrame:
    """Return one row per example session: `sessionid`, `time`, the features and the label."""
    outcome_events = events.filter(
        f"sessionid != '' AND ({outcome.example} OR {outcome.success})"
    )
    timestamped = compute_once(
        outcome_events, time=F.when(F.expr(outcome.example), request_time())
    )
    features = [
        *[f"{fill_null_sql(name)} AS {name}" for name in outcome.categories],
        *[f"coalesce({sql}, 0) AS {name}" for name, sql in outcome.quantities.items()],
    ]
    sessions = timestamped.groupBy("sessionid").agg(
        F.expr(
            f"min(struct(time, {', '.join(features)})) FILTER (WHERE time IS NOT NULL) AS event"
        ),
        F.expr(f"max(IF({outcome.success}, 1, 0)) AS {outcome.label}"),
    )
    return sessions.filter("event IS NOT NULL").selectExpr(
        "sessionid", "event.*", "hour(event.time) AS hour", outcome.label
    )


def train(examples: DataFrame, outcome: Outcome) -> PipelineModel:
    """Fit a model to the output of `session_examples`."""
    categorical_cols = [*outcome.categories, "hour"]
    hasher = FeatureHasher(
        inputCols=[*categorical_cols, *outcome.quantities],
        categoricalCols=categorical_cols,
        numFeatures=HASHED_FEATURES,
        outputCol="features",
    )
    estimator = logistic_regression(outcome.label, examples.count(), PENALTY_EXAMPLES)
    return Pipeline(stages=[hasher, estimator]).fit(examples)


def score(model: PipelineModel, examples: DataFrame, outcome: Outcome) -> DataFrame:
    """Return `sessionid`, the label and the predicted `probability` of success for each example."""
    predictions = model.transform(examples)
    return predictions.select(
        "sessionid", outcome.label, positive_class_probability().alias("probability")
    )


def logistic_regression(
    label_col: str, num_examples: int, penalty_examples: float
) -> LogisticRegression:
    """Build an estimator that penalizes unstandardized coefficients, so those of rare features stay near zero."""
    if not num_examples:
        raise ValueError("there are no examples to learn from")
    return LogisticRegression(
        labelCol=label_col,
        regParam=penalty_examples / num_examples,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )


def positive_class_probability() -> Column:
    """Return a classifier's probability of class 1, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    return F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
