"""Training and scoring jobs for the click and win models. `outcome` is "click" or "win"."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.models import outcomes
from bidloom.sinks.files import require_absent
from bidloom.sources.events import read_events
from bidloom.storage.scratch import materialize


def train_model(
    spark: SparkSession, events: str, model: str, outcome: str, holdout_from: date
) -> DataFrame:
    """Train on sessions before `holdout_from`, save the model, then reload it to score the holdout set."""
    require_absent(spark, model)
    target = _get_outcome(outcome)
    sessions_df = outcomes.session_examples(read_events(spark, events), target)
    examples_df = materialize(sessions_df, "examples")
    is_training = F.col("time").cast("date") < holdout_from
    outcomes.train(examples_df.filter(is_training), target).save(model)
    return outcomes.score(
        PipelineModel.load(model), examples_df.filter(~is_training), target
    )


def score_sessions(
    spark: SparkSession, events: str, model: str, outcome: str
) -> DataFrame:
    """Score every session in an event table with a saved model."""
    target = _get_outcome(outcome)
    examples_df = outcomes.session_examples(read_events(spark, events), target)
    return outcomes.score(PipelineModel.load(model), examples_df, target)


def _get_outcome(name: str) -> outcomes.Outcome:
    if name not in outcomes.OUTCOMES:
        raise ValueError(
            f"unknown outcome {name!r}; choose from {', '.join(outcomes.OUTCOMES)}"
        )
    return outcomes.OUTCOMES[name]
