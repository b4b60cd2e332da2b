"""Detractor risk: learn from past surveys which cases turn into detractors.

Features describe the case from its interactions and the teams of its representatives, never
from survey scores. The model is a Spark ML pipeline (logistic regression over assembled
features), trained and applied as distributed jobs and stored with ML persistence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepulse.functions.scores import is_valid_score
from casepulse.operators.nps import DERIVATION, case_teams
from casepulse.session import ensure_checkpoint_dir

# Interaction types counted per case (exact text as delivered).
INTERACTION_TYPES = ["contact", "rep_derivation", "callback", "email_reply", "escalation", "closure"]

NUMERIC_FEATURES = (["interactions", "representatives", "duration_hours", "log_interactions",
                     "unknown_types", "distinct_channels"]
                    + [f"n_{t}" for t in INTERACTION_TYPES])


def case_features(interactions: DataFrame, representatives: DataFrame) -> DataFrame:
    """One feature row per case: activity counts by type, hand-overs, people involved, span,
    and the (first, alphabetically) team of its latest interaction.

    Texts are replaced by numbers before rows are grouped: such groups are hashed instead of sorted, and
    distinct people and channels are counted in the same pass, without a copy of each row for either. Teams are
    found and saved first, so no task sorts for both at once."""
    kind = F.array_position(F.array(*map(F.lit, INTERACTION_TYPES)), F.col("interaction_type"))
    rows = (interactions.where(F.col("case_id").isNotNull())
            .select("interaction_id", "case_id", "int_date", F.coalesce(kind, F.lit(0)).cast("int").alias("kind"),
                    *[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in ("representative", "channel")])
            .dropDuplicates(["interaction_id"]))
    per_case = rows.groupBy("case_id").agg(
        F.count(F.lit(1)).cast("double").alias("interactions"),
        F.size(F.collect_set("representative")).cast("double").alias("representatives"),
        F.size(F.collect_set("channel")).cast("double").alias("distinct_channels"),
        (F.coalesce(F.unix_micros(F.max("int_date")) - F.unix_micros(F.min("int_date")), F.lit(0))
         / 3.6e9).alias("duration_hours"),
        F.count_if(F.col("kind") == 0).cast("double").alias("unknown_types"),
        *[F.count_if(F.col("kind") == k).cast("double").alias(f"n_{t}")
          for k, t in enumerate(INTERACTION_TYPES, 1)])
    per_case = per_case.withColumn("log_interactions", F.log1p("interactions"))
    ensure_checkpoint_dir(interactions.sparkSession)
    team = (case_teams(interactions, representatives)
            .groupBy("case_id").agg(F.min("team").alias("last_team")).checkpoint())
    return (per_case.join(team, "case_id", "left")
            .withColumn("last_team", F.coalesce("last_team", F.lit("unknown"))))


def labelled_surveys(surveys: DataFrame) -> DataFrame:
    """Surveys usable as labels: valid score and a date; ``label`` 1.0 for a detractor."""
    return (surveys.where(is_valid_score() & F.col("int_date").isNotNull() & F.col("case_id").isNotNull())
            .dropDuplicates(["survey_id"])
            .withColumn("label", F.when(F.col("nps_score") <= 6, 1.0).otherwise(0.0)))


def detractor_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="last_team", outputCol="team_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["team_idx"], outputCols=["team_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["team_vec"], outputCol="features",
                        handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=True),
    ])


def train_detractor_model(interactions: DataFrame, representatives: DataFrame, surveys: DataFrame,
                          cutoff, features: DataFrame | None = None) -> PipelineModel:
    """Fit on surveys answered before ``cutoff``.

    The optimiser passes over the training rows many times, so they are cached for the fit
    only and released afterwards."""
    feats = features if features is not None else case_features(interactions, representatives)
    train = labelled_surveys(surveys).where(F.col("int_date") < cutoff).join(feats, "case_id").persist()
    try:
        return detractor_pipeline().fit(train)
    finally:
        train.unpersist()


def score_surveys(model: PipelineModel, interactions: DataFrame, representatives: DataFrame,
                  surveys: DataFrame, cutoff, features: DataFrame | None = None) -> DataFrame:
    """Detractor probability for every distinct survey with a case answered on or after
    ``cutoff``: ``(survey_id, probability)``. Cases without interactions get the features of
    an empty history."""
    feats = features if features is not None else case_features(interactions, representatives)
    todo = (surveys.where(F.col("case_id").isNotNull() & (F.col("int_date") >= cutoff))
            .select("survey_id", "case_id").dropDuplicates(["survey_id"]))
    joined = todo.join(feats, "case_id", "left").na.fill(0.0, NUMERIC_FEATURES).na.fill("unknown", ["last_team"])
    scored = model.transform(joined)
    return scored.select("survey_id", vector_to_array("probability")[1].alias("probability"))
