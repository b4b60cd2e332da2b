"""Cleaning and checking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casepulse.operators import cases, quality
from casepulse.plans.common import inputs
from casepulse.session import new_job_dir
from casepulse.sources.snapshots import SnapshotTable


def _store_split(spark: SparkSession, cleaned: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write cleaned rows in one pass into ``status=clean`` (the clean table) and
    ``status=quarantine`` (rows with a reject reason); return all rows read back."""
    status = F.when(F.col("reject_reason").isNull(), "clean").otherwise("quarantine")
    schema = T.StructType(cleaned.schema.fields + [T.StructField("status", T.StringType())])
    store = SnapshotTable(spark, out_dir or new_job_dir(spark, name), schema, ["status"])
    store.write(cleaned.withColumn("status", status))
    return store.read().drop("status")


def clean_interactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean interactions; write the clean table and the quarantine; return both read back."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return _store_split(spark, quality.clean_interactions(interactions), "clean_interactions", out_dir)


def clean_surveys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean surveys and flag invalid scores; write clean table and quarantine."""
    (surveys,) = inputs(spark, tables_dir, "surveys")
    return _store_split(spark, quality.clean_surveys(surveys), "clean_surveys", out_dir)


def dedup_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions without redelivered copies."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return cases.dedup_interactions(interactions)


def nps_input_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight fitness checks of the NPS inputs."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return quality.nps_input_checks(interactions, reps, surveys)


def representative_team_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Representatives listed under more than one team."""
    (reps,) = inputs(spark, tables_dir, "representatives")
    return quality.representative_team_conflicts(reps)


def unknown_representative_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction representative codes unknown to the dimension."""
    interactions, reps = inputs(spark, tables_dir, "interactions", "representatives")
    return quality.unknown_representative_codes(interactions, reps)


def inactive_representative_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, surveys attributed through representatives marked inactive or unknown."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return quality.inactive_representative_attributions(interactions, reps, surveys).orderBy("month")
