"""Ingestion and loading jobs: topics, merges and partitioned landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casepulse import schemas
from casepulse.functions.scores import month_of
from casepulse.operators.joins import broadcast_if_bounded
from casepulse.plans.common import inputs
from casepulse.session import ensure_checkpoint_dir, new_job_dir
from casepulse.sources import topic
from casepulse.sources.snapshots import SnapshotTable


def decode_topic_records(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Decode raw topic records once into a table split by ``status``: ``status=quarantine``
    keeps rejected records with their raw value, ``status=usable`` the typed rows. Returns
    every decoded record (without the raw value) read back."""
    (records,) = inputs(spark, tables_dir, "topic_records")
    decoded = topic.decode_topic(records)
    status = F.when(F.col("reject_reason").isNull(), "usable").otherwise("quarantine")
    stored = decoded.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
    schema = T.StructType(decoded.schema.fields + [T.StructField("status", T.StringType())])
    store = SnapshotTable(spark, out_path or new_job_dir(spark, "decoded_topic"), schema, ["status"])
    store.write(stored.withColumn("status", status))
    return store.read().drop("value", "status")


def topic_schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields seen per topic with record counts, flagging fields outside the layout."""
    (records,) = inputs(spark, tables_dir, "topic_records")
    return topic.schema_drift(records)


def latest_by_key(df: DataFrame, key: str, newest: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``newest`` (``max_by`` combines map-side)."""
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(newest)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def merge_by_key(current: DataFrame, arrivals: DataFrame, key: str, newest: str) -> DataFrame:
    """Merge ``arrivals`` into ``current`` (one row per ``key``): for keys in both, the row with
    the greatest ``newest`` wins.

    Only the rows whose key arrives are shuffled: the rest of the table streams through an anti
    join against the arriving keys (broadcast when their number is proven small), so a merge
    costs one pass over the table plus a shuffle of the arrivals and the rows they replace."""
    keys = broadcast_if_bounded(arrivals.select(key).distinct())
    untouched = current.join(keys, key, "left_anti")
    touched = current.join(keys, key, "left_semi")
    winners = latest_by_key(touched.unionByName(arrivals.select(*current.columns)), key, newest)
    return untouched.unionByName(winners.select(*current.columns))


def upsert_interactions(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge usable interaction records from the topic into the stored interactions table by
    interaction id (latest ``ingested_at`` wins) and return the merged table read back.

    The stored table is versioned: the first run loads the interactions table as version 0;
    each merge commits a new version, so a rerun, or a retry after a stop, merges into a
    complete table and gives the same rows."""
    interactions, records = inputs(spark, tables_dir, "interactions", "topic_records")
    store = SnapshotTable(spark, table_path or new_job_dir(spark, "interactions_table"), schemas.INTERACTIONS)
    if store.latest_version() is None:
        store.write(latest_by_key(interactions, "interaction_id", "ingested_at"))
    arrivals = topic.topic_interactions(topic.decode_topic(records, "timestamp"))
    # The merge reads the arrivals more than once; decode them once.
    ensure_checkpoint_dir(spark)
    arrivals = arrivals.select(*interactions.columns).checkpoint()
    merged = merge_by_key(store.read(), arrivals, "interaction_id", "ingested_at")
    store.write(merged)
    return store.read()


def land_interactions_partitioned(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store interactions partitioned by month of the interaction date. A rerun replaces the
    stored table (a new committed version), never appends to it."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    schema = T.StructType(schemas.INTERACTIONS.fields + [T.StructField("month", T.DateType())])
    store = SnapshotTable(spark, out_path or new_job_dir(spark, "interactions_by_month"), schema, ["month"])
    store.write(interactions.withColumn("month", month_of("int_date")))
    return store.read()
