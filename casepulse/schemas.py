"""Declared schemas of the input tables and of the topic payloads.

Jobs always read with these schemas (never inference), so a changed file layout fails loudly
instead of silently changing types. All timestamps are UTC instants.
"""

from pyspark.sql import types as T

INTERACTIONS = T.StructType([
    T.StructField("interaction_id", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("int_date", T.TimestampType()),
    T.StructField("interaction_type", T.StringType()),
    T.StructField("representative", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REPRESENTATIVES = T.StructType([
    T.StructField("representative", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("hired_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

SURVEYS = T.StructType([
    T.StructField("survey_id", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("int_date", T.TimestampType()),
    T.StructField("nps_score", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("comment", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("instance_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DecimalType(18, 2)),
])

TASK_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])

TABLES = {
    "interactions": INTERACTIONS,
    "representatives": REPRESENTATIVES,
    "surveys": SURVEYS,
    "topic_records": TOPIC_RECORDS,
    "log_lines": LOG_LINES,
    "metric_samples": METRIC_SAMPLES,
    "task_runs": TASK_RUNS,
}

# Topics of the message broker and the fields of their JSON payloads, in record order.
INTERACTIONS_TOPIC = "support.interactions.v1"
SURVEYS_TOPIC = "support.surveys.v1"
INTERACTION_FIELDS = ["interaction_id", "case_id", "int_date", "interaction_type", "representative"]
SURVEY_FIELDS = ["survey_id", "case_id", "int_date", "nps_score", "channel"]
TOPIC_FIELDS = {INTERACTIONS_TOPIC: INTERACTION_FIELDS, SURVEYS_TOPIC: SURVEY_FIELDS}

# One decoded topic record: the union of both payload layouts, typed.
DECODED_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("int_date", T.TimestampType()),
    T.StructField("interaction_type", T.StringType()),
    T.StructField("representative", T.StringType()),
    T.StructField("nps_score", T.IntegerType()),
    T.StructField("channel", T.StringType()),
])
