"""Input tables with explicit schemas.

Reading with a declared schema keeps the plan stable and lets the Parquet
scan prune columns and push filters; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAME_VALUE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
]))

QUEUE_RECORD = T.StructType([
    T.StructField("messageId", T.StringType()),
    T.StructField("receiptHandle", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attributes", _NAME_VALUE),
    T.StructField("eventSource", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "queue_batches": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("records", T.ArrayType(QUEUE_RECORD)),
    ]),
    "job_events": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("resources", T.ArrayType(T.StringType())),
        T.StructField("detail", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "retry_messages": T.StructType([
        T.StructField("message_id", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("failure_type", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("receive_count", T.IntegerType()),
    ]),
    "ledger_writes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("granule_id", T.StringType()),
        T.StructField("source_granule_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("job_info", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("writer", T.StringType()),
    ]),
    "ledger_objects": T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("size", T.LongType()),
    ]),
    "log_inventory": T.StructType([
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("is_latest", T.BooleanType()),
        T.StructField("is_delete_marker", T.BooleanType()),
        T.StructField("last_modified_date", T.TimestampNTZType()),
        T.StructField("dt", T.StringType()),
    ]),
    "aux_objects": T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampNTZType()),
    ]),
    "job_queues": T.StructType([
        T.StructField("queue_name", T.StringType()),
        T.StructField("queue_arn", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("state", T.StringType()),
    ]),
    "active_jobs": T.StructType([
        T.StructField("job_id", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("job_queue", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]),
    "lookup_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("granule_id", T.StringType()),
        T.StructField("source_granule_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
