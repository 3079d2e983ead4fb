"""From delivered queue batches to the scene catalog.

A batch holds up to 100 messages; each message body is a topic notification
whose ``Message`` is a storage event, whose ``Records`` name the created
objects. Decoding happens set-at-a-time with variant parsing; anything that
does not decode becomes a row of a rejects table instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenetrack.constants import CREATED_EVENT_PREFIX
from scenetrack.functions import jsonx
from scenetrack.functions.rows import rows_where
from scenetrack.functions.ids import base_name, granule_parts, scene_columns, strip_extension

ARRIVAL_ORDER = ["received_at", "batch_id", "position", "record_index"]


@dataclass
class Split:
    """Rows that passed, and rows that went to rejects."""

    rows: DataFrame
    rejects: DataFrame


def queue_messages(batches: DataFrame, first_only: bool = False) -> DataFrame:
    """One row per message of every batch, with its position in the batch.

    NULL or empty ``records`` give no rows. With ``first_only`` only the
    message at position 0 is kept, as a single-message consumer would.
    """
    if first_only:
        msgs = (batches.filter(F.coalesce(F.size("records") > 0, F.lit(False)))
                .select("batch_id", "received_at", F.lit(0).alias("position"),
                        F.get("records", 0).alias("m")))
    else:
        msgs = batches.select("batch_id", "received_at",
                              F.posexplode("records").alias("position", "m"))
    return msgs.select("batch_id", F.col("position").cast("int").alias("position"),
                       F.col("m.messageId").alias("message_id"), F.col("m.body").alias("body"),
                       "received_at")


def _reason(*checks: tuple[Column, str]) -> Column:
    expr = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        expr = F.when(failed, F.lit(text)).otherwise(expr)
    return expr


def object_arrivals(messages: DataFrame, materialize: bool = False) -> Split:
    """Decode both notification layers: one row per created object.

    Records whose ``eventName`` is absent, NULL or starts with
    ``ObjectCreated:`` are kept; ``record_index`` is the position in the
    storage event before that filter. Keys are kept verbatim. With
    ``materialize`` the decoded messages are checkpointed once, so rows and
    rejects do not each decode them again.
    """
    # Each stage is its own projection so that every document is parsed once.
    b = messages.withColumn("_b", jsonx.parse(F.col("body")))
    b = b.withColumn("_mk", jsonx.kind(F.col("_b"), "$.Message")).withColumn(
        "_bobj", jsonx.is_object(F.col("_b")))
    m = b.withColumn("_m", jsonx.parse(F.when(F.col("_mk") == "STRING",
                                               F.try_variant_get(F.col("_b"), "$.Message", "string"))))
    decoded = m.withColumn("_mobj", jsonx.is_object(F.col("_m"))).withColumn(
        "_rk", jsonx.kind(F.col("_m"), "$.Records"))
    message_reason = _reason(
        (F.col("_b").isNull(), "body is not JSON"),
        (~F.col("_bobj"), "body is not a JSON object"),
        (F.col("_mk").isNull(), "Message is missing"),
        (F.col("_mk") != "STRING", "Message is not a string"),
        (F.col("_m").isNull(), "Message is not JSON"),
        (~F.col("_mobj"), "Message is not a JSON object"),
        (F.col("_rk").isNotNull() & (F.col("_rk") != "VOID") & ~F.col("_rk").startswith("ARRAY"),
         "Records is not an array"),
    )
    checked = decoded.withColumn("_reason", message_reason)
    if materialize:
        checked = checked.drop("_b").checkpoint(eager=True)
    bad_messages = rows_where(checked, F.col("_reason").isNotNull()).select(
        "batch_id", "position", F.lit(None).cast("int").alias("record_index"),
        F.col("_reason").alias("reason"), F.col("body").alias("raw"))

    # Records of valid messages only. Exploding a NULL array drops the row, so no
    # filter on the reason is needed: a filter would be pushed below the parse
    # and evaluate it once per reference.
    records = F.when(F.col("_reason").isNull(),
                     F.try_variant_get(F.col("_m"), "$.Records", "array<variant>"))
    exploded = checked.select(
        "batch_id", "position", "message_id", "body", "received_at",
        F.posexplode(records).alias("record_index", "_r"))
    event = F.col("event_name")
    kept = (exploded.withColumn("event_name", F.try_variant_get(F.col("_r"), "$.eventName", "string"))
            .filter(event.isNull() | event.startswith(CREATED_EVENT_PREFIX)))
    fields = (kept.withColumn("bucket", F.try_variant_get(F.col("_r"), "$.s3.bucket.name", "string"))
              .withColumn("object_key", F.try_variant_get(F.col("_r"), "$.s3.object.key", "string")))
    record_reason = _reason(
        (~jsonx.is_object(F.col("_r")), "record is not a JSON object"),
        (F.col("bucket").isNull(), "record has no bucket name"),
        (F.col("object_key").isNull(), "record has no object key"),
    )
    rec = fields.withColumn("_reason", record_reason)
    rows = rows_where(rec, F.col("_reason").isNull()).select(
        "batch_id", "position", F.col("record_index").cast("int").alias("record_index"),
        "message_id", "event_name", "bucket", "object_key", "received_at")
    bad_records = rows_where(rec, F.col("_reason").isNotNull()).select(
        "batch_id", "position", F.col("record_index").cast("int").alias("record_index"),
        F.col("_reason").alias("reason"), F.col("body").alias("raw"))
    return Split(rows, bad_messages.unionByName(bad_records))


SCENE_COLUMNS = ["batch_id", "position", "record_index", "source_granule_id", "granule_id",
                 "tile", "acquisition_date", "attempt"]


def catalog_scenes(arrivals: DataFrame) -> Split:
    """Source and granule IDs of each arrival; malformed names are rejected.

    Keeps the arrival's ``message_id`` and ``received_at`` next to the
    catalog columns for the jobs downstream.
    """
    named = arrivals.select(
        "batch_id", "position", "record_index", "message_id", "received_at", "object_key",
        strip_extension(base_name("object_key")).alias("source_granule_id"))
    scenes = scene_columns(named)
    rows = rows_where(scenes, F.col("_reason").isNull()).drop("_reason", "object_key")
    rejects = rows_where(scenes, F.col("_reason").isNotNull()).select(
        "batch_id", "position", "record_index", F.col("_reason").alias("reason"),
        F.col("object_key").alias("raw"))
    return Split(rows, rejects)


def catalog_granules(ids: DataFrame) -> DataFrame:
    """Validate distinct granule IDs and split them into typed parts."""
    p = granule_parts("granule_id")
    canonical = F.when(p["valid"], F.concat_ws(".", p["product"], p["platform"], p["tile"],
                                               p["time_token"], p["version"]))
    return ids.select("granule_id").distinct().select(
        "granule_id", p["valid"].alias("valid"), p["product"].alias("product"),
        p["platform"].alias("platform"), p["tile"].alias("tile"),
        p["begin_datetime"].alias("begin_datetime"), p["version"].alias("version"),
        p["acquisition_date"].alias("acquisition_date"), p["time_token"].alias("time_token"),
        canonical.alias("canonical_id"))


def duplicate_notifications(scenes: DataFrame) -> DataFrame:
    """Source IDs notified more than once, each of which would start a job."""
    return (scenes.groupBy("source_granule_id").agg(
        F.first("granule_id").alias("granule_id"),
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct("message_id").alias("messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
        .filter(F.col("arrivals") > 1))
