"""Daily listings, each in a folder of its own.

A new day is the only one written: a version of the table is a manifest that names the folder
of every label it keeps. Expired listings leave the manifest; their files stay until the
storage's own expiry rule removes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenetrack.constants import INVENTORY_KEEP_DAYS
from scenetrack.operators import versions
from scenetrack.session import list_names
from scenetrack.sources.tables import SCHEMAS


def labels(spark: SparkSession, folder: str) -> dict[str, str]:
    """The folder of each kept label of the table in ``folder``."""
    return versions.manifest(spark, folder, 1 << 62)[1]


def read_listings(spark: SparkSession, folder: str, label: str | None = None) -> DataFrame:
    """All kept listings, or only that of ``label``; other labels' files aren't opened."""
    paths = [path for name, path in sorted(labels(spark, folder).items()) if label in (None, name)]
    schema = SCHEMAS["log_inventory"]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_listings(spark: SparkSession, folder: str, rows: DataFrame, keep_days: int = INVENTORY_KEEP_DAYS) -> None:
    """Add the listings in ``rows`` to the table in ``folder`` and keep ``keep_days`` days up to the newest.

    A label that the table has already is replaced.
    """
    kept = labels(spark, folder)
    taken = [int(name[1:]) for name in list_names(spark, folder) if name.startswith("v") and name[1:].isdigit()]
    out = f"{folder}/v{max(taken, default=-1) + 1:08d}"
    rows.withColumn("label", F.col("dt")).hint("rebalance", "label").write.partitionBy("label").parquet(f"{out}/data")
    for name in list_names(spark, f"{out}/data"):
        if name.startswith("label="):
            kept[name.removeprefix("label=")] = f"{out}/data/{name}"
    if kept:
        first = dt.date.fromisoformat(max(kept)[:10]) - dt.timedelta(days=keep_days - 1)
        kept = {name: path for name, path in kept.items() if dt.date.fromisoformat(name[:10]) >= first}
    versions.write_manifest(spark, out, kept)
