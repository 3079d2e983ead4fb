"""Listings whose dated partitions hold manifests naming the data files.

A listing root has one folder per label, ``dt=yyyy-MM-dd-HH-mm``, each with
text manifests: one data-file path per line. The data files are Parquet with
the listing columns except ``dt``, which comes from the manifest's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenetrack.sources.tables import SCHEMAS

_DATA_SCHEMA = T.StructType([f for f in SCHEMAS["log_inventory"].fields if f.name != "dt"])


def manifest_entries(spark: SparkSession, root: str, start: str | None = None, names: str = "*manifest*") -> DataFrame:
    """One row per data file that a manifest (a file named like ``names``) lists: (dt, path), from labels ``>= start``."""
    text = spark.read.text(f"{root.rstrip('/')}/dt=*/{names}")
    entries = text.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"dt=([^/]+)/", 1).alias("dt"),
        F.trim("value").alias("path")).filter(F.col("path") != "")
    return entries if start is None else entries.filter(F.col("dt") >= start)


def read_inventory_manifests(spark: SparkSession, root: str, start: str | None = None, names: str = "*manifest*") -> DataFrame:
    """Listing rows of every data file named by a manifest, with its label.

    The file paths (metadata, one short string per file) are gathered on the
    driver to open the files, as a file listing would be; the rows themselves
    are read by the executors and tagged with their label by a join on the
    file path against the per-file manifest table.
    """
    entries = manifest_entries(spark, root, start, names)
    paths = sorted({r.path for r in entries.select("path").distinct().collect()})
    if not paths:
        return spark.createDataFrame([], SCHEMAS["log_inventory"])
    data = spark.read.schema(_DATA_SCHEMA).parquet(*paths).withColumn(
        "_file", F.col("_metadata.file_path"))
    files = entries.withColumn("_file", F.regexp_replace("path", r"^(?!file:)/", "file:/"))
    # One row per data file: left to adaptive execution to broadcast once measured.
    tagged = data.join(files.select("_file", "dt"), "_file")
    return tagged.select(*[f.name for f in SCHEMAS["log_inventory"].fields])
