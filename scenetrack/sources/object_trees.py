"""Trees of small files, one per stored object, as a table of keys and bodies.

An object's key is its file's path below the tree's root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Folders that one task lists, or files that it reads.
PER_TASK = 1_000
#: Names that Spark's readers skip.
HIDDEN = re.compile(r"\.|_[^=]*\Z")


def write_objects(objects: DataFrame, root: str) -> None:
    """Write one file per row (``key``, ``body``) below ``root``, a URI or path that all executors share.

    Files are written by the tasks that hold the rows. A task that runs again writes the same files.
    """
    def write(rows: Iterator[Row]) -> None:
        store, base = fs.FileSystem.from_uri(root)
        for row in rows:
            path = f"{base.rstrip('/')}/{row.key}"
            store.create_dir(path.rpartition("/")[0], recursive=True)
            with store.open_output_stream(path) as file:
                file.write((row.body or "").encode())
    objects.select("key", "body").foreachPartition(write)


def _spread(keys: DataFrame) -> DataFrame:
    return keys.repartition(max(1, -(-keys.count() // PER_TASK)))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """``key``, ``size`` and ``modified`` (milliseconds) of the files below ``root``, listed by tasks level by level."""
    schema = pa.schema({"key": pa.string(), "folder": pa.bool_(), "size": pa.int64(), "modified": pa.int64()})

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        within = ((folder, entry) for batch in batches for folder in batch.column(0).to_pylist()
                  for entry in store.get_file_info(fs.FileSelector(f"{base.rstrip('/')}/{folder}")))
        return _in_batches(((f"{folder}{e.base_name}", e.type == fs.FileType.Directory, e.size, (e.mtime_ns or 0) // 1_000_000)
                            for folder, e in within if not HIDDEN.match(e.base_name)), schema, 10_000)

    folders, files = spark.createDataFrame([("",)], "key string"), []
    while not folders.isEmpty():
        found = _spread(folders).mapInArrow(children, "key string, folder boolean, size bigint, modified bigint").checkpoint()
        files.append(found.filter("NOT folder").drop("folder"))
        folders = found.filter("folder").select(F.concat("key", F.lit("/")).alias("key"))
    return reduce(DataFrame.unionAll, files)


def read_objects(spark: SparkSession, root: str, name: str = "") -> DataFrame:
    """``key``, ``body`` and ``last_modified`` of every file below ``root`` whose name matches ``name``.

    Tasks list the folders and read the files, so that the driver holds none of their names. Only in
    stores that PyArrow can't open does Spark's own reader list them, on the driver. Empty files give
    no row, nor do those hidden from Spark, with a name or folder that begins with a dot or underscore.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    place = uri.getPath() if uri.getScheme() == "file" else uri.toString()
    wanted = F.substring_index("key", "/", -1).rlike(name)
    try:
        fs.FileSystem.from_uri(place)
    except (pa.ArrowInvalid, OSError):
        return _read_by_spark(spark, root, uri.getPath().rstrip("/") + "/").filter(wanted)
    schema = pa.schema({"key": pa.string(), "body": pa.binary(), "modified": pa.int64()})

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(place)

        def body(key: str) -> bytes:
            with store.open_input_stream(f"{base.rstrip('/')}/{key}") as file:
                return file.read()
        return _in_batches(((key, body(key), modified) for batch in batches
                            for key, modified in zip(*(c.to_pylist() for c in batch.columns))), schema, 100)

    files = list_objects(spark, place).filter(wanted & (F.col("size") > 0)).select("key", "modified")
    read = _spread(files).mapInArrow(bodies, "key string, body binary, modified bigint")
    return read.select("key", F.col("body").cast("string").alias("body"), F.timestamp_millis("modified").cast("timestamp_ntz").alias("last_modified"))


def _read_by_spark(spark: SparkSession, root: str, base: str) -> DataFrame:
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    # Paths come URL-encoded, but with a plain + for a plus sign.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    key = F.substring(name, F.locate(base, name) + len(base), F.lit(1 << 30))
    return files.select(key.alias("key"), F.col("value").alias("body"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("last_modified"))
