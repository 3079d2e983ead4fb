"""Corpora as flat files of token ids, which readers map into memory.

A folder holds, for each part ``n`` of the corpus in key order: ``tokens-n.bin`` (unsigned
integers of 16 or 32 bits, little-endian), ``ends-n.bin`` (64-bit offsets in tokens, one per
document, after its last token) and ``keys-n.bin`` (64-bit keys). The table ``parts`` gives each
part's documents, tokens and base, the tokens of all parts before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scenetrack.llm.tokens import encoder


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(folder)
    return store, path.rstrip("/")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end: int = 1, bits: int = 16) -> None:
    """Write the ids of all documents, each followed by ``end``, in ascending order of an integer key.

    ``folder`` is new and on storage that all executors share. A null text is empty; documents with
    a null key come first, and repeated keys follow each other. A task writes under a name of its
    own and renames the files at its end, so a repeated or lost task leaves whole files. Ids beyond
    ``bits`` raise an error. Texts are never cut, so a task needs memory in proportion to its longest
    one. Other columns are not written, and an empty table gives files without documents.
    """
    width = np.dtype(f"<u{bits // 8}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, attempt = encoder(tokenizer).encode, TaskContext.get().partitionId(), uuid.uuid4().hex
        store, path = _place(folder)
        names = {kind: f"{path}/{kind}-{part:06d}.bin" for kind in ("tokens", "ends", "keys")}
        documents = tokens = unknown = 0
        store.create_dir(path, recursive=True)
        files = {kind: store.open_output_stream(f"{name}.{attempt}") for kind, name in names.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                texts = encode(some.column(1).to_pylist(), end)
                ids = np.frombuffer(b"".join(texts), dtype="<u4")
                if ids.max() > np.iinfo(width).max:
                    raise ValueError(f"token ids need more than {bits} bits")
                ends = tokens + np.cumsum([len(t) // 4 for t in texts], dtype="<i8")
                files["tokens"].write(ids.astype(width).tobytes())
                files["ends"].write(ends.tobytes())
                files["keys"].write(some.column(0).fill_null(0).to_numpy().astype("<i8").tobytes())
                documents, tokens, unknown = documents + len(texts), int(ends[-1]), unknown + some.column(0).null_count
        for kind, file in files.items():
            file.close()
            store.move(f"{names[kind]}.{attempt}", names[kind])
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "documents": [documents], "tokens": [tokens], "unknown": [unknown]})

    ordered = docs.select(F.col(key).cast("bigint"), text).repartitionByRange(F.col(key)).sortWithinPartitions(key)
    written = ordered.mapInArrow(write, "part int, documents bigint, tokens bigint, unknown bigint")
    written.write.parquet(f"{folder}/written")
    parts = docs.sparkSession.read.parquet(f"{folder}/written").where("documents > 0")  # one row per part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/parts")


def _mapped(store: fs.FileSystem, name: str, kind: str) -> np.ndarray:
    """A file's numbers, mapped into memory where the storage is mounted, else read."""
    file = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
    return np.frombuffer(file.read_buffer(), dtype=kind)


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id", bits: int = 16, with_ids: bool = True) -> DataFrame:
    """One row per document of the files: key, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the tokens of all documents before it. ``ids_crc32`` is the checksum of the ids
    as little-endian unsigned 32-bit integers.
    """
    parts = spark.read.parquet(f"{folder}/parts")

    def read(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _place(folder)
        for part in (part for some in rows for part in some.itertuples()):
            tokens, ends, keys = (_mapped(store, f"{path}/{name}-{part.part:06d}.bin", kind)
                                  for name, kind in (("tokens", f"<u{bits // 8}"), ("ends", "<i8"), ("keys", "<i8")))
            starts = np.concatenate([[0], ends[:-1]])
            for at in range(0, len(ends), 1000):
                ids = [tokens[a:b].astype("<u4") for a, b in zip(starts[at:at + 1000], ends[at:at + 1000])]
                found = pd.DataFrame({key: pd.array(keys[at:at + 1000], dtype="Int64"), "start": part.base + starts[at:at + 1000],
                                      "n_tokens": [len(i) for i in ids], "ids_crc32": [zlib.crc32(i) for i in ids]})
                found.loc[np.arange(at, at + len(ids)) < part.unknown, key] = pd.NA
                if with_ids:
                    found["ids"] = [i.astype(np.int64) for i in ids]
                yield found

    schema = f"`{key}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return parts.repartition(max(parts.count(), 1), "part").mapInPandas(read, schema)
