"""scenetrack: track satellite scenes through a processing job with Spark.

The library turns file-arrival notifications into a scene catalog, checks
auxiliary data, admits work within a queue's capacity, classifies finished
jobs, routes failures to retry or dead-letter outputs, keeps a ledger of
every attempt and reports on daily listings of that ledger.

Every operator takes and returns DataFrames; the functions in
``scenetrack.plans`` read the input tables from a folder and compose them.
"""

__all__ = ["constants", "session"]
