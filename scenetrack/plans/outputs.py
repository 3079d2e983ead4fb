"""Side outputs of the table jobs.

Jobs return their main rows; rejects and other side tables are written to a
fresh folder below the shared folder, named after the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scenetrack.session import new_run_dir


def write_sides(spark: SparkSession, job: str, sides: dict[str, DataFrame]) -> str:
    """Write each side table to ``{run}/{name}`` and return the run folder."""
    out = new_run_dir(spark, job)
    for name, df in sides.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return out


def write_partitioned(spark: SparkSession, job: str, main: DataFrame, by: str,
                      sides: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write ``main`` partitioned by ``by`` (plus side tables) and return it read back."""
    out = write_sides(spark, job, sides or {})
    main.write.mode("errorifexists").partitionBy(by).parquet(f"{out}/{job}")
    return spark.read.schema(main.schema).parquet(f"{out}/{job}").select(*main.columns)
