"""Write made-up rows as files of an input table."""

import json

from scenetrack.sources.tables import SCHEMAS


def write_rows(spark, table, rows, path):
    """Rows with some of the table's columns; the others are null."""

    text = [json.dumps(r) for r in rows]
    frame = spark.createDataFrame([(t,) for t in text], "t string")
    schema = SCHEMAS[table] if isinstance(SCHEMAS[table], str) else SCHEMAS[table].simpleString()
    frame.selectExpr(f"from_json(t, '{schema}') AS r").select("r.*").coalesce(1).write.mode("append").parquet(path)
