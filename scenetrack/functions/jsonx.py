"""JSON checks built on Spark's variant type.

``try_parse_json`` yields NULL for text that is not JSON, and
``schema_of_variant`` tells a JSON string from a number or an object, which
``from_json`` cannot: it quietly turns any value into text for a string
field. Both run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(text: Column) -> Column:
    """Variant of the JSON text, NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def is_object(variant: Column) -> Column:
    """True when the variant is a JSON object (false for NULL).

    Casting to a map of variants only looks at the top level, unlike
    computing the schema of the whole document."""
    return F.try_variant_get(variant, "$", "map<string,variant>").isNotNull()


def field(variant: Column, path: str) -> Column:
    """Sub-variant at ``path``; SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(variant, path, "variant")


def kind(variant: Column, path: str) -> Column:
    """Type name of the value at ``path``: STRING, BIGINT, OBJECT<...>, VOID for
    JSON null, NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def string_field(variant: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else NULL."""
    return F.when(kind(variant, path) == "STRING", F.try_variant_get(variant, path, "string"))


def whole(variant: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON integer, else NULL."""
    return F.when(kind(variant, path).isin(INTEGER_TYPES), F.try_variant_get(variant, path, "long"))


def keys(variant: Column) -> Column:
    """Top-level keys of a JSON object variant."""
    return F.map_keys(F.try_variant_get(variant, "$", "map<string,variant>"))
