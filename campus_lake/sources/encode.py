"""JSON-safe record encoding and JSON schema inference.

Encoding is a schema-driven `select`: dates become `yyyy-MM-dd` text, timestamps ISO `yyyy-MM-ddTHH:mm:ss`
text with a fraction only when it is non-zero, decimals doubles; structs and arrays are encoded field by
field. NULL fields are written explicitly, so an all-NULL column survives a round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode_column(c: Column, dt: DataType) -> Column:
    """A JSON-safe form of a column of type `dt`."""
    if isinstance(dt, (TimestampNTZType, TimestampType)):
        return F.regexp_replace(c.cast("timestamp_ntz").cast("string"), " ", "T")
    if isinstance(dt, DateType):
        return c.cast("string")
    if isinstance(dt, DecimalType):
        return c.cast("double")
    if isinstance(dt, StructType):
        return F.when(
            c.isNotNull(), F.struct(*[encode_column(c[f.name], f.dataType).alias(f.name) for f in dt.fields])
        )
    if isinstance(dt, ArrayType):
        return F.transform(c, lambda x: encode_column(x, dt.elementType))
    return c


def encode_frame(df: DataFrame) -> DataFrame:
    """The same rows with every column in its JSON-safe form."""
    return df.select(*[encode_column(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def encode_records(df: DataFrame) -> DataFrame:
    """One JSON object per row (every column, table order, NULL written), keyed by the first column as text."""
    enc = encode_frame(df)
    first = df.columns[0]
    return enc.select(
        F.col(first).cast("string").alias("id"),
        F.to_json(F.struct(*[F.col(c) for c in enc.columns]), JSON_OPTIONS).alias("record"),
    )


def ddl_type(dt: DataType) -> str:
    """Spark SQL type name, with struct fields as `name: TYPE`."""
    if isinstance(dt, LongType):
        return "BIGINT"
    if isinstance(dt, DoubleType):
        return "DOUBLE"
    if isinstance(dt, StringType):
        return "STRING"
    if isinstance(dt, BooleanType):
        return "BOOLEAN"
    if isinstance(dt, StructType):
        return "STRUCT<" + ", ".join(f"{f.name}: {ddl_type(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, ArrayType):
        return f"ARRAY<{ddl_type(dt.elementType)}>"
    return dt.simpleString().upper()


def schema_rows(schema: StructType) -> list[tuple[str, str, int]]:
    """(field, type, position) of each top-level field, position being the rank of its name."""
    ranked = sorted(f.name for f in schema.fields)
    by_name = {f.name: f.dataType for f in schema.fields}
    return [(name, ddl_type(by_name[name]), i + 1) for i, name in enumerate(ranked)]
