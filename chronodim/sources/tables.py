"""Reading and writing the Parquet tables that the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronodim.spec import DimensionSpec


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table; overwriting replaces the whole table."""
    df.write.mode(mode).parquet(path)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove all rows of catalog table ``name`` and keep its columns."""
    spark.sql(f"TRUNCATE TABLE {name}")


def append_rows(target: DataFrame, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Append ``rows`` to ``target`` with no key check.

    Columns of ``target`` missing from ``rows`` take the value given in
    ``defaults`` (a Column or literal), otherwise NULL.
    """
    defaults = defaults or {}
    filled = rows
    for field in target.schema.fields:
        if field.name not in rows.columns:
            value = defaults.get(field.name)
            col = value if value is not None else F.lit(None)
            if not hasattr(col, "cast"):
                col = F.lit(col)
            filled = filled.withColumn(field.name, col.cast(field.dataType))
    return target.unionByName(filled.select(*target.columns))


def dimension_schema(spec: DimensionSpec, key_type: T.DataType = T.LongType()) -> T.StructType:
    fields = [T.StructField(spec.key, key_type)]
    fields += [T.StructField(a, T.StringType()) for a in spec.attributes]
    fields.append(T.StructField(spec.updated, T.TimestampNTZType()))
    return T.StructType(fields)


def history_schema(spec: DimensionSpec, key_type: T.DataType = T.LongType()) -> T.StructType:
    fields = [T.StructField(spec.key, key_type)]
    fields += [T.StructField(a, T.StringType()) for a in spec.attributes]
    fields += [
        T.StructField(spec.start, T.TimestampNTZType()),
        T.StructField(spec.end, T.TimestampNTZType()),
        T.StructField(spec.current, T.BooleanType()),
    ]
    return T.StructType(fields)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for later SQL use (a session-scoped view)."""
    df.createOrReplaceTempView(name)
    return df
