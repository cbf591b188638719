"""Readers for delimited text, Parquet, JSON and plain lines, with file provenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.tables import session_setting


def read_delimited(spark: SparkSession, path: str, sep: str = "|", header: bool = False) -> DataFrame:
    """Delimited text as strings; ``path`` may be a glob, gzip files, or any
    file-system or object-store URI."""
    return spark.read.option("sep", sep).option("header", header).option("inferSchema", False).csv(path)


def read_delimited_typed(spark: SparkSession, path: str, schema: StructType | str, sep: str = "|",
                         header: bool = False) -> DataFrame:
    """Delimited text with a declared schema, fields matched by position."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)




def read_partitioned(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None) -> DataFrame:
    """Discover key=value folders, keeping partition values as text."""
    with session_setting(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        r = spark.read.format(fmt)
        if schema is not None:
            r = r.schema(schema)
        return r.load(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Parquet; with a schema, declared columns absent from a file read as NULL."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines into (inferred or declared) nested structs."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One string row per line, in column ``value``."""
    return spark.read.text(path)


def source_file(basename: bool = True) -> Column:
    """The file a row came from, from the hidden ``_metadata`` column of file sources."""
    return F.col("_metadata.file_name" if basename else "_metadata.file_path")


def with_source_file(df: DataFrame, basename: bool = True, name: str = "source_file") -> DataFrame:
    """Add each row's source file name (or full path)."""
    return df.withColumn(name, source_file(basename))
