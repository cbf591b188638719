"""Writers: delimited text, Parquet, single named files, row- and size-bounded files.

File-system work (listing, renaming, removing a folder this code created)
goes through Hadoop's FileSystem API, so it works on HDFS and object stores
as well as local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[tuple[str, int]]:
    """(path, size in bytes) of the data files directly in ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append((st.getPath().toString(), int(st.getLen())))
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this library created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = False, quote_all: bool = False,
                    mode: str = "overwrite", compression: str | None = None,
                    max_records_per_file: int | None = None) -> None:
    """Delimited text; NULL is written as an empty field, '' stays bare and outer spaces stay."""
    w = (df.write.mode(mode).option("sep", sep).option("header", header).option("emptyValue", "").option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if quote_all:
        w = w.option("quoteAll", True)
    if compression:
        w = w.option("compression", compression)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None,
                  partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _claim_target(spark: SparkSession, path: str, replace: bool):
    fs, target = _fs(spark, path)
    if fs.exists(target):
        if not replace:
            raise FileExistsError(f"{path} exists; pass replace=True to replace it")
        fs.delete(target, False)
    return fs, target


def write_single_file(df: DataFrame, folder: str, file_name: str, sep: str = "|", header: bool = True,
                      quote_all: bool = False, replace: bool = False) -> str:
    """Write ``df`` as exactly one delimited file ``folder/file_name`` with one header.

    The rows are gathered into one output task (the price of a single file),
    written to a private staging folder, and the part file is renamed into
    place; the staging folder is then removed.  An existing file of that name
    is replaced only when the caller asks for it with ``replace``.
    """
    spark = df.sparkSession
    stage = f"{folder.rstrip('/')}/_stage_{uuid.uuid4().hex}"
    write_delimited(df.coalesce(1), stage, sep=sep, header=header, quote_all=quote_all)
    parts = list_files(spark, stage)
    fs, target = _claim_target(spark, f"{folder.rstrip('/')}/{file_name}", replace)
    if parts:
        src = spark._jvm.org.apache.hadoop.fs.Path(parts[0][0])
        if not fs.rename(src, target):
            raise OSError(f"could not move {parts[0][0]} to {target}")
    else:
        fs.create(target).close()
    remove_own_folder(spark, stage)
    remove_checksum_of(spark, target.toString())
    return target.toString()


def write_row_bounded(df: DataFrame, path: str, rows_per_file: int, sep: str = "|", header: bool = False) -> None:
    """Delimited text where no file holds more than ``rows_per_file`` rows."""
    write_delimited(df, path, sep=sep, header=header, max_records_per_file=rows_per_file)


def write_size_bounded(df: DataFrame, path: str, target_bytes: int, stage: str, mode: str = "errorifexists") -> int:
    """Parquet files of roughly ``target_bytes`` each; returns the file count.

    The data is staged once to measure its encoded size, then spread
    round-robin over ``round(size / target)`` tasks so that every task writes
    one file of nearly the same number of rows.
    """
    spark = df.sparkSession
    write_parquet(df, stage)
    total = sum(size for _, size in list_files(spark, stage, ".parquet"))
    n = max(1, int(round(total / float(target_bytes))))
    write_parquet(spark.read.parquet(stage).repartition(n), path, mode=mode)
    return n


def write_single_text(lines: DataFrame, folder: str, file_name: str, order_col: str, value_col: str = "value",
                      replace: bool = False) -> str:
    """Write one text file whose lines are ``value_col`` in ``order_col`` order
    (an existing file is replaced only with ``replace``)."""
    spark = lines.sparkSession
    stage = f"{folder.rstrip('/')}/_stage_{uuid.uuid4().hex}"
    lines.orderBy(order_col).coalesce(1).select(value_col).write.mode("overwrite").text(stage)
    parts = list_files(spark, stage)
    fs, target = _claim_target(spark, f"{folder.rstrip('/')}/{file_name}", replace)
    fs.rename(spark._jvm.org.apache.hadoop.fs.Path(parts[0][0]), target)
    remove_own_folder(spark, stage)
    remove_checksum_of(spark, target.toString())
    return target.toString()


def remove_checksum_of(spark: SparkSession, path: str) -> None:
    """Remove the hidden checksum file a local file system keeps beside ``path``."""
    fs, p = _fs(spark, path)
    crc = spark._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.crc")
    if fs.exists(crc):
        fs.delete(crc, False)
