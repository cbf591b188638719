"""Catalog tables: registration, inserts, partition overwrites and staged rewrites.

Plain Parquet tables have no transactions, so replacements go through a
staging copy: the new contents are written and re-read from the stage before
the target is overwritten, which also cuts the lineage back to the target
(overwriting a path that the plan still reads would empty it).
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.sinks import path_exists, write_parquet


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the database if missing, at ``location`` when given (otherwise
    under the session's warehouse folder)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{loc}")


def register_table(spark: SparkSession, name: str, location: str, df_schema: DataFrame | None = None,
                   partition_by: Sequence[str] = (), like: str | None = None) -> None:
    """Expose files at ``location`` as an external Parquet table and discover partitions."""
    if like:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} LIKE {like} USING parquet LOCATION '{location}'")
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df_schema.schema.fields)
        part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part} LOCATION '{location}'")
    if partition_by and path_exists(spark, location):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def insert_table(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Append to or replace a table, selecting columns in the table's order."""
    cols = df.sparkSession.table(name).columns
    df.select(*cols).write.insertInto(name, overwrite=overwrite)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions present in ``df``; other partitions are kept."""
    spark = df.sparkSession
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        insert_table(df, name, overwrite=True)
    spark.catalog.refreshTable(name)


def table_detail(spark: SparkSession, name: str, detail: str) -> str | None:
    """One line of a table's description, such as its Location or Provider."""
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if r[0] == detail:
            return r[1]
    return None


def replace_contents(df: DataFrame, name: str, folder: str) -> None:
    """Make ``df`` the whole contents of an unpartitioned table, all at once.

    The rows are written to a new folder under ``folder``, and only then does
    the table's location move there.  A run that stops earlier leaves the table
    as it was, and readers of the old files can finish.  The old files stay.
    """
    spark = df.sparkSession
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"{name} is partitioned; replace its partitions with overwrite_partitions")
    new = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.format(table_detail(spark, name, "Provider") or "parquet").save(new)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new.replace(chr(39), chr(92) + chr(39))}'")
    spark.catalog.refreshTable(name)


def rewrite_table(spark: SparkSession, name: str, transform: Callable[[DataFrame], DataFrame], stage: str,
                  num_files: int | None = None) -> DataFrame:
    """Replace a table with ``transform`` of its own contents, written to a new folder under ``stage``."""
    new = transform(spark.table(name))
    replace_contents(new.repartition(num_files) if num_files else new, name, stage)
    return spark.table(name)


def publish_snapshot(df: DataFrame, current: str, history: str, partition_col: str, stage: str) -> None:
    """Record rows as a history partition, then replace the current table.

    The rows are staged once so both tables receive identical contents; the
    history is written first, so a failure before the current replace leaves
    the current table unchanged and the run can simply be repeated.
    """
    write_parquet(df, stage)
    staged = df.sparkSession.read.parquet(stage)
    overwrite_partitions(staged, history)
    replace_contents(staged.drop(partition_col), current, f"{stage}_current")


def insert_partition(df: DataFrame, name: str, spec: dict[str, str], overwrite: bool = False) -> None:
    """SQL insert of ``df`` into the named partition ``spec`` of table ``name``.

    ``df`` holds the table's non-partition columns; it is exposed as a
    temporary view and inserted with ``INSERT INTO|OVERWRITE ... PARTITION``,
    which touches only that partition.
    """
    spark = df.sparkSession
    view = f"_ledgerline_insert_{abs(hash((name, tuple(sorted(spec.items())))))}"
    cols = [c for c in spark.table(name).columns if c not in spec]
    df.select(*cols).createOrReplaceTempView(view)
    part = ", ".join(f"`{k}` = '{str(v).replace(chr(39), chr(39) * 2)}'" for k, v in spec.items())
    mode = "OVERWRITE" if overwrite else "INTO"
    try:
        spark.sql(f"INSERT {mode} {name} PARTITION ({part}) SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)
