"""Landing folders of delimited text files: work out column types and load every file into a typed table.

Files come without a description.  Those with the same header line belong to
one table.  One pass over all lines counts, for each header and position, which
values read as integers, numbers and dates; the narrowest type that fits all
values becomes the column's type.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import split_pieces
from ledgerline.session import broadcast_if_small, materialize, run_folder
from ledgerline.sources.sinks import remove_own_folder
from ledgerline.sources.tables import insert_table, register_table

PIPE = "|"
INTEGER = r"^(0|-?[1-9][0-9]*)$"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, header, line) for each data line below ``folder``, and one row with a NULL line per file.

    Spaces and carriage returns at a line's end don't count.  A file's header is
    its first line; data lines are the others that are neither empty nor equal to
    it.  Large files are read in several splits; the header is found in the first.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    lines = raw.select(F.col("_metadata.file_path").alias("file_name"), F.regexp_replace("value", r"[ \r]+$", "").alias("line"),
                       (F.col("_metadata.file_block_start") == 0).alias("begins"), F.monotonically_increasing_id().alias("at"))
    headers = materialize(lines.filter("begins").groupBy("file_name").agg(F.min_by("line", "at").alias("header")))
    data = (lines.join(broadcast_if_small(headers), "file_name").filter((F.col("line") != "") & (F.col("line") != F.col("header")))
            .select("file_name", "header", "line"))
    return data.unionByName(headers.withColumn("line", F.lit(None).cast("string")))


def is_integer(v: Column) -> Column:
    """Whether the text is a 64-bit integer as it would be written out again."""
    return v.rlike(INTEGER) & v.try_cast("bigint").isNotNull()


def is_number(v: Column) -> Column:
    """Whether the text is such an integer, or -0, with or without decimals."""
    return v.rlike(NUMBER) & F.substring_index(v, ".", 1).try_cast("bigint").isNotNull()


def is_iso_date(v: Column) -> Column:
    return v.rlike(ISO_DATE) & v.try_cast("date").isNotNull()


def profile_columns(lines: DataFrame) -> DataFrame:
    """What the values of each header's columns look like, and the type that fits them all.

    ``lines`` is the result of ``read_landing_lines``.  Missing fields count as
    empty, extra ones are ignored.  Columns without a value are strings.
    """
    names = split_pieces("header", PIPE)
    fields = split_pieces("line", PIPE)
    per_header = lines.groupBy("header").agg(F.count_if(F.col("line").isNull()).alias("files"), F.count("line").alias("data_lines"))
    columns = per_header.select("header", "files", "data_lines", F.posexplode(names).alias("at", "column_name"))
    cells = lines.filter(F.col("line").isNotNull()).select("header", F.posexplode(F.slice(fields, F.lit(1), F.size(names))).alias("at", "v"))
    v = F.col("v")
    filled = cells.filter(v != "").groupBy("header", "at").agg(
        F.count("*").alias("filled"), F.count_if(is_integer(v)).alias("integers"), F.count_if(is_number(v)).alias("numbers"),
        F.count_if(is_iso_date(v)).alias("dates"))
    out = columns.join(filled, ["header", "at"], "left").fillna(0, ["filled", "integers", "numbers", "dates"])
    all_are = lambda kind: (F.col("filled") > 0) & (F.col(kind) == F.col("filled"))
    data_type = (F.when(all_are("integers"), "bigint").when(all_are("numbers"), "double").when(all_are("dates"), "date")
                 .otherwise("string"))
    return out.select("header", (F.col("at") + 1).alias("position"), "column_name", "files", "data_lines", "filled",
                      "integers", "numbers", "dates", data_type.alias("data_type"))


def landing_table(header: str) -> str:
    """The name of the table for files with this header."""
    return f"landing_{hashlib.md5(header.encode()).hexdigest()[:12]}"


def _unique(names: list[str]) -> list[str]:
    """Column names as given; empty ones are numbered, and repeated ones get their position behind them."""
    out: list[str] = []
    for i, name in enumerate(names, 1):
        name = name or f"column_{i}"
        while name.lower() in {x.lower() for x in out}:
            name = f"{name}_{i}"
        out.append(name)
    return out


def load_landing_folder(spark: SparkSession, folder: str, database: str, warehouse: str) -> DataFrame:
    """Load every file below ``folder`` into one new table per header; returns the columns' profile.

    Tables are named by ``landing_table`` and lie in ``warehouse``; empty fields
    are NULL, and the last column, ``source_file``, keeps each row's file.  Lines
    are read once and staged by header, so that each table reads only its own.
    """
    lines = read_landing_lines(spark, folder)
    stage = run_folder(spark, "landing")
    lines.withColumn("table_name", F.md5("header")).write.partitionBy("table_name").parquet(stage)
    staged = spark.read.parquet(stage)
    found = materialize(profile_columns(staged))
    columns: dict[str, list] = {}
    for row in found.select("header", "position", "column_name", "data_type").orderBy("header", "position").collect():
        columns.setdefault(row["header"], []).append(row)
    fields = split_pieces("line", PIPE)
    for header, own in columns.items():
        names = _unique([c["column_name"] for c in own] + ["source_file"])
        values = [F.nullif(F.get(fields, i), F.lit("")).cast(c["data_type"]).alias(n) for i, (c, n) in enumerate(zip(own, names))]
        key = hashlib.md5(header.encode()).hexdigest()
        rows = staged.filter((F.col("table_name") == key) & F.col("line").isNotNull()).select(*values, F.col("file_name").alias(names[-1]))
        name = f"`{database}`.`{landing_table(header)}`"
        register_table(spark, name, f"{warehouse.rstrip('/')}/{landing_table(header)}", df_schema=rows)
        insert_table(rows, name, overwrite=True)
    remove_own_folder(spark, stage)
    return found


TYPED_COLUMNS_SQL = r"""
WITH clean AS (SELECT file_name, line_number, regexp_replace(line, '[ \r]+$', '') AS line FROM feed_lines),
h AS (SELECT file_name, line AS header FROM clean WHERE line_number = 1),
d AS (SELECT h.header, string_split(c.line, '|') AS p FROM clean c JOIN h USING (file_name)
      WHERE c.line_number > 1 AND c.line <> '' AND c.line <> h.header),
c AS (SELECT header, files, unnest(range(1, len(string_split(header, '|')) + 1)) AS position
      FROM (SELECT header, count(*) AS files FROM h GROUP BY 1)),
n AS (SELECT header, count(*) AS data_lines FROM d GROUP BY 1),
v AS (SELECT c.header, c.position, coalesce(p[c.position], '') AS v FROM c JOIN d ON d.header = c.header),
t AS (SELECT header, position, count(*) AS filled,
             count(*) FILTER (WHERE regexp_full_match(v, '0|-?[1-9][0-9]*') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS integers,
             count(*) FILTER (WHERE regexp_full_match(v, '-?(0|[1-9][0-9]*)(\.[0-9]+)?')
                                AND TRY_CAST(string_split(v, '.')[1] AS BIGINT) IS NOT NULL) AS numbers,
             count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL) AS dates
      FROM v WHERE v <> '' GROUP BY 1, 2)
SELECT c.header, CAST(c.position AS INTEGER) AS position, string_split(c.header, '|')[c.position] AS column_name, files,
       coalesce(data_lines, 0) AS data_lines, coalesce(filled, 0) AS filled, coalesce(integers, 0) AS integers,
       coalesce(numbers, 0) AS numbers, coalesce(dates, 0) AS dates,
       CASE WHEN integers = filled THEN 'bigint' WHEN numbers = filled THEN 'double' WHEN dates = filled THEN 'date' ELSE 'string' END AS data_type
FROM c LEFT JOIN n USING (header) LEFT JOIN t ON t.header = c.header AND t.position = c.position"""
