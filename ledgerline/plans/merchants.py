"""Merchant master cleaning, search, pseudonymisation and numbering."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import text as T
from ledgerline.functions.numeric import is_int32_text
from ledgerline.operators.windows import global_row_index
from ledgerline.session import run_folder, table
from ledgerline.sources.sinks import write_delimited

BLANK_TO_NULL_COLUMNS = ["merchant_name", "physical_address_2", "physical_state"]
NULL_TO_BLANK_COLUMNS = ["parent_company_name", "physical_address_2", "physical_zip"]
DEFAULT_SALT = "ledgerline-share-2027"
DEFAULT_SEARCH = "Mart"
DEFAULT_BATCH_SIZE = 100_000
FLAG_CATEGORIES = ["5411", "5541", "5812", "5912"]


def _master(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "merchant_master")


def blank_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """'' becomes NULL in ``cols``; whitespace-only text is left alone."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def null_to_blank(df: DataFrame, cols: list[str]) -> DataFrame:
    """NULL becomes '' in ``cols``."""
    return df.na.fill("", cols)


def master_blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Empty strings to NULL in chosen master columns, without trimming."""
    return blank_to_null(_master(spark, root).select("merchant_id", *BLANK_TO_NULL_COLUMNS), BLANK_TO_NULL_COLUMNS)


def master_null_to_blank(spark: SparkSession, root: str) -> DataFrame:
    """NULL to empty strings in chosen master columns, ready for delimited export."""
    return null_to_blank(_master(spark, root).select("merchant_id", *NULL_TO_BLANK_COLUMNS), NULL_TO_BLANK_COLUMNS)


def plain_column_names(df: DataFrame) -> DataFrame:
    """``df`` with only A-Z, a-z, 0-9 and '$' left in its column names; fails if two would be the same."""
    names = [re.sub(r"[^A-Za-z0-9$]", "", c) for c in df.columns]
    twice = sorted({c for c in names if [n.lower() for n in names].count(c.lower()) > 1})
    if twice or "" in names:
        raise ValueError(f"columns without a name of their own: {', '.join(twice) or 'one has no plain characters'}")
    return df.toDF(*names)


def flag_categories(master: DataFrame, txns: DataFrame, categories: list[str] = FLAG_CATEGORIES) -> DataFrame:
    """Merchants with one more column per category: the category if they trade under it, otherwise ''."""
    code = F.trim("mcc")
    traded = txns.filter(code.isin(categories)).groupBy("merchant_id").agg(F.collect_set(code).alias("_traded"))
    flag = lambda c: F.when(F.array_contains("_traded", c), c).otherwise("").alias(f"mcc {c}")
    return master.join(traded, "merchant_id", "left").select(*[F.col(f"`{c}`") for c in master.columns], *map(flag, categories))


def category_flag_export(spark: SparkSession, root: str, folder: str | None = None, categories: list[str] = FLAG_CATEGORIES) -> DataFrame:
    """The merchant master with one flag column per category and plain column names, also written as delimited text."""
    out = plain_column_names(flag_categories(_master(spark, root), table(spark, root, "daily_txns"), categories))
    write_delimited(out, folder or f"{run_folder(spark, 'category_flag_export')}/merchants", header=True, mode="errorifexists")
    return out


def state_code_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Two-letter state or territory code per merchant; invalid text gives NULL."""
    return _master(spark, root).select("merchant_id", T.state_code("physical_state").alias("state_code"))


def numeric_zip_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants whose trimmed ZIP text is a signed integer fitting 32 bits."""
    zip_ = F.regexp_replace(F.col("physical_zip"), r"^\s+|\s+$", "")
    return _master(spark, root).filter(is_int32_text(zip_)).select("merchant_id", "physical_zip")


def special_char_names(spark: SparkSession, root: str) -> DataFrame:
    """Merchants whose name holds a character other than ASCII letters, digits, space."""
    return _master(spark, root).filter(T.has_special("merchant_name")).select("merchant_id", "merchant_name")


def store_number_extract(spark: SparkSession, root: str) -> DataFrame:
    """The first digit run in each merchant name (a chain's store number)."""
    return _master(spark, root).select("merchant_id", T.first_digit_run("merchant_name").alias("store_number"))


def clean_merchant_names(spark: SparkSession, root: str) -> DataFrame:
    """Name with special characters stripped, with whitespace collapsed, and trimmed upper case."""
    n = F.col("merchant_name")
    return _master(spark, root).select(
        "merchant_id", T.strip_special(n).alias("name_alnum"), T.collapse_spaces(n).alias("name_collapsed"),
        T.normalize_text(n, "upper", trim=True).alias("name_upper"))


def salted_merchant_hash(spark: SparkSession, root: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Salted SHA-256 of each merchant id, for sharing without the raw id."""
    return _master(spark, root).select("merchant_id", T.salted_hash("merchant_id", salt).alias("hashed_id"))


def search_names(master: DataFrame, contains: str, prefix: str | None = None, min_len: int | None = None) -> DataFrame:
    """Merchants whose name contains ``contains`` (and starts with ``prefix``,
    and is at least ``min_len`` long), projected to id and address columns."""
    n = F.col("merchant_name")
    cond = n.contains(contains)
    if prefix is not None:
        cond = cond & n.startswith(prefix)
    if min_len is not None:
        cond = cond & (F.length(n) >= min_len)
    cols = [c for c in master.columns if "physical" in c]
    return master.filter(cond).select("merchant_id", *cols)


def merchant_name_search(spark: SparkSession, root: str, contains: str = DEFAULT_SEARCH,
                         prefix: str | None = None, min_len: int | None = None) -> DataFrame:
    """Name search returning only the address columns."""
    return search_names(_master(spark, root), contains, prefix, min_len)


def merchant_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free global index of merchants in merchant_id order."""
    return global_row_index(_master(spark, root).select("merchant_id"), ["merchant_id"])


def merchant_batches(spark: SparkSession, root: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Consecutive fixed-size batches of merchants in merchant_id order."""
    idx = merchant_row_index(spark, root)
    return idx.select("merchant_id", F.floor((F.col("row_index") - 1) / size).cast("bigint").alias("batch"))


def standardized_addresses(spark: SparkSession, root: str, whole_words: bool = False) -> DataFrame:
    """Lower-case street address with the street, suffix and compass abbreviations."""
    return _master(spark, root).select(
        "merchant_id", T.standard_address("physical_address_1", whole_words).alias("std_address"))


def requester_name_split(spark: SparkSession, root: str) -> DataFrame:
    """First and last name of each load requester; 'full' or 'single' format."""
    r = table(spark, root, "load_requests")
    parts = F.split(F.col("emp_name"), " ", -1)
    return r.select(
        "req_id",
        F.get(parts, 0).alias("first_name"),
        F.get(parts, F.size(parts) - 1).alias("last_name"),
        F.when(F.col("emp_name").isNotNull(),
               F.when(F.size(parts) >= 2, F.lit("full")).otherwise(F.lit("single"))).alias("name_format"),
    )


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), for tests

MASTER_BLANK_TO_NULL_SQL = ("SELECT merchant_id, " + ", ".join(f"nullif({c}, '') AS {c}" for c in BLANK_TO_NULL_COLUMNS)
                            + " FROM merchant_master")
MASTER_NULL_TO_BLANK_SQL = ("SELECT merchant_id, " + ", ".join(f"coalesce({c}, '') AS {c}" for c in NULL_TO_BLANK_COLUMNS)
                            + " FROM merchant_master")
STATE_CODE_NORMALIZE_SQL = (
    "SELECT merchant_id, CASE "
    + " ".join(f"WHEN upper(physical_state) = '{k}' THEN '{v}'" for k, v in T.STATE_CODES.items())
    + " WHEN upper(physical_state) IN (" + ", ".join(f"'{v}'" for v in sorted(set(T.STATE_CODES.values())))
    + ") THEN upper(physical_state) END AS state_code FROM merchant_master")
NUMERIC_ZIP_MERCHANTS_SQL = r"""
SELECT merchant_id, physical_zip FROM merchant_master
WHERE regexp_full_match(regexp_replace(physical_zip, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
  AND TRY_CAST(regexp_replace(physical_zip, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL"""
SPECIAL_CHAR_NAMES_SQL = "SELECT merchant_id, merchant_name FROM merchant_master WHERE regexp_matches(merchant_name, '[^A-Za-z0-9 ]')"
STORE_NUMBER_EXTRACT_SQL = "SELECT merchant_id, regexp_extract(merchant_name, '([0-9]+)', 1) AS store_number FROM merchant_master"
CLEAN_MERCHANT_NAMES_SQL = r"""
SELECT merchant_id, regexp_replace(merchant_name, '[^A-Za-z0-9 ]', '', 'g') AS name_alnum,
       regexp_replace(merchant_name, '\s+', ' ', 'g') AS name_collapsed,
       upper(trim(merchant_name, ' ')) AS name_upper
FROM merchant_master"""
SALTED_MERCHANT_HASH_SQL = f"SELECT merchant_id, sha256(CAST(merchant_id AS VARCHAR) || '{DEFAULT_SALT}') AS hashed_id FROM merchant_master"
MERCHANT_NAME_SEARCH_SQL = (f"SELECT merchant_id, physical_address_1, physical_address_2, physical_city, physical_state, "
                            f"physical_zip FROM merchant_master WHERE contains(merchant_name, '{DEFAULT_SEARCH}')")
MERCHANT_ROW_INDEX_SQL = "SELECT merchant_id, row_number() OVER (ORDER BY merchant_id) AS row_index FROM merchant_master"
MERCHANT_BATCHES_SQL = (f"SELECT merchant_id, CAST(floor((row_number() OVER (ORDER BY merchant_id) - 1) / {DEFAULT_BATCH_SIZE}) "
                        f"AS BIGINT) AS batch FROM merchant_master")


def _address_sql(expr: str) -> str:
    out = expr
    for find, repl in T.STREET_TERMS + T.COMPASS_TERMS:
        out = f"replace({out}, '{find}', '{repl}')"
    return out


STANDARDIZED_ADDRESSES_SQL = (f"SELECT merchant_id, {_address_sql("(lower(physical_address_1) || ' ')")} "
                              f"AS std_address FROM merchant_master")
REQUESTER_NAME_SPLIT_SQL = """
SELECT req_id, string_split(emp_name, ' ')[1] AS first_name, string_split(emp_name, ' ')[-1] AS last_name,
       CASE WHEN emp_name IS NULL THEN NULL WHEN len(string_split(emp_name, ' ')) >= 2 THEN 'full' ELSE 'single' END AS name_format
FROM load_requests"""

_FLAGS = ", ".join(f"CASE WHEN merchant_id IN (SELECT merchant_id FROM daily_txns WHERE trim(mcc, ' ') = '{c}') THEN '{c}' ELSE '' END AS mcc{c}"
                   for c in FLAG_CATEGORIES)
CATEGORY_FLAG_EXPORT_SQL = f"""
SELECT merchant_id AS merchantid, parent_company_name AS parentcompanyname, merchant_name AS merchantname, physical_address_1 AS physicaladdress1,
       physical_address_2 AS physicaladdress2, physical_city AS physicalcity, physical_state AS physicalstate, physical_zip AS physicalzip,
       customer_status AS customerstatus, open_date AS opendate, updated_ts AS updatedts, {_FLAGS} FROM merchant_master"""
