"""The operators applied to the tables of one folder, each with its production settings.

Every job is a function of (spark, root) that reads ``<root>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (language, license_scan, line_dedup, packing, phrases, quality, ranked_search, sharding, simhash,
                            source_mix, token_files, url_reputation, vector_join)
from ledgerline.session import table


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each document names a license, and which license notices it holds."""
    return license_scan.scan_licenses(table(spark, root, "documents"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to binary files, read them back, and sum up each document's ids."""
    docs = table(spark, root, "documents")
    return token_files.read_token_digests(token_files.write_tokens(docs, token_files.token_folder(docs)))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training mix takes, so that sources meet their weights."""
    return source_mix.mix_sources(table(spark, root, "documents"), weights=(5, 2, 1), most_epochs=3)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens placed in as few sequences of 2048 tokens as possible."""
    return packing.pack_documents(table(spark, root, "documents"), capacity=2048)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page again, by rules and by its host's record of good pages.

    A url's path names the document that the page became (``/en/123.html``),
    and labels of that document judge the page: bad if of low quality or toxic.
    """
    pages = table(spark, root, "pages")
    number = F.regexp_extract(url_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    made = pages.select("page_id", number.try_cast("long").alias("doc_id"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = table(spark, root, "labels").groupBy("doc_id").agg(F.max(bad).alias("is_bad"))
    return url_reputation.judge_urls(pages, made.join(labels, "doc_id").select("page_id", "is_bad"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document when lines that ten or more documents share are gone."""
    found = line_dedup.drop_common_lines(table(spark, root, "documents").select("doc_id", "text"), min_docs=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality counts, and whether rules and the trained score keep it."""
    docs = table(spark, root, "documents")
    return quality.judge_quality(docs, quality.train_quality(docs, table(spark, root, "labels")))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of documents, by id, that the language model never sees in training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a model trained on the documents that aren't held out."""
    docs = table(spark, root, "documents")
    model = language.train_languages(docs.where(~held_out()))
    found = language.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's links at a cosine of 0.9, its group, and whether it stands for the group."""
    found = vector_join.near_vectors(table(spark, root, "embeddings"), least=0.9)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that best match each benchmark item, to see which of them the corpus gives away."""
    return ranked_search.search_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), top=50)


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return phrases.collocations(table(spark, root, "documents"), least=30, top=2000)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal bytes, each of a few sources, languages and sizes."""
    found = sharding.kd_shards(table(spark, root, "documents"), dimensions=("source", "lang", "size"), shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
