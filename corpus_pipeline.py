"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before it kept and returns a DataFrame, which is
written as Parquet and read again for the next stage.  All but the last return
the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language, line_dedup, packing, simhash, source_mix
from ledgerline.session import run_folder, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents teach.

    Texts without letters go, and those that no language fits better than all others together.
    """
    found = language.predict_languages(docs, language.train_languages(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0.5)).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    found = line_dedup.drop_common_lines(docs, min_docs=10)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints of four-word shingles differ in four bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs, weights=(5, 2, 1), most_epochs=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The places of all documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs, capacity=2048)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; the stages' tables stay in the shared checkpoint folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
