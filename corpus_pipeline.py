"""From raw documents to packed training sequences, stage by stage.

Every stage takes all documents that the one before kept; all but the last return the columns of
documents. ``run`` writes each stage's result before the next reads it, so a lost executor costs
only the work of its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.language import UNDETERMINED, identified, learn_languages
from runledger.llm.ngram_join import sent_if_small, similar_documents
from runledger.llm.packing import pack_documents
from runledger.llm.source_mix import mix_sources, word_count
from runledger.workspace import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters.

    Where no document is labelled, all texts with letters stay.
    """
    return docs.where(~identified(F.col("text"), learn_languages(docs)).lang.eqNullSafe(UNDETERMINED))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies.

    Texts of five words and more are near copies from a similarity of 0.8 on. Documents without an id are
    in no class and stay, but for exact copies of each other.
    """
    classes = similar_documents(docs, shingle_words=5, percent=80).groupBy("doc_id").agg(
        F.min("component_id").alias("first"), F.count("*").alias("rows")
    )
    later = F.coalesce(F.col("doc_id") != F.col("first"), F.lit(False))
    touched = classes.where(later | (F.col("rows") > 1)).select(F.col("doc_id").alias("_id"), later.alias("_later"))
    marked = docs.join(sent_if_small(materialize(touched, spark, "copies")), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    repeated = marked.where(~F.col("_later")).dropDuplicates(["doc_id", "text"])
    return marked.where(F.col("_later").isNull()).unionByName(repeated).drop("_id", "_later")


def repeat_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks, from not at all to three times.

    The mix ranks rows without their texts. Equal rows get the copies of all of them together.
    """
    row = F.xxhash64(*docs.columns)
    sized = docs.select(F.col("doc_id").alias("_id"), row.alias("_row"), "source", word_count(F.col("text")).alias("size"))
    taken = mix_sources(materialize(sized, spark, "sizes")).groupBy("_id", "_row").agg(
        F.sum("copies").cast("int").alias("_copies"), F.count("*").alias("_rows")
    )
    wanted = sent_if_small(materialize(taken.where("_copies > 0"), spark, "copies"))
    found = docs.withColumn("_key", row).join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_row")))
    once = found.where("_rows = 1").unionByName(found.where("_rows > 1").dropDuplicates(["doc_id", "_key"]))
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("source mix", repeat_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
