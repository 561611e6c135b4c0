"""From raw documents to packed training sequences: quality, duplicates, personal data, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import packing, personal_data, quality, queries, repeats, simhash
from starmart.llm.vocabulary import tokenizer_path
from starmart.sources.sinks import work_folder
from starmart.sources.tables import read_table

#: Passages of over 50 words are cut where the corpus repeats them.
PASSAGE_WORDS = 51


def recounted(docs: DataFrame) -> DataFrame:
    """The documents with n_chars set to their texts' present length."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, queries.SHINGLE_WORDS, queries.MAX_DISTANCE)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occur more than once in the corpus, and counts characters anew."""
    return recounted(repeats.cut_passages(docs, PASSAGE_WORDS))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data, and counts characters anew."""
    return recounted(personal_data.mask_personal_data(docs))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences: each piece's ids and its place."""
    return packing.pack(packing.cut(docs, tokenizer_path("byte_bpe_50k.json"),
                                    queries.SEQUENCE_TOKENS), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each is written in the shared folder and read again."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
