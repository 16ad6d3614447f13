"""Cleans a document corpus for language-model training, one step after the other.

Toxic documents go; one document of each group of near duplicates stays; passages that an
earlier document already has are cut; documents that hold benchmark passages go; what is left is
packed into training sequences.  Each step reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import contaminated, find_benchmark_passages
from ledgerloom.llm.packing import default_tokenizer, pack_documents
from ledgerloom.llm.repeated_text import remove_repeated_passages
from ledgerloom.llm.scratch import stored
from ledgerloom.llm.simhash import without_near_duplicates
from ledgerloom.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_toxicity(docs, labels).where("not toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link."""
    return without_near_duplicates(docs, shingle=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages an earlier one has; those with nothing left go."""
    cut = remove_repeated_passages(docs, as_text=True).where((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0))
    return cut.withColumnRenamed("kept", "text").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty lies in a benchmark passage."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_benchmark_passages(docs, items).where(~contaminated()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
