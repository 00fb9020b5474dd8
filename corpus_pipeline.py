"""From raw documents to training sequences, one stage after the other.

Every stage takes what the one before it kept.  All but the last return rows
with the columns of the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.credentials import mask_secrets
from lakesync.llm.jaccard import similar_documents
from lakesync.llm.language import UNKNOWN, identify_language, train
from lakesync.llm.mixing import draw_mixture
from lakesync.llm.packing import pack
from lakesync.llm.queries import read, tokenizer_ranks
from lakesync.llm.tables import saved

LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that are in a language: texts without letters, and those that fit no known language, go."""
    found = identify_language(docs, train(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the smallest id of each group linked by 80 % of the distinct five-word shingles.

    Rows that repeat an id count as one document.  Rows without an id stay.
    """
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")).select(docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask credentials in the texts and count their characters anew."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to one and a half passes; every document stays at least once."""
    return draw_mixture(docs, max_repeats=1.5, budget=None, whole_rows=True).select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, one row per piece with its token ids."""
    return pack(docs, tokenizer_ranks())


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", balanced_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder and read again."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
