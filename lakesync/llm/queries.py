"""The corpus operators applied to a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.credentials import KNOWN, scan_secrets
from lakesync.llm.jaccard import similar_documents
from lakesync.llm.language import identify_language, train
from lakesync.llm.mixing import draw_mixture
from lakesync.llm.packing import pack
from lakesync.llm.pages import extract_main_text
from lakesync.llm.passages import drop_repeated_passages
from lakesync.llm.phrases import mine_collocations
from lakesync.llm.vectors import near_duplicate_vectors
from lakesync.llm.warc import read_archives, write_archives


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_ranks() -> str:
    """The rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials, as counts per known form and positions."""
    found = scan_secrets(read(spark, base_dir, "documents").select("doc_id", "text"))
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secret_spans", lambda s: s["rank"] < len(KNOWN))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind, *_ in KNOWN),
        F.sha2(text(known), 256).alias("base_sha256"), text(F.col("secret_spans")).alias("spans"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece with a checksum of its ids."""
    pieces = pack(read(spark, base_dir, "documents"), tokenizer_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn so that small sources count more: 95 % of an even mixture's entropy, 4 passes at most."""
    return draw_mixture(read(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; two thirds of the labelled ones, by a checksum of the id, may train the model."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predicted = identify_language(docs, train(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents linked by sharing 90 % of their distinct three-word shingles."""
    return similar_documents(read(spark, base_dir, "documents"), width=3, percent=90)


def text_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left when passages of 13 or more words stay only where they came first."""
    kept = drop_repeated_passages(read(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, one row per record."""
    records = read_archives(write_archives(read(spark, base_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_main_text(read(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of 0.98 or more."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose parts stick together most."""
    return mine_collocations(read(spark, base_dir, "documents"))
