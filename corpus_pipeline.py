"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Every stage takes (spark, docs, root) and returns what it keeps of ``docs``, which has the columns
of the documents table; ``root`` is the folder of the tables. The last stage returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.byte_pairs import encode_texts
from tarmac.llm.decontamination import contaminated
from tarmac.llm.lines import drop_repeated_lines
from tarmac.llm.quality import score_documents
from tarmac.llm.simhash import near_duplicates
from tarmac.llm.tables import read_table, stored, work_folder


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(score_documents(spark, docs, root)(F.col("text")) >= 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that nearly equal an earlier line; their length is counted anew."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near copies; of repeated rows one stays, as do rows without an id."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    later = groups.where("id <> component_id").select(F.col("id").alias("doc_id")).distinct()
    named = docs.where("doc_id is not null").join(later, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark question, not even one with other names and numbers."""
    found = contaminated(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, the token ids of the text, and the byte at which each token begins."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, rank_file).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each writes a table that the next one reads."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
