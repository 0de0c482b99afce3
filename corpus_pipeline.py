"""Turns a table of documents into packed sequences for training.

Each stage takes the documents that the stage before it kept and returns them
with the same columns; the last returns the place of every token piece.  Stages
are written as Parquet and read again, so a lost executor costs one stage's
work at most.
"""

import os

from pyspark.sql import functions as F

from tillroll.llm import packing, quality_rules, repeated_passages, secret_scan, similar_texts
from tillroll.llm.jobs import tokenizer_file
from tillroll.llm.storage import stored


def with_length(docs):
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_poor(spark, docs, sf_dir):
    """Without documents that are too short or repetitive, or that rules
    learned from the labelled ones reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def drop_similar(spark, docs, sf_dir):
    """One document, the one with the smallest id, of each group of near
    copies: five-word runs that agree in 80 of 100."""
    return similar_texts.keep_first(docs)


def drop_repeated_passages(spark, docs, sf_dir):
    """Without passages that an earlier document has; documents that hold
    nothing else go."""
    return with_length(repeated_passages.keep_new(docs))


def redact_secrets(spark, docs, sf_dir):
    """With credentials replaced by a mark."""
    return with_length(secret_scan.redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def pack(spark, docs, sf_dir):
    """The place of every token piece in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_similar),
    ("repeated passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark, sf_dir):
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
