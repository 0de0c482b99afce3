"""Ready-to-run jobs over a data folder: each applies one operator of this
package to a whole table and returns its result, with digests in place of long
texts so that runs can be compared."""

import os

from pyspark.sql import functions as F

from tillroll.llm import (
    lexical_search, license_scan, minimum_slack, packing, page_text, personal_data, pieces, quality_rules,
    repeated_passages, secret_scan, similar_texts, spans, top_k,
)
from tillroll.sources.tables import read_table


def tokenizer_file(name):
    """Path of a tokenizer's vocabulary file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark, folder):
    """The 20 highest inner products of every 20th vector with all others."""
    found = top_k.top_k(read_table(spark, folder, "embeddings"), F.col("key") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def encode_documents(spark, folder):
    """Piece ids of every document, checked by decoding them again."""
    encoded = pieces.encode_texts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_similar_documents(spark, folder):
    """Groups of documents whose 4-word runs agree in 85 of 100."""
    return similar_texts.similar_texts(read_table(spark, folder, "documents"), words=4, percent=85)


def scan_licenses(spark, folder):
    """License phrases and notices in every document."""
    found = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    phrases = F.filter("places", lambda p: p["whole"])
    starts = F.transform(phrases, lambda p: p["first"].cast("long"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id", "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["coverage"])), F.lit(0.0)).alias("score"),
    )


def judge_documents(spark, folder):
    """Quality counts and the learned verdict for every document."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def pack_documents(spark, folder):
    """Every document's token pieces, packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def scan_personal_data(spark, folder):
    """Personal data in every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    base = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id",
        *(spans.count_of("spans", kind).alias(f"n_{kind}") for kind in base),
        F.sha2(spans.span_text(spans.spans_of(F.col("spans"), *base)), 256).alias("base_sha256"),
        spans.span_text("spans").alias("spans"),
    )


def extract_page_text(spark, folder):
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    both = pages.select(F.struct("page_id", "url").alias("page"), "html")
    text = page_text.extract_pages(both, key="page")
    return text.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def scan_secrets(spark, folder):
    """Credentials in every document: counts by kind, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    base = ["assign", "access", "hex"]
    return found.select(
        "doc_id",
        *(spans.count_of("spans", kind).alias(f"n_{kind}") for kind in base),
        F.sha2(spans.span_text(spans.spans_of(F.col("spans"), *base)), 256).alias("base_sha256"),
        spans.span_text("spans").alias("spans"),
    )


def remove_repeated_passages(spark, folder):
    """Every document without 13-word windows that an earlier one has."""
    kept = repeated_passages.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def search_documents(spark, folder):
    """The ten documents that share the most telling words with each
    benchmark item."""
    return lexical_search.search_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def pack_without_padding(spark, folder):
    """Every document's tokens, packed into full sequences of 2048 tokens."""
    return minimum_slack.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
