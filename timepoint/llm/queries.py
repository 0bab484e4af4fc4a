"""Queries that run the corpus operators on full tables, each taking (spark, data_dir).

The data directory contains ``documents``, ``benchmark``, ``pages`` and ``conversations`` as
Parquet. Texts, ids and spans returned by an operator are reduced to digests for comparing runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from timepoint.execution import create_local_df, materialize
from timepoint.llm.chat import drop_prefix_conversations, render_conversations
from timepoint.llm.decontamination import find_contamination
from timepoint.llm.exact_dedup import find_exact_duplicates
from timepoint.llm.frames import get_unique_texts_by_id, read_corpus_table
from timepoint.llm.jaccard import find_near_duplicate_groups
from timepoint.llm.language import fit_language_model, identify_languages
from timepoint.llm.packing import pack_documents
from timepoint.llm.secret_scan import KNOWN_PATTERNS, find_secrets
from timepoint.llm.sharding import assign_shards, links_within_groups
from timepoint.llm.suffix_dedup import remove_duplicate_substrings
from timepoint.llm.url_filter import apply_url_rules

# Default URL rules as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are prefixes of others, then render ChatML with training spans."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return render_conversations(drop_prefix_conversations(turns))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's secrets, with counts and a digest of those matching known patterns."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(docs, with_names=True).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_PATTERNS
        ),
        sha2(format_spans(filter_secrets(*KNOWN_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def url_filter(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    rows = (
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    )
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_local_df(spark, rows)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, width=3, threshold=0.9)


def balanced_sharding(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    docs = materialize(
        get_unique_texts_by_id(read_corpus_table(spark, data_dir, "documents")).select(
            "doc_id",
            (octet_length("text").cast("bigint") + 8).alias("size"),
            crc32("text").alias("text_crc32"),
            xxhash64("text").alias("text_hash"),
        )
    )
    links = links_within_groups(docs, ["text_hash", "text_crc32"])
    return (
        assign_shards(docs, links, shards)
        .join(docs.select("doc_id", "text_crc32"), "doc_id")
        .selectExpr(
            *("doc_id", "size", "text_crc32", "'bytes' AS law"),
            *("shard", "slot", "INT(NULL) AS grown_shard"),
        )
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    item_ids = array_join(sort_array(col("item_ids").cast("ARRAY<STRING>")), ",")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen substrings of at least 100 bytes."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        *("doc_id", "n_bytes", "n_bytes - octet_length(kept) AS n_removed"),
        *("BIGINT(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"),
    )
