"""Skew-resistant DataFrame transformations shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    substring,
    to_json,
    translate,
    xxhash64,
    zip_with,
)

from timepoint.execution import materialize, shuffle_partitions
from timepoint.operators.keys import flag_possible

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 2**20
# Salt buckets are hash-partitioned across tasks. With fewer buckets, a few collisions cause skew.
_MIN_SALT_BUCKETS = 32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def merge_spans(spans: Column) -> Column:
    """Sort an array of ``start``/``end`` structs and merge overlapping or adjacent spans.

    With starts and ends sorted separately, gaps are exactly where a start exceeds the previous end.
    """
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    gaps = zip_with(array_prepend(ends, -1), array_append(starts, 2**31 - 1), _span)
    gaps = F.filter(gaps, lambda gap: gap["start"] < gap["end"])
    merged = zip_with(array_prepend(gaps["end"], -1), gaps["start"], _span)
    return F.filter(merged, lambda span: span["start"] < span["end"])


def extract_outside_spans(value: Column, spans: Column) -> Column:
    """Return the segments of a string or binary value outside the spans from ``merge_spans``."""
    return zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(value)),
        lambda start, end: substring(value, start + 1, end - start),
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def with_bloom_filter_flag(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``may_match``, which is true for every row whose integer ``key`` is in ``keys_df``.

    Uses a size-limited, single-hash Bloom filter so most non-matching rows can skip a shuffle.
    The false positive rate rises as the key count grows into the tens of millions.
    """
    return flag_possible(rows, keys_df, key, _SIEVE_WORDS)


def prefiltered_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join wide ``rows`` to a materialized table with few matches, shuffling only candidate rows.

    The join key must be an integer, and ``how`` must be left, left_semi or left_anti. The result
    is exact regardless of the size of ``lookup_df``.
    """
    flagged = with_bloom_filter_flag(
        rows.select(key, struct("*").alias("_row")), lookup_df, key
    )
    joined = flagged.filter("may_match").select("_row.*").join(lookup_df, key, how)
    if how == "left_semi":
        return joined
    unmatched = flagged.filter("NOT may_match").select("_row.*")
    return unmatched.unionByName(joined, allowMissingColumns=True)


def get_unique_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``doc_id``, for operators that require unique document ids.

    Null text is treated as empty, and rows with a null id are dropped. Rows that share an id are
    deduplicated by taking the maximum text. All other columns are ignored.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    duplicate_ids = _find_duplicate_ids(texts)
    if duplicate_ids.isEmpty():
        return texts
    duplicate_groups = prefiltered_join(
        texts, duplicate_ids, "doc_id", "left_semi"
    ).groupBy("doc_id")
    return prefiltered_join(texts, duplicate_ids, "doc_id", "left_anti").unionByName(
        duplicate_groups.agg(F.max("text").alias("text"))
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the full row for each ``get_unique_texts_by_id`` document not in ``excluded_ids``."""
    docs = docs.filter("doc_id IS NOT NULL")
    excluded_ids = materialize(excluded_ids.select("doc_id"))
    duplicate_ids = _find_duplicate_ids(docs)
    unique_docs = prefiltered_join(
        docs, excluded_ids.unionByName(duplicate_ids), "doc_id", "left_anti"
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    deduped = (
        prefiltered_join(docs, duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(struct("*"), struct("text", row_hash())).alias("row"))
    )
    return unique_docs.unionByName(
        deduped.join(excluded_ids, "doc_id", "left_anti").select("row.*")
    )


def row_hash() -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tie-breaker."""
    return xxhash64(to_json(struct("*")))


def _find_duplicate_ids(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )


def with_group_min_id(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``head_id``, the minimum ``doc_id`` among rows with the same keys, and ``group_size``.

    Groups are salted to avoid skew, so the window only sees one pre-aggregated row per salt
    bucket. The keys must not be null, and ``rows`` is scanned twice.
    """
    rows = _with_salt(rows)
    group_window = Window.partitionBy(*keys)
    group_stats = rows.groupBy(*keys, "_lane").agg(
        F.min(F.min("doc_id")).over(group_window).alias("head_id"),
        F.sum(count("*")).over(group_window).alias("group_size"),
    )
    return rows.join(group_stats, [*keys, "_lane"]).drop("_lane")


def with_preceding_weight(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    weight: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add column ``name``: the running sum of ``weight`` per group, excluding the current row.

    Rows are ordered by salt bucket and then by ``order``, so a group of any size can be processed
    in parallel. The keys must not be null, and ``rows`` is scanned twice.
    """
    rows = _with_salt(rows)
    bucket_cumsum = F.sum(F.sum(weight)).over(
        Window.partitionBy(*keys).orderBy("_lane")
    )
    bucket_offsets = rows.groupBy(*keys, "_lane").agg(
        (bucket_cumsum - F.sum(weight)).alias(name)
    )
    window = Window.partitionBy(*keys, "_lane").orderBy(*order)
    row_cumsum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = rows.join(bucket_offsets, [*keys, "_lane"])
    return joined.withColumn(name, col(name) + row_cumsum - weight).drop("_lane")


def _with_salt(rows: DataFrame) -> DataFrame:
    num_buckets = max(_MIN_SALT_BUCKETS, shuffle_partitions(rows.sparkSession))
    return rows.withColumn("_lane", pmod(xxhash64("doc_id"), lit(num_buckets)))
