"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last is a filter that returns input rows unchanged, including any extra columns.
All stages accept empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from timepoint.execution import materialize_result, release
from timepoint.llm.decontamination import drop_contaminated
from timepoint.llm.exact_dedup import drop_exact_duplicates
from timepoint.llm.frames import read_corpus_table
from timepoint.llm.jaccard import drop_near_duplicates
from timepoint.llm.language import fit_language_model, filter_by_language_score
from timepoint.llm.packing import pack_documents


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The filter only looks at the text, so duplicate rows and rows with null ids or labels are kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the lowest id.

    Null text is treated as empty, and null ids sort last.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster linked by Jaccard similarity >= 0.8 on 5-word shingles.

    Texts with no words are kept. Null ids are dropped, and duplicate ids use their maximum text.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Texts with no words are kept. Null ids are dropped, and duplicate ids use their maximum text.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row into 1024-token sequences, returning segments with checksums.

    Null or empty text produces only the separator token.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
