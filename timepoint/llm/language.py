"""Document-level language identification with a byte-level convolutional network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from timepoint.llm.byte_network import WINDOW_BYTES, ByteNetwork

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_EXCERPTS_PER_ROW = 4


@dataclass(frozen=True)
class LanguageModel:
    """A classifier network and the language label for each of its output classes."""

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 4000,
    num_filters: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, with ``num_filters`` per kernel width.

    Training samples at most ``sample_rows`` distinct texts, with an equal quota per language, and
    four windows at arbitrary offsets in each. Both are sampled by text hash, so the model is
    independent of row order and partitioning. Rows with no label or no letters are ignored; if
    no rows remain, the model is empty.
    """
    sample_key = (shiftrightunsigned(xxhash64(lit(seed), "text"), 11) / 2**53).alias(
        "draw"
    )
    valid_docs = labelled_docs.select("lang", "text", sample_key).filter(
        col("lang").isNotNull() & _has_letter()
    )
    language_stats = valid_docs.groupBy("lang").agg(
        approx_count_distinct("draw"), F.min("draw")
    )
    languages = language_stats.limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, sample_rows)} languages"
        )
    if not languages:
        return LanguageModel([], None)
    quota = sample_rows // len(languages)
    cutoffs = {
        lang: min_key + 2 * quota / num_texts for lang, num_texts, min_key in languages
    }
    sample = _sample_training_data(valid_docs, cutoffs, quota)
    sample = sample.toArrow().sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    labels = sample["lang"].combine_chunks().dictionary_encode()
    excerpts = sample["excerpt"].combine_chunks()
    network = ByteNetwork.train(
        excerpts, labels.indices.to_numpy(), num_filters, steps, seed
    )
    return LanguageModel(labels.dictionary.to_pylist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, predicted from the full ``text`` only.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    is empty. Ties are broken by language name, ascending. All rows are preserved, including
    duplicates, and only existing columns with these two names are replaced. Requires no shuffle.
    """
    language, score = lit(UNDETERMINED), lit(0.0)
    if model.network:
        prediction = _predict_language(model)
        language = when(_has_letter(), prediction["language"]).otherwise(language)
        score = when(_has_letter(), prediction["score"]).otherwise(score)
    return docs.withColumns({"lang_pred": language, "score": score})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose ``text`` contains a letter and has a language score >= ``min_score``.

    An empty model cannot score texts, so it keeps every text that contains a letter.
    """
    valid_docs = docs.filter(_has_letter())
    return (
        valid_docs.filter(_predict_language(model)["score"] >= min_score)
        if model.network
        else valid_docs
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("language STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        probs = model.network.probabilities(texts)
        language = pa.array(model.languages).take(np.argmax(probs, axis=1))
        return pa.StructArray.from_arrays(
            [language, probs.max(axis=1)], ["language", "score"]
        )

    return predict("text")


def _sample_training_data(
    docs: DataFrame, cutoffs: dict[str, float], quota: int
) -> DataFrame:
    """Sample excerpts of the ``quota`` lowest-``draw`` texts within each language's cutoff."""
    text_bytes = col("text").cast("binary")
    num_offsets = greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1))
    excerpts = [
        substring(
            text_bytes, pmod(F.hash("draw", lit(i)), num_offsets) + 1, WINDOW_BYTES
        )
        for i in range(_EXCERPTS_PER_ROW)
    ]
    cutoff = map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))[
        col("lang")
    ]
    return (
        docs.filter(col("draw") <= cutoff)
        .select("lang", "draw", array(excerpts).alias("excerpts"))
        .distinct()
        .withColumn(
            "nth", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("nth") <= quota)
        .select("lang", explode("excerpts").alias("excerpt"))
    )
