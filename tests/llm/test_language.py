"""Tests for language identification: held-out accuracy, gradients and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_column, collect_rows
from tests.llm import made_up
from timepoint.llm import queries
from timepoint.llm.byte_network import WINDOW_BYTES, ByteNetwork
from timepoint.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": ["ka", "mi", "to"],
    "bb": ["ko", "ma", "ti"],
    "cc": ["жа", "ми", "то"],
}


def generate_sentence(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def make_labelled_documents(spark):
    labels = [*SYLLABLES] * 30 + [None, "aa", "dd"]
    texts = [
        generate_sentence(lang, 40, seed) for seed, lang in enumerate(labels[:-3])
    ] + ["x", None, "1"]
    table = made_up.table(enumerate(texts)).append_column("lang", pa.array(labels))
    return made_up.make_df_with_extra_columns(spark, table)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_documents(spark), sample_rows=30, steps=80)


def test_predicts_language_of_held_out_documents(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    labels = dict(zip(docs["doc_id"], docs["lang"], strict=True))
    predictions = collect_rows(queries.language_id(spark, sample))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    for doc_id, held_out, _, score in predictions:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_held_out, lang, _ in predictions
                if is_held_out
            ]
        )
        > 0.97
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    parameters = [
        rng.normal(size=shape) for shape in ((2, 256, 2), (3, 256, 2), 4, (4, 3), 3)
    ]
    network = ByteNetwork(parameters[:2], *parameters[2:])
    windows = rng.integers(4, size=(WINDOW_BYTES, 5))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        logits = (
            network._pool(network._convolve(windows)) @ network.weights + network.biases
        )
        return np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(5), labels]
        )

    for parameter, gradient in zip(
        parameters, network._gradients(windows, labels), strict=True
    ):
        base_loss = compute_loss()
        delta = rng.normal(size=parameter.shape) * 1e-7
        parameter += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_predicts_from_full_text_and_marks_text_without_letters_undetermined(
    spark, model
):
    mixed_text = generate_sentence("aa", 2000) + " " + generate_sentence("bb", 20_000)
    expected = [(None, "und"), ("", "und"), ("12 ?! 😀", "und"), (mixed_text, "bb")]
    expected += [(generate_sentence(lang, 4, seed=999), lang) for lang in SYLLABLES] * 2
    docs = made_up.make_documents(spark, [(None, text) for text, _ in expected])
    docs = docs.withColumn("score", docs["text"])

    predictions_df = identify_languages(docs, model)

    assert predictions_df.columns == [*docs.columns, "lang_pred"]
    predictions = collect_rows(predictions_df, "text", "lang_pred", "score")
    assert sorted((row[:2] for row in predictions), key=str) == sorted(
        expected, key=str
    )
    assert all((score == 0) == (lang == "und") for _, lang, score in predictions)
    assert filter_by_language_score(docs, model).columns == docs.columns
    assert filter_by_language_score(docs, model).count() == 7
    assert filter_by_language_score(docs, model, min_score=1.1).count() == 0


def test_model_is_independent_of_partitioning_and_duplicates(spark, model):
    docs = make_labelled_documents(spark)
    retrained_model = fit_language_model(
        docs.union(docs).repartition(5), sample_rows=30, steps=80
    )
    assert retrained_model.languages == model.languages == list(SYLLABLES)
    assert np.array_equal(retrained_model.network.weights, model.network.weights)


def test_model_without_labels_predicts_undetermined_and_keeps_text_with_letters(
    spark, model
):
    docs = make_labelled_documents(spark)
    untrained_model = fit_language_model(docs.limit(0))
    assert set(
        collect_column(identify_languages(docs, untrained_model), "lang_pred")
    ) == {"und"}
    assert filter_by_language_score(docs, untrained_model).count() == 91
    assert identify_languages(made_up.make_documents(spark, []), model).collect() == []
