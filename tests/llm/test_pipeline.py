"""Tests that each pipeline stage drops exactly the expected documents."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import collect_column
from tests.llm import made_up
from timepoint.execution import materialize


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(10)
    clean_docs = [made_up.generate_words(rng, 200) for _ in range(30)] + [
        made_up.generate_words(rng, 20_000)
    ]
    benchmark_words = made_up.generate_words(rng, 20)
    expected_drops = {
        "language_id": [(100, None), (101, ""), (102, "1 2 3 ?")],
        "exact_dedup": [
            (110, "\n\t".join(clean_docs[0])),
            (None, " ".join(clean_docs[1])),
        ],
        "near_dedup": [
            (120, " ".join(clean_docs[2][:-5])),
            (121, " ".join(clean_docs[3]).upper()),
        ],
        "decontamination": [
            (130, " ".join(made_up.generate_words(rng, 90) + benchmark_words[5:15]))
        ],
        "packing": [],
    }
    rows = [
        *enumerate(map(" ".join, clean_docs)),
        *(row for stage_rows in expected_drops.values() for row in stage_rows),
    ]
    rows.append(rows[4])
    labels = pa.array([None, *["xx"] * (len(rows) - 1)])
    docs = made_up.make_df_with_extra_columns(
        spark, made_up.table(rows).add_column(0, "lang", labels)
    )
    pq.write_table(
        made_up.table([(0, " ".join(benchmark_words))], "item_id"),
        tmp_path / "benchmark.parquet",
    )

    assert [name for name, _ in corpus_pipeline.STAGES] == list(expected_drops)
    for name, stage in corpus_pipeline.STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        dropped_ids = set(collect_column(previous_docs, "doc_id")) - set(
            collect_column(docs, "doc_id")
        )
        assert dropped_ids == {doc_id for doc_id, _ in expected_drops[name]}
        assert name == "packing" or docs.dtypes == previous_docs.dtypes
    assert docs.filter("start = 0").count() == len(clean_docs)


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
