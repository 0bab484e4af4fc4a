"""Tests that winnowing detects shared n-grams at any offset and ignores shorter overlaps."""

from tests.compare import collect_column, collect_rows
from tests.llm import made_up
from timepoint.llm import queries
from timepoint.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_WORDS = [f"q{i}" for i in range(40)]


def make_benchmark(spark, *texts):
    return made_up.make_df_with_extra_columns(
        spark, made_up.table(enumerate(texts), "item_id")
    )


def test_detects_only_overlaps_of_at_least_ten_words(spark):
    overlaps = [
        BENCHMARK_WORDS[start : start + length]
        for length in (9, 10, 11, 30)
        for start in range(31)
    ]
    texts = [
        " ".join(["x"] * (i % 4) + overlap + ["y"] * (i % 3))
        for i, overlap in enumerate(overlaps)
    ]
    result_df = find_contamination(
        made_up.make_documents(spark, enumerate(texts)),
        make_benchmark(spark, "-".join(BENCHMARK_WORDS).upper()),
    )
    assert collect_rows(result_df.orderBy("doc_id"), "spans", "n_hit", "item_ids") == [
        (
            ([{"start": i % 4, "end": i % 4 + len(overlap)}], len(overlap), [0])
            if len(overlap) >= 10
            else ([], 0, [])
        )
        for i, overlap in enumerate(overlaps)
    ]


def test_drop_contaminated_keeps_one_full_row_per_clean_id(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    rows = [
        (1, "clean"),
        (1, "clean"),
        (2, "a"),
        (2, leaked_text),
        (3, leaked_text),
        (3, "z"),
        (4, None),
    ]
    docs = made_up.make_documents(
        spark, [*rows, (None, "clean"), (5, "x " * 100_000 + leaked_text)]
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark, leaked_text))
    assert clean_df.columns == docs.columns
    assert sorted(collect_rows(clean_df, "doc_id", "text")) == [
        (1, "clean"),
        (3, "z"),
        (4, None),
    ]
    assert sorted(
        collect_column(drop_contaminated(docs, make_benchmark(spark)), "doc_id")
    ) == [1, 2, 3, 4, 5]


def test_plan_scans_and_splits_text_once_without_python_udfs(spark, tiny, capsys):
    queries.decontamination(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "NestedLoop"))
    assert plan.count("split(") == plan.count("text:string") == 1
