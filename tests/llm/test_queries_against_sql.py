"""Tests that the corpus queries exactly match their brute-force reference SQL."""

from collections import Counter

import duckdb
import pytest

from tests.compare import row_multiset
from timepoint.llm import queries, queries_sql


@pytest.mark.parametrize("folder", ["tiny", "awkward_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_filter, queries_sql.URL_VERDICTS),
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATES),
        (queries.jaccard_join, queries_sql.SIMILARITY_COMPONENTS),
        (queries.decontamination, queries_sql.BENCHMARK_HITS),
    ],
    ids=["urls", "copies", "similarity", "benchmark"],
)
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    actual = query(spark, data_dir)
    expected = connection.sql(sql)
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert row_multiset(actual) == Counter(expected.fetchall())
