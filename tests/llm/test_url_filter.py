"""Test the range join of URLs and rules against brute-force matching of every pair."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.compare import row_multiset
from tests.llm import made_up
from timepoint.llm import queries
from timepoint.llm.url_filter import apply_url_rules

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"


def make_pages(spark, rows):
    return made_up.make_df_with_extra_columns(
        spark, made_up.table(rows, "page_id", "url")
    )


def test_nested_and_tied_rules_with_host_skew(spark):
    rng = random.Random(6)

    def generate_host_and_path(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-", ""], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/é", "/😀"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        (rng.choice([None, *range(50)]), *generate_host_and_path(5, 4))
        for _ in range(1500)
    ]
    urls += [(7, "b.a", "/x")] * 700
    expected = Counter()
    for page_id, host, path in urls:
        matching_rules = (
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        )
        expected[
            page_id, host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:]
        ] += 1

    rows = [(page_id, f"ftp://{host.upper()}{path}?/x") for page_id, host, path in urls]
    rules = [(host.upper(), path or None, verdict) for host, path, verdict in rules]
    rules = spark.createDataFrame(
        [*rules, (None, "/", "block"), ("a", "/", None)], RULE_SCHEMA
    )
    assert (
        row_multiset(apply_url_rules(make_pages(spark, rows), rules, default="block"))
        == expected
    )


def test_empty_rules_allow_all_and_unknown_verdict_raises(spark):
    pages_df = make_pages(spark, [(1, "http://a.b/")])
    assert row_multiset(
        apply_url_rules(pages_df, spark.createDataFrame([], RULE_SCHEMA)), "verdict"
    ) == {("allow",): 1}
    with pytest.raises(PySparkException, match="Invalid rule: maybe b"):
        apply_url_rules(
            pages_df, spark.createDataFrame([("b", "/", "maybe")], RULE_SCHEMA)
        ).collect()


def test_range_join_shuffles_once_without_python_udfs_or_html_column(
    spark, tiny, capsys
):
    queries.url_filter(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "NestedLoop", "html")
    )
    assert plan[: plan.index("Union")].count("Exchange") == 1
