"""Shards are balanced, have contiguous positions and keep the edge cut small."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_rows
from tests.llm import made_up
from timepoint.llm import queries
from timepoint.llm.sharding import assign_shards


def assert_balanced_and_contiguous(assignments, num_shards, slack):
    loads, positions = Counter(), defaultdict(list)
    for size, shard, position in assignments:
        loads[shard] += size
        positions[shard].append(position)
    mean = loads.total() / num_shards
    max_size = max(size for size, *_ in assignments)
    assert set(loads) <= set(range(num_shards))
    assert all(
        abs(loads[shard] - mean) <= slack * mean + max_size
        for shard in range(num_shards)
    )
    assert all(
        sorted(assigned) == list(range(len(assigned)))
        for assigned in positions.values()
    )


def run_assign_shards(spark, sizes, links, num_shards, **options):
    docs = spark.createDataFrame(sizes, "doc_id BIGINT, size INT").selectExpr(
        "*", "-1 AS shard"
    )
    links = spark.createDataFrame(links, "src BIGINT, dst BIGINT").selectExpr(
        "*", "0 AS doc_id"
    )
    return sorted(collect_rows(assign_shards(docs, links, num_shards, **options)))


def test_colocates_duplicates_unless_they_exceed_shard_capacity(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        " ".join(made_up.generate_words(rng, rng.randint(8, 30))) + "é"
        for _ in range(6000)
    ]
    duplicated, hot_text = texts[:300], texts[-1]
    rows = made_up.with_duplicate_and_null_ids(
        list(enumerate([*texts, *duplicated * 2, *[hot_text] * 3000, None, ""]))
    )
    pq.write_table(made_up.table(rows), tmp_path / "documents.parquet")

    actual = sorted(
        collect_rows(queries.balanced_sharding(spark, str(tmp_path), shards=6))
    )

    bytes_by_id = {
        doc_id: text.encode() for doc_id, text in made_up.max_text_by_id(rows).items()
    }
    assert [(*row[:4], row[6]) for row in actual] == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in bytes_by_id.items()
    ]
    assert_balanced_and_contiguous(
        [(row[1], *row[4:6]) for row in actual], 6, slack=0.01
    )
    shards_by_text = defaultdict(set)
    for row in actual:
        shards_by_text[bytes_by_id[row[0]].decode()].add(row[4])
    assert len(shards_by_text[hot_text]) > 1
    assert sum(len(shards_by_text[text]) == 1 for text in duplicated) > 0.8 * len(
        duplicated
    )


def test_colocates_communities_when_every_document_is_linked(spark):
    rng = random.Random(9)
    links = [
        (doc, doc // 10 * 10 + rng.randrange(10))
        for doc in range(2000)
        for _ in range(4)
    ]
    actual = run_assign_shards(
        spark, [(doc, 10) for doc in range(2000)], links, 4, slack=0.03, passes=4
    )
    assert_balanced_and_contiguous([row[1:] for row in actual], 4, slack=0.03)
    random_edge_cut = 0.75 * sum(src != dst for src, dst in links)
    assert (
        sum(actual[src][2] != actual[dst][2] for src, dst in links)
        < random_edge_cut / 2
    )


def test_handles_edge_case_sizes_ids_and_links(spark):
    sizes = [(1, None), (2, -5), (3, 4), (3, 9), (None, 7)]
    links = [(1, 1), (1, 2), (2, 1), (1, 2), (3, 99), (None, 3)]
    actual = run_assign_shards(spark, sizes, links, 1)
    assert [row[:3] for row in actual] == [(1, 1, 0), (2, 1, 0), (3, 9, 0)]
    assert sorted(row[3] for row in actual) == [0, 1, 2]
    with pytest.raises(ValueError, match="number of shards"):
        run_assign_shards(spark, sizes, links, 0)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.balanced_sharding(spark, empty_corpus).collect() == []
