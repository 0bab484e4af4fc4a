"""Dataset fixtures for the corpus queries and a batch size override for all LLM tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import made_up
from timepoint.llm import arrays

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?to=/en/",
    "http://example.net/en",
    "HTTP://WWW.Example.NET/en/?q#f",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net./en/",
    "http://example.net:8080/",
    "http://.net/",
    "http://net/#/en/",
    "http://a.b.example.com/de/x://example.org/fr/",
    "http://example.com.example.org/de/",
    "http://ÄB.org/fr/é\n😀",
    "http://" + "a." * 200 + "example.net/en/" + "x" * 50_000,
]


@pytest.fixture(autouse=True)
def small_batches(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the batch size so each task processes many batches, as it would on a real corpus."""
    monkeypatch.setattr(arrays, "_BATCH_BYTES", 3000)


def _write_corpus_tables(output_dir: Path, docs: list, items: list, urls: list) -> str:
    languages = pa.array(
        [None if i % 9 == 0 else "xx" for i in range(len(docs))], pa.string()
    )
    tables = {
        "documents": made_up.table(docs).append_column("lang", languages),
        "benchmark": made_up.table(items, "item_id"),
        "pages": made_up.table(enumerate(urls), "page_id", "url"),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case documents and URLs, with varied-length document excerpts as the benchmark."""
    rng = random.Random(2)
    docs = made_up.awkward_corpus()
    source_texts = sorted({text for _, text in docs if text and text.count(" ") > 130})
    items = ["la " * 14, "ONE, two!", "ärger", "", None, "?!"]
    for length in [*range(2, 14), 25, 60] * 2:
        words = rng.choice(source_texts).split()
        start = rng.randrange(70)
        items.append(
            ", ".join(
                made_up.apply_random_edits(
                    rng, words[start : start + length], length // 12
                )
            )
        )
    items = [
        *enumerate(items),
        (3, items[-1]),
        (3, items[-1]),
        (None, source_texts[0][-200:]),
    ]
    return _write_corpus_tables(
        tmp_path_factory.mktemp("awkward_corpus"), docs, items, EDGE_CASE_URLS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus in which every table is empty."""
    return _write_corpus_tables(tmp_path_factory.mktemp("empty_corpus"), [], [], [])
