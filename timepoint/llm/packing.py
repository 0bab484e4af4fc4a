"""Packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)

from timepoint.execution import materialize
from timepoint.llm.arrays import (
    bounded_batches,
    from_byte_buffer,
    lengths_to_offsets,
    explode_counts,
)
from timepoint.llm.frames import with_preceding_weight
from timepoint.llm.packing_plan import Slot, plan_slots
from timepoint.llm.tokens import BatchEncoder, read_vocabulary

ID_BYTES = 4
_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
    "task BIGINT, whole_before BIGINT"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 1024,
    separator_id: int = 0,
    max_gap: int = 16,
) -> DataFrame:
    """Tokenize each ``text``, split it into pieces and assign each piece a sequence and offset.

    Each document's token ids are followed by ``separator_id``. Full windows become their own
    sequences. The remainders are packed together using a least-squares fit to their length
    histogram. A remainder is split again only if it fits nowhere, so at most one sequence needs
    more than ``max_gap`` padding tokens. Texts are tokenized once; only remainders are shuffled.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids`` as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` (consecutive from 0) and
    ``offset`` in the sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only the separator. Other columns are ignored. Empty input produces empty output.
    """
    if window < 2:
        raise ValueError("A window holds at least two tokens")
    tokenizer_json = read_vocabulary(tokenizer_path, "byte_bpe_50k.json")
    pieces = materialize(
        _tokenize_and_split(docs, tokenizer_json, window, separator_id), "zstd"
    )
    is_full = col("length") == window
    remainders = pieces.filter(~is_full)

    histogram = np.zeros(window, np.int64)
    for length, count in remainders.groupBy("length").count().collect():
        histogram[length] = count
    slots, num_shared_windows = plan_slots(histogram, max_gap)

    placements = _place_remainders(remainders, slots, window).unionByName(
        _place_full_windows(pieces.filter(is_full), num_shared_windows, window),
        allowMissingColumns=True,
    )
    return placements.selectExpr(
        *("doc_id", "start", "length", "ids", "doc_tokens"),
        f"position DIV {window} AS sequence_id",
        f"position % {window} AS offset",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, padded to ``window``, and ``piece_lengths``.

    The lengths mark document boundaries so a trainer can mask cross-document attention.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(padding_id.to_bytes(ID_BYTES, "little"))
    return pieces.groupBy("sequence_id").agg(
        rpad(ids, window * ID_BYTES, padding).alias("ids"),
        sorted_pieces["length"].alias("piece_lengths"),
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, window: int, separator_id: int
) -> DataFrame:
    """Tokenize texts into pieces, each with its ``task`` and that task's prior full window count."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_json)
        num_full_windows = 0
        for batch in bounded_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], separator_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            row_idx, piece_idx = explode_counts(-(-doc_tokens // window))
            length = np.minimum(doc_tokens[row_idx] - piece_idx * window, window)
            full_window_offsets = num_full_windows + lengths_to_offsets(
                length == window
            )
            num_full_windows = full_window_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": piece_idx * window,
                    "length": length,
                    "ids": from_byte_buffer(ids, lengths_to_offsets(length)).cast(
                        pa.binary()
                    ),
                    "doc_tokens": doc_tokens[row_idx],
                    "task": np.full(len(row_idx), TaskContext.get().partitionId()),
                    "whole_before": full_window_offsets[:-1],
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(split_batches, _PIECE_SCHEMA)


def _place_full_windows(pieces: DataFrame, first_window: int, window: int) -> DataFrame:
    """Position full windows without shuffling them, by broadcasting one offset per task."""
    preceding_count = F.sum(F.count("*")).over(Window.orderBy("task")) - F.count("*")
    task_offsets = pieces.groupBy("task").agg(
        (first_window + preceding_count).alias("first")
    )
    position = (col("first") + col("whole_before")) * window
    return pieces.join(broadcast(task_offsets), "task").withColumn("position", position)


def _place_remainders(pieces: DataFrame, slots: list[Slot], window: int) -> DataFrame:
    """Rank pieces within each length and look up their slots. ``window`` bounds the slot count."""
    columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slot._fields)
    )
    placements = (
        with_preceding_weight(
            pieces, "nth", ["length"], lit(1), ["doc_id", "start", "ids"]
        )
        .join(broadcast(plan), "length")
        .filter("nth >= first AND nth < first + pieces")
        .withColumn("position", expr("position + (nth - first) * stride"))
        .withColumn("fits", expr(f"least(length, {window} - position % {window})"))
    )
    return (
        placements.selectExpr(
            "*", "stack(2, 0L, fits, fits, length - fits) AS (skip, take)"
        )
        .filter("take > 0")
        .selectExpr(
            *("doc_id", "doc_tokens", "start + skip AS start", "take AS length"),
            f"substring(ids, INT(skip) * {ID_BYTES} + 1, INT(take) * {ID_BYTES}) AS ids",
            "position + skip AS position",
        )
    )
