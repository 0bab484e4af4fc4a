"""Load vocabulary files and batch-encode texts into token ids."""

from __future__ import annotations

import os
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from timepoint.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    run_start_mask,
    to_byte_buffer,
)

_BYTES_PER_CALL = 2**10
_MAX_CACHE_BYTES = 2**24
# U+3000 is the highest whitespace code point.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
_BREAKS, _MARKS = b" \n", b",."


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_text("utf-8")


class BatchEncoder:
    """Encode batches of texts into token ids, without truncating or adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so each distinct word is encoded
    once and its cached ids are reused. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = to_byte_buffer(texts)
        if self._token_bytes is None:
            ids = self._ids_between(data, offsets)
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        is_boundary = _word_ends(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget_words()
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        return self._word_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in chunks wherever concatenation preserves their boundaries.

        This is much faster than calling the tokenizer once per word.
        """
        data, offsets = to_byte_buffer(words)
        is_chunk_boundary = ~_word_ends(data)[offsets] | run_start_mask(
            offsets // _BYTES_PER_CALL
        )
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *self._ids_between(data, offsets[is_chunk_boundary]),
            ]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _ids_between(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        texts = (data[start:end].tobytes().decode() for start, end in pairwise(offsets))
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [np.array(encode([text])[0].ids, np.uint32) for text in texts]


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are word boundaries.

    A boundary is a space or newline that starts a whitespace run, or a comma or period that
    follows a lowercase ASCII letter.
    """
    is_end = np.zeros((256, 256), bool)
    is_end[:, list(_BREAKS)] = True
    is_end[_WHITESPACE_LAST_BYTES] = False
    is_end[ord("a") : ord("z") + 1, list(_MARKS)] = True
    byte_pairs = np.ndarray(len(data) + 1, ">u2", np.pad(data, 1), strides=(1,))
    return is_end.ravel()[byte_pairs]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id.

    Returns None unless the tokenizer is lossless and uses standard byte-level pre-tokenization.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    is_standard_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or set(token.content.encode()) & set(_BREAKS + _MARKS)
            for token in added_tokens.values()
        )
    )
    if not is_standard_byte_level:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths
