"""Encode texts as token ids using a `tokenizers` vocabulary file.

Merging bytes into tokens is slow, and most words repeat. A byte-level tokenizer never merges across
word boundaries, so texts are split at those boundaries and each piece's token ids are cached.
"""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_binary,
    flatten_lists,
    factorize,
    lookup_indices,
)

_REMEMBERED_BYTES = 48 * 1024 * 1024
_ENCODE_BATCH_SIZE = 2048


class Encoder:
    """Caching encoder whose output matches the tokenizer's with `add_special_tokens=False`."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and their per-text bounds. Invalid UTF-8 is decoded as U+FFFD."""
        data, text_bounds = flatten_binary(texts)
        is_boundary = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        codes, unique_pieces = factorize(to_binary_array(data, piece_bounds))
        ids, bounds = flatten_lists(self._ids_of(unique_pieces).take(codes))
        return ids.to_numpy(), bounds[np.searchsorted(piece_bounds, text_bounds)]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        cache_indices = lookup_indices(self._known, pieces)
        hits = np.flatnonzero(cache_indices >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        ids = [
            self._known_ids.take(cache_indices[hits]),
            self._learn(pieces.take(misses)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.append(hits, misses), stable=True)
        )

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces, and cache them if they fit within the size limit."""
        id_batches = [self._known_ids[:0]]
        for start in range(0, len(pieces), _ENCODE_BATCH_SIZE):
            raw = pieces[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            strings = [piece.decode(errors="replace") for piece in raw]
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encoded], self._known_ids.type)
            )
        ids = pa.concat_arrays(id_batches)
        cache_arrays = (self._known, self._known_ids, pieces, ids)
        if sum(array.nbytes for array in cache_arrays) <= _REMEMBERED_BYTES:
            self._known = pa.concat_arrays([self._known, pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, ids])
            # Release the old buffers, which are too small to be reused as the cache grows.
            pa.default_memory_pool().release_unused()
        return ids


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, 0 to `len(data)`, where the byte-level regex always splits.

    These are whitespace after a visible ASCII character, a space before an ASCII letter, and a
    full stop, comma or exclamation mark after an ASCII letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == ord(" ")
    is_punctuation = (data == ord(".")) | (data == ord(",")) | (data == ord("!"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
        | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    return is_boundary


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether texts are split only by the byte-level regex and tokens like `<|name|>`."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_standalone_token, definition.get("added_tokens", [])))
    )


def _is_standalone_token(token: dict) -> bool:
    content = np.frombuffer(token["content"].encode(), np.uint8)
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    is_bracketed = token["content"].startswith("<") and token["content"].endswith(">")
    return (
        is_bracketed
        and not depends_on_context
        and not _word_boundary_mask(content).any()
    )
