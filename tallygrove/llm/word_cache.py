"""Word-level tokenization cache for vocabularies that pre-tokenize with :data:`SPLIT_PATTERN`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

from tallygrove.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)

# Pre-tokenization pattern for byte-level BPE. Merges are applied to each match independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A full cache takes about 90 MB.
CACHED_WORDS, IDS_PER_WORD = 1_500_000, 8
SLOT_BITS = 22

# A key is the zero-padded word with its length in the last byte. Words that don't fit always miss the cache.
KEY_BYTES = 24
_KEY_DTYPE = np.dtype((np.void, KEY_BYTES))
_MASKS = (255 * np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8)).view(_KEY_DTYPE).ravel()
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 64, size=KEY_BYTES // 4, dtype=np.uint64) | 1
)


class WordCache:
    """Encodes whole texts, calling ``encode_word`` only on cache misses.

    Texts are split into words only at guaranteed match boundaries of the pattern, so the result is identical to
    encoding the full text. The cache is direct-mapped: a word's hash selects one entry, whose key is then compared in
    full. The cache is cleared when it fills up.
    """

    def __init__(
        self, encode_word: Callable[[str], Sequence[int]], capacity: int = CACHED_WORDS
    ):
        self._encode_word = encode_word
        self._capacity = capacity
        self._clear(capacity, capacity * IDS_PER_WORD)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null UTF-8 text. Malformed bytes are treated as U+FFFD."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        # In the worst case, every byte is malformed and expands to the three tokens of a replacement character.
        self._make_room(len(boundaries), 3 * len(data))

        keys = _keys(data, boundaries)
        slots = ((keys.view(np.uint32) @ _HASH_MULTIPLIERS) >> (64 - SLOT_BITS)).view(
            np.int64
        )
        entries = self._entry_in.take(slots).astype(np.intp)
        key_mismatch = _as_integers(self._keys.take(entries)) != keys
        misses = np.flatnonzero(reduce(np.logical_or, key_mismatch.T))
        new_words = binary_array(data, boundaries).take(misses).dictionary_encode()
        entries[misses] = (
            self._append(new_words.dictionary) + new_words.indices.to_numpy()
        )

        cacheable = misses[boundaries[misses + 1] - boundaries[misses] < KEY_BYTES]
        self._entry_in[slots[cacheable]] = entries[cacheable]
        _as_integers(self._keys)[entries[cacheable]] = keys[cacheable]
        ids, word_offsets = self._gather(entries)
        return list_array(ids, word_offsets[np.searchsorted(boundaries, text_offsets)])

    def _gather(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the entries and each entry's offset into them."""
        starts = self._offsets.take(entries)
        lengths = self._offsets.take(entries + 1) - starts
        offsets = lengths_to_offsets(lengths)
        return (
            self._ids.take(
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ),
            offsets,
        )

    def _append(self, words: pa.Array) -> int:
        """Encode the words into new entries and return the index of the first one."""
        first_entry = self._size
        start = int(self._offsets[self._size])
        ids, end_offsets = [], []
        for word in words.to_numpy(zero_copy_only=False):
            ids += self._encode_word(word.decode(errors="replace"))
            end_offsets.append(start + len(ids))
        self._size += len(words)
        self._ids[start : start + len(ids)] = ids
        self._offsets[first_entry + 1 : self._size + 1] = end_offsets
        return first_entry

    def _make_room(self, n_words: int, n_ids: int) -> None:
        if self._size + n_words > len(self._keys) or int(
            self._offsets[self._size]
        ) + n_ids > len(self._ids):
            self._clear(
                max(self._capacity, n_words + 1),
                max(self._capacity * IDS_PER_WORD, n_ids),
            )

    def _clear(self, n_words: int, n_ids: int) -> None:
        """Reset the cache so that every slot points to entry 0, a sentinel whose key matches no word."""
        self._entry_in, self._size = np.zeros(1 << SLOT_BITS, np.int32), 1
        self._keys, self._offsets = np.zeros(n_words, _KEY_DTYPE), np.zeros(
            n_words + 1, np.int32
        )
        self._ids = np.empty(n_ids, np.int32)


def _keys(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    lengths = np.minimum(np.diff(boundaries), KEY_BYTES)
    keys = _as_integers(
        np.ndarray(len(data), _KEY_DTYPE, padded, strides=1)[boundaries[:-1]]
    ) & _as_integers(_MASKS.take(lengths))
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _as_integers(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64).reshape(-1, KEY_BYTES // 8)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte positions, including the end, marking where nearby bytes guarantee a match boundary.

    A boundary is guaranteed where ASCII whitespace follows non-whitespace, and where a non-alphanumeric ASCII character
    follows an ASCII letter or digit. All non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    """

    def in_range(values: np.ndarray, bounds: bytes) -> np.ndarray:
        return (values >= bounds[0]) & (values <= bounds[1])

    is_space = in_range(data, b"\t\r") | (data == ord(" "))
    is_alnum = in_range(data | 0x20, b"az") | in_range(data, b"09")
    may_end_space = is_space.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= in_range(data[:-2], b"\xe1\xe3")
    is_word_end = is_alnum[:-1] & ~is_alnum[1:] & (data[1:] < 0x80)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_end | (is_space[1:] & ~may_end_space[:-1])
    return is_boundary
