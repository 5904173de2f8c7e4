"""A canonical, length-limited Huffman code for token ids, vectorised over many sequences at once.

Each sequence is byte-aligned and written most significant bit first. Checkpoints store the bit offset of every
``block_size``-th id, so blocks decode independently. This allows both random access to a block and decoding all blocks
of a batch in lockstep.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallygrove.errors import InputError
from tallygrove.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)

# A code plus up to seven preceding bits must fit in one 32-bit window.
MAX_CODE_LENGTH = 24
ENCODED_TYPE = "struct<n_tokens: bigint, checkpoints: array<bigint>, bits: binary>"


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``. On tied counts, the later id's code is never longer.

    Uses package-merge: Larmore and Hirschberg, "A Fast Algorithm for Optimal Length-Limited Huffman Codes" (1990).
    """
    if not 1 <= max_bits <= MAX_CODE_LENGTH:
        raise ValueError(
            f"Codes may be limited to between 1 and {MAX_CODE_LENGTH} bits"
        )
    if len(counts) > 1 << max_bits:
        raise InputError(f"{max_bits} bits can't tell {len(counts)} ids apart")
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    items = counts[:0]
    leaf_flags = []
    for _ in range(max_bits):
        candidates = np.concatenate(
            [leaves, items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)]
        )
        merge_order = np.argsort(candidates, kind="stable")
        items = candidates[merge_order]
        leaf_flags.append(merge_order < len(leaves))
    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_flags):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical code, assigned in order of length, then id. ``lengths[id]`` is an id's code length, or 0 if none."""

    lengths: np.ndarray
    block_size: int

    @cached_property
    def codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit word."""
        spans = np.uint64(1) << (
            64 - self.lengths[self._canonical_order].astype(np.uint64)
        )
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._canonical_order] = np.cumsum(spans) - spans
        return codes

    def encode(self, sequences: pa.Array) -> pa.StructArray:
        """Encode lists of token ids as :data:`ENCODED_TYPE` structs. Every id must have a code."""
        ids, offsets = flatten_lists(sequences)
        ids = ids.to_numpy().astype(np.intp)
        n_tokens = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]], n_tokens
        )

        # Codes don't overlap, so summing those that start in a 32-bit word gives that word and its overflow bits.
        shifted = self.codes[ids] >> (bit_offsets & 31).view(np.uint64)
        n_words = byte_offsets[-1] // 4 + 1
        word_pairs = np.zeros(n_words, np.uint64)
        np.add.at(word_pairs, bit_offsets >> 5, shifted)
        words = (word_pairs >> 32).astype(np.uint32)
        words[1:] += word_pairs[:-1].astype(np.uint32)
        bits = binary_array(words.astype(">u4").view(np.uint8), byte_offsets).cast(
            pa.binary()
        )

        seq_indices, token_starts, block_offsets = self._blocks(n_tokens)
        checkpoints = list_array(
            bit_offsets[offsets[seq_indices] + token_starts]
            - 8 * byte_offsets[seq_indices],
            block_offsets,
        )
        return pa.StructArray.from_arrays(
            [n_tokens, checkpoints, bits], ["n_tokens", "checkpoints", "bits"]
        )

    def decode(self, encoded: pa.StructArray) -> pa.ListArray:
        """Decode the output of :meth:`encode` into lists of token ids."""
        n_tokens, checkpoints, bits = encoded.flatten()
        n_tokens, (data, byte_offsets) = n_tokens.to_numpy(), flatten_bytes(bits)
        seq_indices, token_starts, _ = self._blocks(n_tokens)
        bit_offsets = 8 * byte_offsets[seq_indices] + checkpoints.flatten().to_numpy()
        ids = self.decode_blocks(
            data,
            bit_offsets,
            np.minimum(self.block_size, n_tokens[seq_indices] - token_starts),
        )
        return list_array(ids, lengths_to_offsets(n_tokens))

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at ``bit_offsets`` into a flat array of ids. Each step is one table lookup per block."""
        if not len(bit_offsets):
            return np.empty(0, np.int32)
        n_steps = int(sizes.max())
        shift = 32 - int(self.lengths.max())
        # Short blocks read past their end; the extra ids are discarded.
        padded = np.concatenate(
            [data, np.zeros(n_steps * MAX_CODE_LENGTH // 8 + 4, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        entries = np.empty((n_steps, len(bit_offsets)), np.int32)
        positions = bit_offsets.astype(np.int64)
        for step in entries:
            self._table.take(
                (windows[positions >> 3] << (positions & 7).astype(np.uint32)) >> shift,
                out=step,
            )
            positions += step & 31
        return entries.T[np.arange(n_steps) < sizes[:, None]] >> 5

    @cached_property
    def _canonical_order(self) -> np.ndarray:
        used_ids = np.flatnonzero(self.lengths)
        return used_ids[np.argsort(self.lengths[used_ids], kind="stable")]

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit pattern of the longest code length to its prefix's ``id * 32 + length``."""
        lengths = self.lengths[self._canonical_order].astype(np.int64)
        entries = np.repeat(
            self._canonical_order * 32 + lengths, 1 << (lengths.max() - lengths)
        )
        return np.resize(entries.astype(np.int32), 1 << lengths.max())

    def _blocks(
        self, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's sequence index and start position in that sequence, plus the sequences' block offsets."""
        block_offsets = lengths_to_offsets(-(-n_tokens // self.block_size))
        seq_indices = np.repeat(np.arange(len(n_tokens)), np.diff(block_offsets))
        return (
            seq_indices,
            (np.arange(len(seq_indices)) - block_offsets[seq_indices])
            * self.block_size,
            block_offsets,
        )
