"""A read-only map from strings to single-byte values, stored in one flat file designed for memory mapping.

All workers on a machine share the file's pages, and a lookup touches only the few that its binary search visits. The
file layout (little-endian) is: the entry count, the XXH64 digests in ascending order, the string offsets including the
end offset, one value byte per entry, and the string data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallygrove.llm.batches import binary_array, flatten_bytes

NOT_FOUND = -1
Digest = Callable[[bytes], int]


def serialise(
    strings: pa.Array, values: np.ndarray, digest: Digest = xxhash.xxh64_intdigest
) -> bytes:
    """Serialise distinct strings and their values (0 to 127) in the :class:`DigestArray` file format."""
    digests = _digests(strings, digest)
    order = np.argsort(digests, kind="stable")
    data, offsets = flatten_bytes(strings.take(order))
    parts = (
        np.array([len(order)], "<u8"),
        digests[order],
        offsets.astype("<i8"),
        values[order].astype(np.int8),
        data,
    )
    return b"".join(part.tobytes() for part in parts)


class DigestArray:
    def __init__(self, path: str, digest: Digest = xxhash.xxh64_intdigest):
        content = np.memmap(path, np.uint8, "r")
        n = int(content[:8].view("<u8")[0])
        digests, offsets, values, data = np.split(
            content[8:], np.cumsum([8 * n, 8 * (n + 1), n])
        )
        self._digest = digest
        self._digests = digests.view("<u8")
        self._values = values.view(np.int8)
        self._strings = binary_array(data, offsets.view("<i8"))

    def look_up(self, strings: pa.Array) -> np.ndarray:
        """Return each string's value, or :data:`NOT_FOUND`. Strings are compared to rule out hash collisions."""
        strings, query_digests = strings.cast(pa.large_binary()), _digests(
            strings, self._digest
        )
        result = np.full(len(strings), NOT_FOUND, np.int8)
        pending = np.arange(len(strings))
        entry = np.searchsorted(self._digests, query_digests)
        while len(pending):
            in_bounds = entry < len(self._digests)
            pending = pending[in_bounds]
            entry = entry[in_bounds]
            same_digest = self._digests[entry] == query_digests[pending]
            pending = pending[same_digest]
            entry = entry[same_digest]
            same_string = pc.equal(
                self._strings.take(entry), strings.take(pending)
            ).to_numpy(zero_copy_only=False)
            result[pending[same_string]] = self._values[entry[same_string]]
            pending = pending[~same_string]
            entry = entry[~same_string] + 1
        return result


def _digests(strings: pa.Array, digest: Digest) -> np.ndarray:
    return np.fromiter(
        map(digest, strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)),
        "<u8",
        len(strings),
    )
