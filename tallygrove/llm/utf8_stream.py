"""Incremental UTF-8 decoding for byte streams whose chunks, such as tokens, may end mid-character."""

from __future__ import annotations

BETWEEN, ONE_MORE, TWO_MORE, THREE_MORE, AFTER_E0, AFTER_ED, AFTER_F0, AFTER_F4 = range(
    8
)

# Well-formed byte sequences per RFC 3629, as (state, first byte of range, last byte of range, next state).
VALID_TRANSITIONS = (
    (BETWEEN, 0x00, 0x7F, BETWEEN),
    (BETWEEN, 0xC2, 0xDF, ONE_MORE),
    (BETWEEN, 0xE0, 0xE0, AFTER_E0),
    (BETWEEN, 0xE1, 0xEC, TWO_MORE),
    (BETWEEN, 0xED, 0xED, AFTER_ED),
    (BETWEEN, 0xEE, 0xEF, TWO_MORE),
    (BETWEEN, 0xF0, 0xF0, AFTER_F0),
    (BETWEEN, 0xF1, 0xF3, THREE_MORE),
    (BETWEEN, 0xF4, 0xF4, AFTER_F4),
    (ONE_MORE, 0x80, 0xBF, BETWEEN),
    (TWO_MORE, 0x80, 0xBF, ONE_MORE),
    (THREE_MORE, 0x80, 0xBF, TWO_MORE),
    (AFTER_E0, 0xA0, 0xBF, ONE_MORE),
    (AFTER_ED, 0x80, 0x9F, ONE_MORE),
    (AFTER_F0, 0x90, 0xBF, TWO_MORE),
    (AFTER_F4, 0x80, 0x8F, TWO_MORE),
)
NEXT_STATE = {
    (state, byte): target
    for state, first, last, target in VALID_TRANSITIONS
    for byte in range(first, last + 1)
}
MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete. Malformed bytes become U+FFFD regardless of chunk boundaries."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character.

        Lead bytes and continuation bytes are disjoint, so the last three bytes determine the decoder state.
        """
        data = self._unfinished + chunk
        state, n_pending = BETWEEN, 0
        for byte in data[-MAX_PENDING_BYTES:]:
            if (state, byte) not in NEXT_STATE:
                state, n_pending = BETWEEN, 0
            state = NEXT_STATE.get((state, byte), BETWEEN)
            n_pending = 0 if state == BETWEEN else n_pending + 1
        n_consumed = len(data) - n_pending
        self._unfinished = data[n_consumed:]
        return data[:n_consumed].decode(errors="replace")

    def finish(self) -> str:
        """Flush the decoder at the end of the stream. A truncated character becomes U+FFFD."""
        pending, self._unfinished = self._unfinished, b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
