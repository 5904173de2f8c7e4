"""Byte-pair encoding as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, gives the
same pair (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A nondeterministic
transducer can therefore match bytes against vocabulary prefixes and hypothesise token boundaries, checking only
compatibility with the previous token. The subset construction tracks all hypotheses at once and buffers output until
they agree (Mohri, "Finite-State Transducers in Language and Speech Processing", 1997). How far back a byte can affect
the output depends only on the merges, so lookahead is bounded and a piece of any length is encoded in one linear pass.
"""

from __future__ import annotations

import marshal
import math
from collections.abc import Mapping

# This many cached transitions and their states use about 90 MB.
MAX_TRANSITIONS = 340_000

Tokens = tuple[int, ...]

# A candidate tokenisation: its pending tokens (complete but not yet emitted) and the bytes of its partial token.
Hypothesis = tuple[Tokens, bytes]
INITIAL_STATE: tuple[Hypothesis, ...] = (((), b""),)


class BpeTransducer:
    """Encodes pieces of text by merging the lowest-ranked adjacent pair first, choosing the leftmost on ties.

    ``ranks`` must contain all 256 single bytes. Beyond ``max_transitions``, the state cache is cleared and rebuilt
    on demand, which bounds memory without affecting results.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._spelling = {rank: token for token, rank in ranks.items()}
        # Intern each proper prefix so that all states share one copy.
        self._prefixes = {
            prefix: prefix
            for token in ranks
            for prefix in (token[:n] for n in range(1, len(token)))
        }
        self._histories: dict[int, list[tuple[float, bytes, bytes]]] = {}
        # State ids are multiples of 256, so adding a byte gives the transition key.
        self._transitions: dict[int, tuple[int, Tokens]] = {}
        self._numbers: dict[bytes, int] = {}
        self._states: list[bytes] = []
        self._outputs: dict[Tokens, Tokens] = {}
        self._number(INITIAL_STATE)

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for a piece. A piece in the vocabulary maps to that token, regardless of the merges."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids = []
        state = 0
        get_transition = self._transitions.get
        for byte in piece:
            state, emitted = get_transition(state + byte) or self.step(state, byte)
            ids += emitted
        ids += self.held_back(state)
        return ids

    def step(self, state: int, byte: int) -> tuple[int, Tokens]:
        """Compute and cache a transition, returning the next state and the tokens to emit. The initial state is 0."""
        hypotheses, completed = [], None
        for pending, partial in self._guesses(state):
            partial += bytes((byte,))
            if partial in self._prefixes:
                hypotheses.append((pending, self._prefixes[partial]))
            token = self._ranks.get(partial)
            if (
                completed is None
                and token is not None
                and self._may_follow(pending, token)
            ):
                completed = (*pending, token)
        n_common = len(completed)
        for pending, _ in hypotheses:
            while pending[:n_common] != completed[:n_common]:
                n_common -= 1
        target = (
            *((pending[n_common:], partial) for pending, partial in hypotheses),
            (completed[n_common:], b""),
        )
        emitted = self._outputs.setdefault(completed[:n_common], completed[:n_common])

        if len(self._transitions) >= self._max_transitions:
            for cache in self._transitions, self._numbers, self._states, self._outputs:
                cache.clear()
            self._number(INITIAL_STATE)
            return self._number(target), emitted
        transition = self._transitions[state + byte] = self._number(target), emitted
        return transition

    def held_back(self, state: int) -> Tokens:
        """Return the tokens to flush if the piece ends in this state: those of the hypothesis with no partial token."""
        return self._guesses(state)[-1][0]

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        # A serialised state uses a fifth of the memory. Marshal version 2 produces identical bytes for equal values.
        serialised = marshal.dumps(hypotheses, 2)
        if serialised not in self._numbers:
            self._numbers[serialised] = 256 * len(self._states)
            self._states.append(serialised)
        return self._numbers[serialised]

    def _guesses(self, state: int) -> tuple[Hypothesis, ...]:
        return marshal.loads(self._states[state // 256])

    def _may_follow(self, pending: Tokens, token: int) -> bool:
        """Check whether the token forms from its bytes before any merge crosses the boundary with the previous token.

        An emitted token needs no check, since later input cannot change its end boundary.
        """
        right = self._history(token)
        if not right or not pending:
            return bool(right)
        left, i, j = self._history(pending[-1]), 0, 0
        while True:
            (left_rank, _, left_edge), (right_rank, right_edge, _) = left[i], right[j]
            boundary_rank = self._ranks.get(left_edge + right_edge, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return a token's merge history: each merge's rank, with the first and last parts just before that merge.

        The final entry has infinite rank and holds the complete token. The list is empty if merging never produces it.
        """
        if token not in self._histories:
            parts = [bytes((byte,)) for byte in self._spelling[token]]
            history = []
            while True:
                pairs = (
                    (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                    for i in range(len(parts) - 1)
                )
                rank, index = min(pairs, default=(math.inf, 0))
                history.append((rank, parts[0], parts[-1]))
                if rank == math.inf:
                    break
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[token] = history if len(parts) == 1 else []
        return self._histories[token]
