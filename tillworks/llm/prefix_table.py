"""Linear-time byte-pair encoding (BPE) that avoids replaying merges on the text.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding their concatenation yields the same two pieces. Each prefix of a text therefore has exactly
one valid last piece: the one that ends there and is compatible with the last piece of the preceding
prefix. An Aho-Corasick automaton finds the pieces ending at each position, a table records the
compatible one, and the encoding is recovered by backtracking through that table.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

# The pair compatibility cache is cleared whenever it reaches this size.
PAIR_CACHE_SIZE = 1 << 20

# One step in a piece's merge history: (rank of the next merge, first part, last part).
MergeStep = tuple[float, str, str]


class PrefixTable:
    """Tokenizer equivalent to BPE merging: lowest-ranked pair first, leftmost on a tie."""

    def __init__(self, ranks: Mapping[str, float]):
        self._ranks = ranks
        self._automaton = ahocorasick.Automaton()
        for piece in ranks:
            if len(piece) > 1:
                # Each entry holds a compatibility cache keyed by the preceding piece.
                self._automaton.add_word(piece, (piece, len(piece) - 1, {}))
        self._automaton.make_automaton()
        self._histories: dict[str, list[MergeStep]] = {}
        self._n_verdicts = 0

    def split(self, text: str) -> list[str]:
        """Split text into pieces. Out-of-vocabulary characters are returned individually."""
        last_by_prefix = self.last_pieces(text)
        pieces, end = [], len(text)
        while end:
            pieces.append(last_by_prefix[end])
            end -= len(last_by_prefix[end])
        return pieces[::-1]

    def last_pieces(self, text: str) -> list[str]:
        """Return the last piece of each prefix's encoding, indexed by prefix length.

        Exactly one piece is compatible, so the last character is used unless a longer piece is.
        """
        last_by_prefix = ["", *text]
        resolved_end = -1
        for end, (piece, offset, cache) in self._automaton.iter(text):
            if end != resolved_end:
                previous = last_by_prefix[end - offset]
                if (is_compatible := cache.get(previous)) is None:
                    self._make_room()
                    is_compatible = cache[previous] = self.are_compatible(
                        previous, piece
                    )
                if is_compatible:
                    last_by_prefix[end + 1], resolved_end = piece, end
        return last_by_prefix

    def are_compatible(self, left: str, right: str) -> bool:
        """Return whether ``right`` can follow ``left``, or start a text if ``left`` is empty.

        The merges within both pieces are interleaved by rank. The pieces are compatible if the pair
        spanning their boundary is never merged.
        """
        right_steps = self._history(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps = self._history(left)
        i = j = 0
        while True:
            left_rank, _, left_suffix = left_steps[i]
            right_rank, right_prefix, _ = right_steps[j]
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1

    def _make_room(self) -> None:
        self._n_verdicts += 1
        if self._n_verdicts % PAIR_CACHE_SIZE == 0:
            for *_, cache in self._automaton.values():
                cache.clear()

    def _history(self, piece: str) -> list[MergeStep]:
        if piece not in self._histories:
            self._histories[piece] = self._merge_steps(piece)
        return self._histories[piece]

    def _merge_steps(self, piece: str) -> list[MergeStep]:
        """Return the merge steps for a piece, or an empty list if merging never produces it."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in pairwise(parts)]
            index = ranks.index(min(ranks))
            if ranks[index] == math.inf:
                return []
            steps.append((ranks[index], parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*steps, (math.inf, piece, piece)]
