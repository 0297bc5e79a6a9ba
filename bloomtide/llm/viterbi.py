"""Segment a character stream into vocabulary pieces with a bounded-memory Viterbi search.

Each character boundary stores a backpointer to the start of the best piece ending there. Only boundaries
that start an incomplete piece can be extended, and those lie within the maximum piece length. Once all their
paths converge on one boundary, the segmentation before it is final: its token ids are committed and its
text is dropped from the window.

The remaining window is usually a few characters, and the same windows recur often. Transitions are therefore
cached by window and character, and the search runs only on a cache miss.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

MAX_CACHED_STEPS = 600_000


class Vocabulary(NamedTuple):
    """A tokenizer's pieces, and the fallback ids for out-of-vocabulary characters.

    If ``by_merges`` is set, scores are byte-pair encoding (BPE) merge priorities. Otherwise they are log probabilities.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    by_merges: bool
    byte_ids: Sequence[int]
    unknown_id: int


@dataclass(slots=True, eq=False)
class Window:
    """Search state: the uncommitted ``text``, a backpointer per boundary, and the ``live`` (extendable) boundaries."""

    text: str = ""
    back: tuple[int, ...] = (0,)
    live: tuple[int, ...] = ()
    last_ids: tuple[int, ...] | None = None


# The result of consuming one character: the next window and the token ids committed.
Step = tuple[Window, tuple[int, ...]]


class StreamingViterbi:
    """Encodes text one character at a time, with memory use independent of text length.

    Windows do not reference each other, so the caches are freed with the encoder. Reference cycles would keep
    them alive in a reused worker, where garbage collection rarely runs during array processing.
    """

    def __init__(
        self, vocabulary: Vocabulary, remembered_steps: int = MAX_CACHED_STEPS
    ):
        self._vocabulary = vocabulary
        self._remembered_steps = remembered_steps
        self._growing = {
            piece[:length]
            for piece in vocabulary.ids
            for length in range(1, len(piece))
        }
        self._forget()

    def _forget(self) -> None:
        self._windows = {"": Window()}
        self._steps: dict[str, dict[Window, Step]] = defaultdict(dict)
        self._neighbours: dict[str, dict[str, bool]] = defaultdict(dict)
        self._tuples: dict[tuple[int, ...], tuple[int, ...]] = {}
        self._steps_taken = 0

    def _shared(self, values: Iterable[int]) -> tuple[int, ...]:
        """Intern ``values`` as a tuple. There are far fewer distinct tuples than windows and steps."""
        values = tuple(values)
        return self._tuples.setdefault(values, values)

    def _can_follow(self, left: str, right: str) -> bool:
        """Return whether applying BPE to the concatenation of two pieces yields exactly those pieces.

        A sequence of pieces is the byte-pair encoding of its text if and only if this holds for all adjacent pairs
        (Berglund and van der Merwe, 2023), so exactly one valid path reaches each boundary.
        """
        is_valid = self._neighbours[right].get(left)
        if is_valid is None:
            scores = self._vocabulary.scores
            symbols = list(left + right)
            while merges := [
                (scores[a + b], -i)
                for i, (a, b) in enumerate(pairwise(symbols))
                if a + b in scores
            ]:
                i = -max(merges)[1]
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            is_valid = symbols[-1] == right and len(symbols) == 1 + bool(left)
            self._neighbours[right][sys.intern(left)] = is_valid
        return is_valid

    def _best_start(
        self, text: str, backpointers: Sequence[int], starts: Sequence[int]
    ) -> int:
        """Return the start of the last piece on the best path through ``text``. Ties go to the shorter piece."""
        scores = self._vocabulary.scores
        last_index = len(text) - 1
        if self._vocabulary.by_merges:
            for start in starts:
                if text[start:] in scores and self._can_follow(
                    text[backpointers[start] : start], text[start:]
                ):
                    return start
            return last_index
        unknown_score, path_scores = -1e6, [0.0]
        for end in range(1, len(text)):
            path_scores.append(
                path_scores[backpointers[end]]
                + scores.get(text[backpointers[end] : end], unknown_score)
            )
        candidates = [
            last_index,
            *(start for start in reversed(starts) if text[start:] in scores),
        ]
        return max(
            candidates,
            key=lambda start: path_scores[start]
            + scores.get(text[start:], unknown_score),
        )

    def _path_ids(
        self, text: str, backpointers: Sequence[int], end: int
    ) -> tuple[int, ...]:
        """Return the token ids on the best path from the start of the window to the boundary ``end``."""
        piece_ids = self._vocabulary.ids
        byte_ids = self._vocabulary.byte_ids
        ids = ()
        while end:
            piece, end = text[backpointers[end] : end], backpointers[end]
            if piece in piece_ids:
                ids = (piece_ids[piece], *ids)
            elif byte_ids:
                ids = (*(byte_ids[byte] for byte in piece.encode()), *ids)
            else:
                ids = (self._vocabulary.unknown_id, *ids)
        return self._shared(ids)

    def _advance(self, window: Window, char: str) -> Step:
        """Extend the search by one character, and commit the common prefix of all surviving paths."""
        if self._steps_taken >= self._remembered_steps:
            self._forget()
        text = window.text + char
        backpointers = (*window.back, self._best_start(text, window.back, window.live))
        live_starts = [
            start
            for start in (*window.live, len(text) - 1)
            if text[start:] in self._growing
        ]

        ancestor = len(text)
        for boundary in live_starts:
            while boundary != ancestor:
                boundary, ancestor = (
                    (backpointers[boundary], ancestor)
                    if boundary > ancestor
                    else (boundary, backpointers[ancestor])
                )

        pending_text = text[ancestor:]
        if pending_text not in self._windows:
            pointers = [max(start - ancestor, 0) for start in backpointers[ancestor:]]
            boundaries = [pos - ancestor for pos in live_starts]
            self._windows[pending_text] = Window(
                pending_text, self._shared(pointers), self._shared(boundaries)
            )
        self._steps_taken += 1
        step = self._steps[char][window] = self._windows[pending_text], self._path_ids(
            text, backpointers, ancestor
        )
        return step

    def feed(
        self,
        chars: Iterable[str],
        committed_ids: list[int],
        window: Window | None = None,
    ) -> Window:
        """Consume ``chars``, append finalised token ids to ``committed_ids``, and return the window to resume from."""
        window = window or self._windows[""]
        for char in chars:
            window, ids = self._steps[char].get(window) or self._advance(window, char)
            if ids:
                committed_ids += ids
        return window

    def flush(self, window: Window) -> tuple[int, ...]:
        """Return the remaining token ids at the end of the input."""
        if window.last_ids is None:
            window.last_ids = self._path_ids(window.text, window.back, len(window.text))
        return window.last_ids

    def encode(self, text: str) -> tuple[int, ...]:
        committed_ids: list[int] = []
        window = self.feed(text, committed_ids)
        return (*committed_ids, *self.flush(window))
