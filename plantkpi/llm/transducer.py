"""Token counting for a byte-pair encoding (BPE) tokenizer, implemented as a deterministic transducer.

Each state represents the pending text whose tokenization may still depend on later input. Consuming a byte
moves to another state and emits the tokens that are now final (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). Transitions are compiled lazily, because a corpus uses only a small fraction of them.
"""

import math
import re
from collections.abc import Mapping
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np

from plantkpi.llm.batches import lengths_to_offsets, concat_ranges

CHUNK_BYTES = 256
# Each state uses 1 KB. Above this limit, the transition table is reset on the next call.
MAX_STATES = 200_000

_UTF8_CHAR_PATTERN = re.compile(rb".[\x80-\xbf]*", re.DOTALL)
_INCOMPLETE_UTF8_CHAR_PATTERN = re.compile(
    rb"([\xc0-\xdf]|[\xe0-\xef][\x80-\xbf]?|[\xf0-\xf7][\x80-\xbf]{0,2})?\Z"
)
_UNKNOWN = 0


class Transducer:
    """BPE token counter that merges pieces by highest score, leftmost first, with byte fallback.

    A state id is the offset of its row of 256 transitions. Each transition is encoded as the next state id
    plus the number of tokens emitted. ``prefix`` is prepended to every non-empty text.
    """

    def __init__(self, scores: Mapping[bytes, float], prefix: bytes):
        self._scores, self._prefix = scores, prefix
        self._beginnings = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._token_ends = lru_cache(1 << 16)(self._merge)
        # A token boundary is guaranteed between two characters that are never adjacent in any piece.
        self._is_boundary = np.ones((256, 256), bool)
        self._is_boundary[:, 0x80:0xC0] = False
        for pair in {pair for piece in scores for pair in pairwise(piece)}:
            self._is_boundary[pair] = False
        self._reset()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each text by processing all chunks in lockstep and combining them with a prefix scan.

        Each chunk maps an entry state to an exit state and a token count. After the chunk's first guaranteed
        boundary, the entry state no longer matters. The map is therefore stored as four integers: the start and
        end offsets of the bytes before that boundary, the number of tokens emitted after it, and the exit state
        (``_UNKNOWN`` if there is no such boundary).
        """
        if len(self._pending) > MAX_STATES:
            self._reset()
        n_chunks = -(-np.diff(offsets) // CHUNK_BYTES)
        starts = concat_ranges(offsets[:-1], n_chunks, CHUNK_BYTES)
        ends = np.minimum(starts + CHUNK_BYTES, np.repeat(offsets[1:], n_chunks))
        is_first_chunk = starts == np.repeat(offsets[:-1], n_chunks)
        boundaries = np.append(
            np.flatnonzero(self._is_boundary[data[:-1], data[1:]]) + 1, len(data)
        )
        head_ends = np.where(
            is_first_chunk,
            starts,
            np.minimum(boundaries[np.searchsorted(boundaries, starts)], ends),
        )

        entry_states = np.select(
            [is_first_chunk, head_ends < ends],
            [self._state(self._prefix), self._state(b"")],
            _UNKNOWN,
        )
        exit_states, emitted = self._read(data, entry_states, head_ends, ends)
        _, _, emitted, exit_states = self._scan(
            data, np.array([starts, head_ends, emitted, exit_states])
        )
        cumulative_counts = np.append(0, emitted + self._unsettled[exit_states >> 8])
        return np.diff(cumulative_counts[lengths_to_offsets(n_chunks)])

    def _scan(self, data: np.ndarray, chunk_maps: np.ndarray) -> np.ndarray:
        """Compose the chunk maps with an inclusive prefix scan, in O(log n) rounds."""
        if chunk_maps.shape[1] > 1:
            chunk_maps[:, 1::2] = self._scan(
                data, self._compose(data, chunk_maps[:, :-1:2], chunk_maps[:, 1::2])
            )
            chunk_maps[:, 2::2] = self._compose(
                data, chunk_maps[:, 1:-1:2], chunk_maps[:, 2::2]
            )
        return chunk_maps

    def _compose(
        self, data: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        start, head_end, count, state = first
        next_start, next_head_end, next_count, next_state = second
        is_known = state != _UNKNOWN
        next_is_known = next_state != _UNKNOWN
        state, emitted = self._read(
            data, state, next_start, np.where(is_known, next_head_end, next_start)
        )
        count = (
            count + emitted + next_is_known * self._unsettled[state >> 8] + next_count
        )
        head_end = np.where(is_known, head_end, next_head_end)
        return np.array(
            [start, head_end, count, np.where(next_is_known, next_state, state)]
        )

    def _read(
        self, data: np.ndarray, states: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Advance each state over its byte range. Return the resulting states and emitted token counts."""
        order = np.argsort(starts - ends)
        states = states[order]
        starts = starts[order]
        ends = ends[order]
        emitted = np.zeros(len(order), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(starts - ends, -np.arange(CHUNK_BYTES))
        ):
            if not n_active:
                break
            cells = states[:n_active] + data[step:][starts[:n_active]]
            transitions = self._table[cells]
            if not transitions.all():
                missing = np.flatnonzero(transitions == _UNKNOWN)
                transitions[missing] = [
                    self._transition(cell) for cell in cells[missing].tolist()
                ]
            states[:n_active] = transitions & ~255
            emitted[:n_active] += transitions & 255
        for i in np.flatnonzero(ends - starts > CHUNK_BYTES):
            state, count = int(states[i]), 0
            for byte in data[starts[i] + CHUNK_BYTES : ends[i]].tobytes():
                transition = self._transition(state + byte)
                state = transition & ~255
                count = count + (transition & 255)
            states[i], emitted[i] = state, emitted[i] + count
        return np.array([states, emitted])[:, np.argsort(order)]

    def _transition(self, cell: int) -> int:
        """Return the transition for a table cell, compiling it on first use.

        The last token of any continuation can start at only a few offsets. The leading tokens shared by all
        of those candidate tokenizations are final and can be emitted.
        """
        if transition := self._table.item(cell):
            return transition
        text = self._pending[cell >> 8] + bytes([cell & 255])
        complete_length = _INCOMPLETE_UTF8_CHAR_PATTERN.search(text).start()
        token_ends = self._token_ends(text[:complete_length])
        candidate_ends = (
            self._token_ends(text[:start])
            for start in range(complete_length)
            if text[start:] in self._beginnings
        )
        finalised_end = max(set(token_ends).intersection(*candidate_ends))
        transition = self._state(text[finalised_end:]) + token_ends.index(finalised_end)
        self._table[cell] = transition
        return transition

    def _merge(self, text: bytes) -> tuple[int, ...]:
        """Apply BPE merges to a short text and return zero followed by each token's end offset."""
        pieces = _UTF8_CHAR_PATTERN.findall(text)
        while scores := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(pieces)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
        lengths = [
            length
            for piece in pieces
            for length in ([len(piece)] if piece in self._scores else [1] * len(piece))
        ]
        return tuple(accumulate(lengths, initial=0))

    def _state(self, pending: bytes) -> int:
        if pending not in self._numbers:
            row = len(self._pending)
            if row == len(self._unsettled):
                self._unsettled.resize(row + 4096, refcheck=False)
                self._table.resize(256 * (row + 4096), refcheck=False)
            self._pending.append(pending)
            self._unsettled[row] = len(self._token_ends(pending)) - 1
            self._numbers[pending] = row << 8
        return self._numbers[pending]

    def _reset(self) -> None:
        """Clear the transition table, leaving only the unknown state in row zero."""
        self._pending, self._numbers = [b""], {}
        self._table, self._unsettled = np.zeros(256, np.int32), np.zeros(1, np.int64)
