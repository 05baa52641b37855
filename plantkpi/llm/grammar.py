"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, "Off-line dictionary-based compression")."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantkpi.llm.batches import lengths_to_offsets, concat_ranges

# Storing a rule costs about three symbols, so it must replace more than three pairs to save space.
MIN_PAIR_COUNT = 4
# Compression stops after the first round that shortens the sequence by less than this fraction.
MIN_SAVING = 0.02


class Grammar(NamedTuple):
    """A compressed sequence. The lowest symbols map to ``terminals``; the rest expand to pairs of earlier symbols."""

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        offsets = lengths_to_offsets(self.lengths[self.sequence])
        first_idx = np.searchsorted(offsets, start, "right") - 1
        symbols = self.sequence[first_idx : np.searchsorted(offsets, stop)]
        unique_symbols = np.flatnonzero(np.bincount(symbols))
        expansion_offsets = np.zeros(len(self.lengths), np.int64)
        expansion_offsets[unique_symbols] = lengths_to_offsets(
            self.lengths[unique_symbols]
        )[:-1]
        ids = self._expand(unique_symbols)[
            concat_ranges(expansion_offsets[symbols], self.lengths[symbols])
        ]
        return ids[start - offsets[first_idx] : stop - offsets[first_idx]]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while (is_rule := symbols >= len(self.terminals)).any():
            pairs = self.rules[symbols[is_rule] - len(self.terminals)]
            symbols = np.repeat(symbols, 1 + is_rule)
            symbols[np.repeat(is_rule, 1 + is_rule)] = pairs.ravel()
        return self.terminals[symbols]


def compress(ids: np.ndarray) -> Grammar:
    """Compress token ids by repeatedly replacing the most frequent pairs with new symbols.

    Symbols are 16-bit unless the distinct ids alone nearly exhaust that range. Each round allocates at most half
    of the unused symbols, leaving capacity for nested pairs.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    bits, symbol_type, pair_type = (
        (16, "<u2", "<u4") if len(terminals) < 60_000 else (32, "<u4", "<u8")
    )
    sequence = (np.cumsum(is_present) - 1).astype(symbol_type)[ids]
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(terminals), "<u4")

    while len(sequence) > MIN_PAIR_COUNT:
        max_new_rules = ((1 << bits) - len(lengths)) // 2
        top_pairs, ranks = _most_frequent_pairs(
            sequence[1:].astype(pair_type) << bits | sequence[:-1], max_new_rules
        )
        positions = _non_overlapping_positions(ranks, len(top_pairs))
        meets_min_count = (
            np.bincount(ranks[positions], minlength=len(top_pairs)) >= MIN_PAIR_COUNT
        )
        positions = positions[meets_min_count[ranks[positions]]]
        sequence[positions] = (np.cumsum(meets_min_count) + len(lengths) - 1).astype(
            symbol_type
        )[ranks[positions]]
        sequence = np.delete(sequence, positions + 1)
        new_rules = top_pairs[meets_min_count].view(symbol_type).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(1, dtype="<u4")])
        if len(positions) < MIN_SAVING * len(sequence):
            break
    return Grammar(terminals, rules, lengths, sequence)


def _most_frequent_pairs(
    pairs: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_pairs`` frequent pairs, most frequent first, and the rank of the pair at each position.

    Positions whose pair was not selected get a sentinel rank equal to the number of selected pairs.
    """
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    frequent_idx = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    top_pairs = unique_pairs[
        frequent_idx[np.argsort(-counts[frequent_idx], kind="stable")][:max_pairs]
    ]
    return (
        top_pairs,
        pc.index_in(pairs, pa.array(top_pairs)).fill_null(len(top_pairs)).to_numpy(),
    )


def _non_overlapping_positions(ranks: np.ndarray, n_top_pairs: int) -> np.ndarray:
    """Select non-overlapping pair positions, preferring more frequent pairs and alternating positions within a run."""
    sentinel = 2 * n_top_pairs
    priority = np.pad(2 * ranks, 1, constant_values=sentinel)
    priority[2::2] += 1
    is_selected = np.zeros(len(ranks), bool)
    for _ in range(2):
        current = priority[1:-1]
        is_local_min = (
            (current < sentinel) & (current < priority[:-2]) & (current < priority[2:])
        )
        is_selected |= is_local_min
        padded = np.pad(is_local_min, 2)
        np.maximum(
            priority,
            (padded[:-2] | padded[1:-1] | padded[2:]) * np.int32(sentinel),
            out=priority,
        )
    return np.flatnonzero(is_selected)
