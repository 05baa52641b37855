"""Dense, language-agnostic text features for the quality model."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantkpi.llm.batches import to_byte_buffer

SHORT_WORD_CHARS = 3
LONG_WORD_CHARS = 20
SHORT_LINE_BYTES = 30

BYTE_CLASSES = {
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *(f"{name}_share" for name in BYTE_CLASSES),
    "n_words",
    "mean_word_chars",
    "short_word_share",
    "long_word_share",
    "plain_word_share",
    "vocabulary_growth",
    "top_word_share",
    "repeated_pair_share",
    "mean_line_bytes",
    "short_line_share",
    "finished_line_share",
    "repeated_line_share",
)


def features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per text. Texts must be non-null. Ratios with a zero denominator are 0."""
    return np.column_stack(
        [*_byte_features(texts), *_word_features(texts), *_line_features(texts)]
    )


class _TextSegments:
    """Dictionary-encoded words or lines of a batch of texts, with a code and text index for each occurrence."""

    def __init__(self, segments: pa.Array, text_indices: pa.Array, n_texts: int):
        encoded = segments.dictionary_encode()
        non_empty = pc.binary_length(segments).to_numpy() > 0
        self.distinct = encoded.dictionary
        self.n_texts = n_texts
        self.codes = encoded.indices.to_numpy()[non_empty].astype(np.int64)
        self.owners = text_indices.to_numpy()[non_empty]
        self.counts = self.total(self.owners)

    def total(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, self.n_texts)

    def share(self, totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(self.counts, 1)

    def mean(self, values: pa.Array) -> np.ndarray:
        """Return the per-text mean of ``values``, which has one entry per distinct segment."""
        return self.share(
            self.total(self.owners, values.cast(pa.float64()).to_numpy()[self.codes])
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, segment) pair."""
        stride = len(self.distinct) + 1
        keys, counts = np.unique(self.owners * stride + self.codes, return_counts=True)
        return keys // stride, counts


def _byte_features(texts: pa.Array) -> np.ndarray:
    class_lookup = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, byte_values in enumerate(BYTE_CLASSES.values()):
        class_lookup[list(byte_values)] = class_id
    (data, offsets), n_classes = to_byte_buffer(texts), len(BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bin_indices += np.frombuffer(
        data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts[:, :-1].T / np.maximum(np.diff(offsets), 1)


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    words = _TextSegments(
        word_lists.flatten(), pc.list_parent_indices(word_lists), len(texts)
    )
    word_lengths, (text_indices, word_counts) = (
        pc.utf8_length(words.distinct),
        words.tally(),
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices, word_counts)

    stride = len(words.distinct) + 1
    bigrams = (words.owners[1:] * stride + words.codes[:-1]) * stride + words.codes[1:]
    bigrams = np.sort(bigrams[words.owners[1:] == words.owners[:-1]])
    return [
        words.counts,
        words.mean(word_lengths),
        words.mean(pc.less_equal(word_lengths, SHORT_WORD_CHARS)),
        words.mean(pc.greater(word_lengths, LONG_WORD_CHARS)),
        words.mean(pc.utf8_is_alpha(words.distinct)),
        np.log1p(words.total(text_indices)) / np.log1p(np.maximum(words.counts, 1)),
        words.share(top_word_counts),
        words.share(words.total(bigrams[1:][bigrams[1:] == bigrams[:-1]] // stride**2)),
    ]


def _line_features(texts: pa.Array) -> list[np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = _TextSegments(
        pc.ascii_trim_whitespace(line_lists.flatten()),
        pc.list_parent_indices(line_lists),
        len(texts),
    )
    n_bytes = pc.binary_length(lines.distinct)
    last_chars = pc.utf8_slice_codeunits(lines.distinct, -1)
    return [
        lines.mean(n_bytes),
        lines.mean(pc.less(n_bytes, SHORT_LINE_BYTES)),
        lines.mean(pc.is_in(last_chars, pa.array([*'.!?"。']))),
        lines.share(lines.counts - lines.total(lines.tally()[0])),
    ]
