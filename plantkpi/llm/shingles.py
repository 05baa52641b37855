"""Hash word shingles to 64 bits and compute the exact shingle overlap of candidate pairs."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plantkpi.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    splitmix64,
    slice_batches,
)
from plantkpi.llm.frames import join_by_id
from plantkpi.operators.lookups import salt

# Unicode scripts that are written without spaces between words.
UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
)


@dataclass(frozen=True)
class Shingler:
    """Splits texts into hashed shingles (word n-grams) of ``width`` words.

    By default, texts are split on ASCII whitespace and only A-Z are lowercased. With ``loose``, they are split on
    any space or punctuation, all letters are lowercased, and each character of an unspaced script is a word. A text
    with at least one word but fewer than ``width`` yields a single shingle if ``pad`` is set, and none otherwise.
    """

    width: int
    loose: bool = False
    pad: bool = True

    def sequences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle hashes in text order, as a flat array and per-text offsets."""
        word_hashes, offsets = self._words(texts)
        n_words = np.diff(offsets)
        padding = self.width - 1
        n_shingles = np.maximum(n_words - padding, np.minimum(n_words, int(self.pad)))
        word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        shingles = np.zeros(len(word_hashes) - padding, np.uint64)
        for i in range(self.width):
            shingles = splitmix64(shingles + word_hashes[i : i + len(shingles)])
        return shingles[
            concat_ranges(offsets[:-1] + padding * np.arange(len(texts)), n_shingles)
        ], lengths_to_offsets(n_shingles)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, as a flat array and per-text offsets."""
        shingles, offsets = self.sequences(texts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def word_counts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self._words(texts)[1])

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word in 8-byte chunks, keying each chunk by its distance from the end of the word."""
        separators = string.whitespace + string.punctuation * self.loose
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        data, offsets = to_byte_buffer(
            pc.binary_replace_slice(
                _normalise_texts(texts) if self.loose else texts, 0, 0, " "
            )
        )
        normalised = data.tobytes().translate(translation_table) + b" " * 8
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(normalised, np.uint8) != ord(" "))) + 1
        )
        starts, ends = boundaries[::2], boundaries[1::2]

        n_chunks = (ends - starts + 7) >> 3
        chunk_starts = concat_ranges(starts, n_chunks, 8)
        remaining_bytes = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
        uint64_view = np.ndarray(len(normalised) - 7, "<u8", normalised, strides=1)
        chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        prefix_sums = np.cumsum(splitmix64(chunks ^ splitmix64(remaining_bytes)))[
            np.cumsum(n_chunks) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(
            starts, offsets
        )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase, pad unspaced-script characters with spaces, and replace non-ASCII spaces and punctuation with spaces."""
    pattern = rf"([{UNSPACED_SCRIPTS}])|[^\P{{P}}[:ascii:]]|[^\P{{Z}}[:ascii:]]"
    return pc.replace_substring_regex(pc.utf8_lower(texts), pattern, r" \1 ")


def compute_shingle_overlaps(
    pairs: DataFrame, texts: DataFrame, shingler: Shingler
) -> DataFrame:
    """Compute ``n_bytes``, ``n_shingles``, ``pivot_shingles`` and the ``shared`` count per (``id``, ``pivot``) pair.

    ``pairs`` must be materialised, and each id must appear in a bounded number of pairs. Pivots may be heavily
    skewed, so the join on ``pivot`` is salted.
    """
    salted_pairs = pairs.withColumn("salt", salt(pairs, "id"))
    pivot_keys = salted_pairs.select("pivot", "salt").distinct()
    pivot_texts = join_by_id(
        texts.toDF("pivot", "pivot_text"), pivot_keys, "pivot", n_notes=pairs.count()
    )

    def compute_overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", "pivot_text"):
            shingle_sets = (
                shingler.sets(batch[column]) for column in ("text", "pivot_text")
            )
            doc_sets, pivot_sets = (
                np.split(shingles, offsets[1:-1]) for shingles, offsets in shingle_sets
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "pivot": batch["pivot"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_shingles": list(map(len, doc_sets)),
                    "pivot_shingles": list(map(len, pivot_sets)),
                    "shared": [
                        len(np.intersect1d(*sets, assume_unique=True))
                        for sets in zip(doc_sets, pivot_sets)
                    ],
                }
            )

    schema = "id long, pivot long, n_bytes long, n_shingles long, pivot_shingles long, shared long"
    return (
        salted_pairs.join(pivot_texts, ["pivot", "salt"])
        .join(texts, "id")
        .mapInArrow(compute_overlaps, schema)
    )
