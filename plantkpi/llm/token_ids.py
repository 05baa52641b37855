"""Encode texts to token ids with the tokenizers library, caching the result for each word."""

import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plantkpi.llm.batches import to_byte_buffer

MAX_CACHE_BYTES = 1 << 24

# A plain word consists of Latin-1 letters, which Unicode composition leaves unchanged, and trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)
_PUNCTUATION = "!#$%&*,.:;?"
_PROBE_TEXT = " The  naïve Übermaß,\tof\nSEÑORAS... isn't 1234 well-known?! end.\n"


class _WordCache:
    """Memoises a word-to-bytes function until full, with no eviction. Its arrays use a quarter of a dict's memory."""

    def __init__(self):
        self._words = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.int64)
        self._rows = np.empty(0, np.int32)

    def apply(self, func: Callable[[str], bytes], words: pa.Array) -> pa.Array:
        """Return ``func(word)`` for each word. Hash lookups are checked against the cached word to rule out collisions."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, unique_words), np.int64, len(unique_words))
        cache_rows = np.zeros(len(unique_words), np.int32)
        misses = np.arange(len(unique_words))
        if len(self._rows):
            # Search in ascending order for CPU cache locality.
            hash_order = np.argsort(hashes)
            cache_rows[hash_order] = self._rows.take(
                np.searchsorted(self._hashes, hashes[hash_order]), mode="clip"
            )
            misses = np.flatnonzero(
                pc.not_equal(self._words.take(cache_rows), dict_encoded.dictionary)
            )
        computed = pa.array(list(map(func, unique_words[misses])), pa.binary())
        n_cached = len(self._results)
        cached = self._results.take(cache_rows if n_cached else cache_rows[:0])
        result_indices = np.arange(len(unique_words))
        result_indices[misses] = len(cached) + np.arange(len(misses))
        if self._words.nbytes + self._results.nbytes < MAX_CACHE_BYTES:
            self._words = pa.concat_arrays(
                [self._words, dict_encoded.dictionary.take(misses)]
            )
            self._results = pa.concat_arrays([self._results, computed])
            miss_order = np.argsort(hashes[misses])
            insert_positions = np.searchsorted(self._hashes, hashes[misses[miss_order]])
            self._hashes = np.insert(
                self._hashes, insert_positions, hashes[misses[miss_order]]
            )
            self._rows = np.insert(self._rows, insert_positions, n_cached + miss_order)
        return pa.concat_arrays([cached, computed]).take(
            result_indices[dict_encoded.indices]
        )


class Encoder:
    """Encodes texts with the same output as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If a probe text shows that the tokenizer drops whitespace, ignores case and splits punctuation from letters,
    words are encoded individually and cached. Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize, pre_tokenizer = (
            self._tokenizer.model.tokenize,
            self._tokenizer.pre_tokenizer,
        )
        self._spellings = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
            if pre_tokenizer
        }
        self._heads = _WordCache()
        self._marks = _WordCache()
        self.by_word = bool(pre_tokenizer) and self._encode_words(
            pa.array([_PROBE_TEXT])
        )[0].tobytes() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if self.by_word:
            data, offsets = self._encode_words(texts)
        else:
            data, offsets = to_byte_buffer(
                pa.array(map(self._ids, texts.to_pylist()), pa.binary())
            )
        return data.view(np.uint32), offsets[1:] // 4

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word, looking up plain words as lowercased letters plus punctuation and others verbatim."""
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        base_words = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        base_ids = self._heads.apply(self._word_ids, base_words)
        punctuation_ids = self._marks.apply(
            self._word_ids, pc.if_else(is_plain, suffixes, "")
        )
        token_ids = pc.binary_join_element_wise(base_ids, punctuation_ids, b"")
        data, offsets = to_byte_buffer(token_ids.take(dict_encoded.indices))
        return data, offsets[word_lists.offsets.to_numpy()]

    def _word_ids(self, word: str) -> bytes:
        if not (word.isascii() and word.isalpha()):
            if word.strip(_LETTERS):
                return self._ids(word)
            word = word.translate(self._spellings)
        return array("I", [token.id for token in self._tokenize(word)]).tobytes()

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
