"""Dense text features for the toxicity model."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantkpi.llm.batches import MAX_BATCH_BYTES, list_array, slice_batches

# Words are also matched by prefixes of these lengths, so that unseen inflections and compounds are recognised.
STEM_LENGTHS = (4, 5, 6, 7)
# Lexicon features are computed at each of these thresholds, in log odds of toxic versus clean text.
STRENGTH_THRESHOLDS = (2.3, 3.2, 4.2, 5.3)
PROXIMITY_WINDOW_WORDS = 5

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself you're u du dich dir dein deine tu toi vous votre tú usted ustedes".split()
# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a", "$": "s"}

FEATURE_NAMES = (
    *(
        f"lexicon_{metric}_{threshold}"
        for threshold in STRENGTH_THRESHOLDS
        for metric in ("density", "distinct_density", "distinct_words")
    ),
    "second_person_proximity",
    "second_person_rate",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)


class Lexicon(NamedTuple):
    """Terms and their weights, with one ``weights`` column per version. Whole-word terms have a trailing space."""

    terms: pa.Array
    weights: np.ndarray

    def strengths(self, words: pa.Array) -> np.ndarray:
        """Return the maximum weight of each word and its stems, per lexicon version."""
        lookup_keys = [pc.binary_join_element_wise(words, "", " ")]
        lookup_keys += [
            pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS
        ]
        term_indices = (
            pc.index_in(pa.concat_arrays(lookup_keys), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        return np.pad(self.weights, [(0, 1), (0, 0)])[
            term_indices.reshape(len(lookup_keys), -1)
        ].max(0)


def extract_normalised_words(texts: pa.Array) -> pa.Array:
    """Split each text into words, normalised for lexicon lookup."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    return pa.ListArray.from_arrays(
        tokens.offsets, _deobfuscate_tokens(encoded.dictionary)[0].take(encoded.indices)
    )


def features(texts: pa.Array, versions: pa.Array, lexicon: Lexicon) -> pa.Array:
    """Compute the ``FEATURE_NAMES`` values for each text, using that text's lexicon version."""
    batches = slice_batches(
        [pa.record_batch({"text": texts, "version": versions})],
        "text",
        size=MAX_BATCH_BYTES,
    )
    matrices = [
        _extract_features(batch["text"], batch["version"].to_numpy(), lexicon)
        for batch in batches
    ]
    return list_array(np.concatenate([np.empty((0, len(FEATURE_NAMES))), *matrices]))


def _deobfuscate_tokens(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Trim punctuation, lowercase and decode leetspeak. Return the words and a mask of the obfuscated ones."""
    words = pc.utf8_lower(pc.ascii_trim(tokens, string.punctuation))
    is_obfuscated = pc.match_substring_regex(
        words, r"[a-z][0-9@$*]+[a-z]|^[0-9][a-z]{2}"
    )
    deobfuscated = words.filter(is_obfuscated)
    for leet_char, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, leet_char, letter)
    return pc.replace_with_mask(words, is_obfuscated, deobfuscated), is_obfuscated


def _extract_features(
    texts: pa.Array, versions: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    token_codes = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    words, is_obfuscated = _deobfuscate_tokens(encoded.dictionary)

    def find_positions(dictionary_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(
            dictionary_mask.to_numpy(zero_copy_only=False)[token_codes]
        )

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(texts))

    n_words = np.maximum(count_per_text(find_positions(pc.not_equal(words, ""))), 1)
    strengths = lexicon.strengths(words)[token_codes, versions[text_indices]]
    columns = []
    word_codes = words.dictionary_encode().indices.to_numpy()
    for threshold in STRENGTH_THRESHOLDS:
        hits = np.flatnonzero(strengths >= threshold)
        _, first_indices = np.unique(
            text_indices[hits] * len(words) + word_codes[token_codes[hits]],
            return_index=True,
        )
        n_distinct = count_per_text(hits[first_indices])
        columns += [count_per_text(hits) / n_words, n_distinct / n_words, n_distinct]

    pronouns = find_positions(pc.is_in(words, pa.array(SECOND_PERSON_PRONOUNS)))
    hits = np.flatnonzero(strengths >= STRENGTH_THRESHOLDS[0])
    # Pad the positions between texts so that a proximity window never spans two texts.
    padded_pronouns, padded_hits = (
        positions + PROXIMITY_WINDOW_WORDS * text_indices[positions]
        for positions in (pronouns, hits)
    )
    window_start, window_end = (
        np.searchsorted(padded_pronouns, padded_hits + offset)
        for offset in (-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1)
    )
    feature_positions = [
        hits[window_end > window_start],
        pronouns,
        find_positions(pc.utf8_is_upper(encoded.dictionary)),
        find_positions(
            pc.or_(
                pc.ends_with(encoded.dictionary, "!"),
                pc.ends_with(encoded.dictionary, "?"),
            )
        ),
        find_positions(is_obfuscated),
    ]
    return np.column_stack(
        [
            *columns,
            *(count_per_text(positions) / n_words for positions in feature_positions),
            np.log(n_words),
        ]
    )
