"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantkpi.llm.spans import matches, bind_once

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


class Detector(NamedTuple):
    """Detector for one identifier type. ``hint`` is a cheap prefilter regex that must match whenever ``pattern`` does."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        return F.length(digits).between(12, 19) & (
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return bind_once(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what is matched. They prevent quadratic
# backtracking and stack overflows on very long words or numbers.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    Detector(
        "card", r"[0-9][\x200-9-]{11}", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number
    ),
    Detector("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)


def build_phrase_detector(phrases: Sequence[str]) -> Detector:
    """Build a detector of kind ``protected`` that matches the phrases as whole words, case-insensitively."""
    alternation = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return Detector(
        "protected",
        "",
        f"(?iu)(?<!{WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})",
    )


def find_mentions(text: Column, detector: Detector) -> Column:
    """Return the detector's valid matches. Invalid matches are dropped without retrying a shorter substring."""
    valid_matches = F.filter(
        matches(text, detector.pattern), lambda match: detector.is_valid(match["value"])
    )
    return F.when(text.rlike(detector.hint), valid_matches).otherwise(F.array())
