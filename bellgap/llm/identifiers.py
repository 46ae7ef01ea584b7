"""Detect direct personal identifiers (PII): email and IP addresses, card and phone numbers."""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exists,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from bellgap.llm.spans import find_match_spans, find_matches


@dataclass(frozen=True)
class IdentifierType:
    """Rules for matching, validating and normalizing one type of identifier.

    Attributes:
        sign: Substring present in every match. Texts without it skip the regex search.
        is_valid: Validates a match. Invalid matches are dropped and not searched for submatches.
        normalize: Maps different formats of the same identifier to a canonical value.
    """

    name: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]
    normalize: Callable[[Column], Column]

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a valid match."""
        return text.contains(self.sign) & exists(
            find_matches(text, self.pattern), self.is_valid
        )

    def spans(self, text: Column) -> Column:
        """Return the valid matches, with `kind`, `start`, `end` and the normalized `entity`."""

        def to_span(match: Column) -> Column:
            return struct(
                lit(self.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                self.normalize(match["value"]).alias("entity"),
            )

        matches = find_match_spans(text, self.pattern)
        valid_spans = transform(
            F.filter(matches, lambda match: self.is_valid(match["value"])), to_span
        )
        return when(text.contains(self.sign), valid_spans).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        """Double every second digit from the right and sum the digits of the result."""
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(find_matches(reverse(value), "[0-9]"), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _is_valid_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The possessive quantifiers and lookbehinds do not affect what matches. Without them, a long run
# of letters or digits takes quadratic time or overflows the stack.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    IdentifierType(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_valid_ip,
        lambda value: value,
    ),
    IdentifierType(
        "card",
        "",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        _is_valid_card_number,
        _extract_digits,
    ),
    IdentifierType(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_valid_phone_number,
        _extract_digits,
    ),
)


def has_identifier(text: Column) -> Column:
    """Return whether the text contains an identifier of any type."""
    return reduce(
        operator.or_, (id_type.occurs_in(text) for id_type in IDENTIFIER_TYPES)
    )


def find_identifier_spans(text: Column) -> Column:
    """Return all identifier spans, ordered by type and start. Different types may overlap."""
    return concat(*(id_type.spans(text) for id_type in IDENTIFIER_TYPES))
