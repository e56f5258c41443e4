"""Detects email addresses, IP addresses, card numbers and phone numbers using only built-in DataFrame functions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

_IPV4_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    reversed_digits = reverse(_extract_digits(value))
    doubled = translate(reversed_digits, "0123456789", "0246813579")

    def add_digit(total: Column, pos: Column) -> Column:
        return total + when(pos % 2 == 1, reversed_digits).otherwise(doubled).substr(
            pos, lit(1)
        ).cast("INT")

    luhn_sum = aggregate(sequence(lit(1), length(reversed_digits)), lit(0), add_digit)
    return when(length(reversed_digits).between(16, 19), luhn_sum % 10 == 0).otherwise(
        False
    )


@dataclass(frozen=True)
class IdentifierType:
    """An identifier type: its regex, a match validator, and a normalizer used to build the entity key."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    normalized: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear and prevent stack
# overflows on long inputs.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    IdentifierType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda ip: ip.rlike(
            rf"^{_IPV4_OCTET_PATTERN}(?:\.{_IPV4_OCTET_PATTERN}){{3}}$"
        ),
        lower,
    ),
    IdentifierType(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number, _extract_digits
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: length(_extract_digits(phone)).between(8, 15),
        _extract_digits,
    ),
)


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def has_identifier(text: Column) -> Column:
    """Return whether the text contains a valid identifier; false for null text."""
    checks = (
        exists(_matches(text, id_type.pattern), id_type.is_valid)
        for id_type in IDENTIFIER_TYPES
    )
    return when(text.rlike("[0-9@]"), reduce(or_, checks)).otherwise(False)


def locate_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Find each pattern's leftmost non-overlapping matches in ``texts`` (digest, text).

    Returns ``digest``, ``kind``, ``value``, ``start`` and ``end`` for each match.
    """
    matches_by_kind = array(
        *(
            struct(
                lit(kind).alias("kind"),
                _matches(col("text"), pattern).alias("value"),
                transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
            )
            for kind, pattern in patterns.items()
        )
    )
    pairs = texts.select("digest", inline(matches_by_kind)).select(
        "digest", "kind", posexplode(arrays_zip("value", "gap"))
    )
    matches = pairs.select("digest", "kind", "pos", "col.*").filter(isnotnull("value"))
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("digest", "kind").orderBy("pos")
    )
    return matches.withColumn("end", end).select(
        "digest", "kind", "value", (col("end") - length("value")).alias("start"), "end"
    )


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Find the valid identifiers in ``texts`` (digest, text).

    Returns ``digest``, ``kind``, ``start``, ``end`` and the normalized ``entity`` key for each identifier.
    """
    value = col("value")
    entity = coalesce(
        *(
            when(
                (col("kind") == id_type.name) & id_type.is_valid(value),
                concat("kind", id_type.normalized(value)),
            )
            for id_type in IDENTIFIER_TYPES
        )
    )
    matches = locate_matches(
        texts, {id_type.name: id_type.pattern for id_type in IDENTIFIER_TYPES}
    )
    return matches.select(
        "digest", "kind", "start", "end", entity.alias("entity")
    ).filter(isnotnull("entity"))
