"""Text cleaning, normalization and hashing functions."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Java's \s and \w are ASCII-only, but the feeds contain non-breaking spaces and accented letters.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# A tag is '<', anything but '>', then '>'. Capturing the text since the previous tag anchors the
# match, so input with many unclosed '<' is scanned once instead of once per '<'.
_TEXT_THEN_TAG = r"\G((?:(?>[^<]+)|<>)*+)<(?>[^>]+)>"
_NAMED_ENTITY = r"&[a-zA-Z]++;"
_ACCENTED_LATIN = range(0x00C0, 0x1F00)
_LEGAL_FORM = r" (?:sa|sas|sasu|sarl)\z"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_non_empty(text: Column) -> Column:
    """Return true if the text is neither null nor empty."""
    return null_to_empty(text) != ""


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or whitespace-only, and null for null input."""
    return ~text.rlike(f"[^{WHITE_SPACE}]")


def collapse_white_space(text: Column) -> Column:
    """Collapse each whitespace run to one space and trim. The regex skips single plain spaces."""
    return trim(
        regexp_replace(text, f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]++|(?<! ))", " ")
    )


def normalize_text(text: Column) -> Column:
    """Lowercase the text and collapse whitespace. Null becomes ''."""
    return collapse_white_space(lower(null_to_empty(text)))


def strip_html(html: Column) -> Column:
    """Replace HTML tags and named entities with spaces, without decoding. Null becomes ''."""
    without_tags = regexp_replace(null_to_empty(html), _TEXT_THEN_TAG, "$1 ")
    return collapse_white_space(regexp_replace(without_tags, _NAMED_ENTITY, " "))


def build_description(missions: Column, profile_text: Column) -> Column:
    """Concatenate the missions array and the profile text, separated by spaces."""
    return concat(concat_ws(" ", missions), lit(" "), profile_text)


def dedup_key(title: Column, company: Column, city: Column) -> Column:
    """Return the MD5 of the normalized title, company and city, which identifies a vacancy across IDs and feeds."""
    return md5(
        concat_ws(
            "|", normalize_text(title), normalize_text(company), normalize_text(city)
        )
    )


def extract_city_name(normalized_city: Column) -> Column:
    """Strip the department prefix and district suffix, e.g. '75 - paris 08' becomes 'paris'."""
    without_department = regexp_replace(
        normalized_city, r"^(?:[0-9]{2,3}|2[ab]) - ", ""
    )
    return regexp_replace(without_department, r" [0-9]{1,2}\z", "")


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens of two or more characters. Null yields an empty array."""
    return array_distinct(
        regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{N}]{2,}+"), 0)
    )


def strip_accents(lowercase_text: Column) -> Column:
    """Remove precomposed and combining accents from lowercase Latin text."""
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code)) for code in _ACCENTED_LATIN
    }
    ascii_map = {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if parts[0] in string.ascii_lowercase
    }
    return regexp_replace(
        translate(lowercase_text, "".join(ascii_map), "".join(ascii_map.values())),
        r"\p{M}+",
        "",
    )


def normalize_company_name(name: Column) -> Column:
    """Normalize a company name to lowercase ASCII, removing accents, punctuation and any legal suffix."""
    unaccented = strip_accents(lower(name))
    return regexp_replace(
        trim(regexp_replace(unaccented, "[^a-z0-9]+", " ")), _LEGAL_FORM, ""
    )
