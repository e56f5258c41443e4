"""Search text for many literal terms in a single pass.

The terms are combined into one trie-style regex that tests shared prefixes once, so the cost scales with
text length and is nearly independent of the number of terms.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import batched, groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    flatten,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
)

from offerlens.functions.literals import map_lookup
from offerlens.functions.text import WORD_CHARACTERS, null_to_empty

_NEVER_MATCH_PATTERN = "(?!)"
_BRANCHES_PER_TEST = 5


def build_alternation_regex(terms: Iterable[str]) -> str:
    """Build a regex that matches any of the literal terms, preferring the longest match."""
    branches = {}
    for first_char, group in groupby(
        sorted(set(terms), reverse=True), key=lambda term: term[:1]
    ):
        group_terms = list(group)
        prefix = commonprefix(group_terms)
        suffix_pattern = (
            build_alternation_regex(term[len(prefix) :] for term in group_terms)
            if len(group_terms) > 1
            else ""
        )
        branches[first_char] = re.escape(prefix) + suffix_pattern

    alternatives = list(branches.values())
    if len(branches) > 2 * _BRANCHES_PER_TEST and "" not in branches:
        # Branches are tried sequentially; a one-character lookahead skips a whole batch at once.
        alternatives = [
            f"(?=[{re.escape(''.join(first_chars))}])(?:{'|'.join(map(branches.get, first_chars))})"
            for first_chars in batched(branches, _BRANCHES_PER_TEST)
        ]
    return f"(?:{'|'.join(alternatives)})" if alternatives else _NEVER_MATCH_PATTERN


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms as a substring. Null if the text is null."""
    return text.rlike(build_alternation_regex(terms))


def find_whole_words(text: Column, terms: Iterable[str]) -> Column:
    """Return the sorted terms that occur as whole words, with no adjacent letter, digit or underscore.

    Matches may overlap: 'azure synapse' also yields 'azure' and 'synapse' if they are terms.
    """
    terms = set(terms)
    # The lookahead is zero-width, so a term that starts inside another match is also found.
    pattern = f"[^{WORD_CHARACTERS}](?=({build_alternation_regex(terms)})(?![{WORD_CHARACTERS}]))"
    longest_matches = regexp_extract_all(
        concat(lit(" "), null_to_empty(text)), lit(pattern), 1
    )
    word_ends = {
        term: [end.start() for end in re.finditer(r"\W|\Z", term)] for term in terms
    }
    return _expand_matches(
        longest_matches,
        {
            term: terms.intersection(term[:end] for end in word_ends[term])
            for term in terms
        },
    )


def find_keyword_labels(
    text: Column, keyword_labels: Iterable[tuple[str, str]]
) -> Column:
    """Return the sorted labels of the (keyword, label) pairs whose keyword is a substring of the text."""
    labels_by_keyword = defaultdict(set)
    for keyword, label in keyword_labels:
        labels_by_keyword[keyword].add(label)
    longest_matches = regexp_extract_all(
        text, lit(f"(?=({build_alternation_regex(labels_by_keyword)}))"), 1
    )
    expansions = {
        keyword: {
            label
            for end in range(len(keyword) + 1)
            for label in labels_by_keyword.get(keyword[:end], ())
        }
        for keyword in labels_by_keyword
    }
    return coalesce(_expand_matches(longest_matches, expansions), array())


def _expand_matches(matches: Column, expansions: Mapping[str, set[str]]) -> Column:
    """Map each match through ``expansions`` and return the sorted, distinct values.

    The regex captures only the longest term at each position, so expansion recovers the shorter prefix matches.
    """
    lookup = {
        term: sorted(values)
        for term, values in sorted(expansions.items())
        if values != {term}
    }

    def expand_term(term: Column) -> Column:
        return coalesce(map_lookup(lookup, term, "ARRAY<STRING>"), array(term))

    return sort_array(
        array_distinct(flatten(transform(array_distinct(matches), expand_term)))
    )
