"""Skill tag extraction and normalization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, coalesce, lit, lower, sort_array

from offerlens.functions.matching import find_whole_words
from offerlens.vocabulary import SKILL_TERMS


def tag_skills(description: Column, terms: Iterable[str] = SKILL_TERMS) -> Column:
    """Return the sorted terms found as whole words in the description, ignoring case. Null yields an empty array."""
    return find_whole_words(lower(description), terms)


def skill_set(tags: Column | str = "skills_nlp") -> Column:
    """Sort stored tags and drop the nulls, empty strings and duplicates left by older runs."""
    return sort_array(array_except(coalesce(tags, array()), array(lit(""), lit(None))))
