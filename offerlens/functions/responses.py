"""Parse landed pages, each holding the ``status`` and JSON ``body`` of one feed response."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    greatest,
    left,
    length,
    lit,
    map_filter,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

from offerlens.feeds import Feed

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column, strict: bool = True) -> Column:
    """Check whether the text is exactly one complete JSON object. Never null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with a trailing sentinel, which must parse as the second and last element. No payload fields are materialised.
    """
    wrapped = concat(lit("["), text, lit(',{"_end_of_body":true}]'))
    elements = from_json(
        wrapped, "ARRAY<STRUCT<_end_of_body: BOOLEAN>>", _STRICT_JSON if strict else {}
    )
    expected = array(
        *(
            struct(lit(flag).cast("BOOLEAN").alias("_end_of_body"))
            for flag in (None, True)
        )
    )
    return elements.eqNullSafe(expected)


def parse_json_array(text: Column) -> Column:
    """Return the elements as strings, or null unless the text is exactly one complete JSON array. See ``is_json_object``."""
    arrays = from_json(
        concat(lit("["), text, lit(',["_end_of_file"]]')), "ARRAY<ARRAY<STRING>>"
    )
    sentinel = array(array(lit("_end_of_file")))
    return _evaluate_once(
        arrays, lambda parsed: when(F.slice(parsed, 2, 2) == sentinel, get(parsed, 0))
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it only once even if ``func`` references it repeatedly."""
    return transform(array(expr), func)[0]


def _is_no_content(feed: Feed) -> Column:
    if feed.no_content_status is None:
        return lit(False)
    return col("status").eqNullSafe(feed.no_content_status)


def page_error_type(feed: Feed) -> Column:
    """Return the page's error type ('no_response', 'http_error' or 'bad_body'), or null for a valid page."""
    status = col("status")
    return (
        when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(~_is_no_content(feed) & ~is_json_object(col("body")), "bad_body")
    )


def extract_page_offers(feed: Feed) -> Column:
    """Extract a valid page's offers as individual JSON strings, preserving undeclared fields.

    Non-object elements become null and keep their position. A string containing a serialized object parses the same
    as the object itself, so the rare body that may contain one is reparsed with its strings' leading braces blanked.
    """

    def parse_elements(body: Column) -> Column:
        return from_json(body, f"{feed.offers_field} ARRAY<STRING>", _STRICT_JSON)[
            feed.offers_field
        ]

    def nullify_non_objects(elements: Column) -> Column:
        may_have_quoted_object = body.contains('"{') | body.contains(r'"\u007')
        masked_elements = when(
            may_have_quoted_object,
            parse_elements(regexp_replace(body, r'"(\{|\\u007[bB])', '" ')),
        ).otherwise(elements)
        return zip_with(
            elements,
            masked_elements,
            lambda element, masked: when(masked.startswith("{"), element),
        )

    body = col("body")
    return coalesce(
        when(
            ~_is_no_content(feed),
            _evaluate_once(parse_elements(body), nullify_non_objects),
        ),
        array(),
    )


def infer_last_page(feed: Feed, n_offers: Column) -> Column:
    """Infer from a valid page the highest ``page_no`` known to exist for its search."""
    page_no = col("page_no")
    if feed.page_count_field is None:
        return page_no + (n_offers >= feed.full_page_size).cast("INT")
    n_pages = from_json("body", f"{feed.page_count_field} INT", _STRICT_JSON)[
        feed.page_count_field
    ]
    return greatest(page_no, coalesce(n_pages.cast("BIGINT"), lit(0)) - 1)


def parse_offer(offer_json: Column, feed: Feed, *fields: str) -> Column:
    """Parse an offer into a struct of the requested schema fields plus those needed for filtering."""
    filter_fields = (
        [feed.id_field, feed.place_field] if feed.country else [feed.id_field]
    )
    return from_json(offer_json, feed.schema(*filter_fields, *fields))


def in_country(offer: Column, offer_json: Column, feed: Feed) -> Column:
    """Check whether an offer has an office in the feed's country. Always true if the feed has no country filter.

    One malformed entry makes the whole parsed array null, so fall back to parsing each entry from the raw JSON.
    """
    if feed.country is None:
        return lit(True)
    entries = from_json(offer_json, f"{feed.place_field} ARRAY<STRING>")[
        feed.place_field
    ]
    fallback_countries = transform(
        entries, lambda entry: get_json_object(entry, "$.country_code")
    )
    countries = coalesce(offer[feed.place_field]["country_code"], fallback_countries)
    return coalesce(array_contains(countries, feed.country), lit(False))


def with_json_field(json_object: Column, name: str, value: Column) -> Column:
    """Append a field to a compact JSON object, replacing any of the same name. The object must have other fields."""
    options = {"ignoreNullFields": "false"}
    other_fields = map_filter(
        from_json(json_object, "MAP<STRING, VARIANT>"), lambda key, _: key != name
    )
    base_json = coalesce(
        when(json_object.contains(f'"{name}":'), to_json(other_fields, options)),
        json_object,
    )
    field_suffix = substr(to_json(struct(value.alias(name)), options), lit(2))
    return _evaluate_once(
        base_json,
        lambda text: concat(left(text, length(text) - 1), lit(","), field_suffix),
    )
