"""Links and display formatting for the offer listing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_number,
    lit,
    replace,
    size,
    when,
)

from offerlens.feeds import WTTJ, Hosts
from offerlens.functions.text import is_non_empty, null_to_empty

NOT_STATED = "N/R"

# Escape the ampersand first to avoid double-escaping the other entities.
_HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"))


def public_url(organization_slug: Column, job_slug: Column, host: str) -> Column:
    """Build the URL of a WTTJ offer, or return null if either slug is null or empty."""
    url = concat(
        lit(f"https://{host}/fr/companies/"), organization_slug, lit("/jobs/"), job_slug
    )
    return when(is_non_empty(organization_slug) & is_non_empty(job_slug), url)


def posting_url(hosts: Hosts = Hosts()) -> Column:
    """Return a curated row's public WTTJ URL, falling back to a web search restricted to its feed's site."""
    is_wttj = col("source") == WTTJ.source
    search_terms = concat_ws(
        " ", null_to_empty(col("titre")), null_to_empty(col("entreprise"))
    )
    search_url = concat(
        lit(f"https://{hosts.search}/search?q="),
        replace(search_terms, lit(" "), lit("+")),
        lit("+site:"),
        when(is_wttj, hosts.wttj).otherwise(hosts.ft),
    )
    return coalesce(when(is_wttj, col("url_publique")), search_url)


def escape_html(text: Column) -> Column:
    """Escape feed text for use in an HTML element or a double-quoted attribute."""
    for character, entity in _HTML_ESCAPES:
        text = replace(text, lit(character), lit(entity))
    return text


def anchor(url: Column, text: Column) -> Column:
    """Build an HTML link that opens in a new tab."""
    return concat(
        lit('<a href="'),
        escape_html(url),
        lit('" target="_blank">'),
        escape_html(null_to_empty(text)),
        lit("</a>"),
    )


def format_euros(amount: Column) -> Column:
    """Format an amount in euros, e.g. '42,500 €'."""
    return concat(format_number(amount, 0), lit(" €"))


def format_salary(min_salary: Column, max_salary: Column) -> Column:
    """Format a salary range, e.g. '40,000-50,000 €'. Zero is treated as missing."""
    return (
        when(coalesce(min_salary, lit(0)) == 0, NOT_STATED)
        .when(coalesce(max_salary, lit(0)) == 0, format_euros(min_salary))
        .otherwise(
            concat(format_number(min_salary, 0), lit("-"), format_euros(max_salary))
        )
    )


def format_date(day: Column) -> Column:
    """Format a date as dd/MM/yyyy (French convention)."""
    return date_format(day, "dd/MM/yyyy")


def skills_preview(tags: Column, max_tags: int = 4) -> Column:
    """Format the first ``max_tags`` non-null tags as a comma-separated string, in stored order."""
    preview_tags = F.slice(array_compact(tags), 1, max_tags)
    return when(size(preview_tags) > 0, array_join(preview_tags, ", ")).otherwise(
        NOT_STATED
    )
