"""Configuration for the two job feeds."""

from dataclasses import dataclass, field

from offerlens import schemas


@dataclass(frozen=True)
class Feed:
    """Response layout and offer filtering rules for a job feed."""

    name: str
    source: str
    offers_field: str
    id_field: str
    title_field: str
    company_field: str
    place_field: str
    text_fields: tuple[str, ...]
    offer_fields: dict[str, str] = field(compare=False, repr=False)
    searched_by_region: bool = False
    # HTTP status the feed returns, with no body, when there are no results.
    no_content_status: int | None = None
    # Keep only offers with an office in this country.
    country: str | None = None
    # Pagination: more pages are signalled either by a full page of this size or by a page count in this field.
    full_page_size: int | None = None
    page_count_field: str | None = None

    def schema(self, *names: str) -> str:
        """Return the declared offer schema as DDL, optionally limited to the named fields."""
        return schemas.to_ddl(
            {name: self.offer_fields[name] for name in names or self.offer_fields}
        )


FT = Feed(
    name="ft",
    source="france-travail",
    offers_field="resultats",
    id_field="id",
    title_field="intitule",
    company_field="entreprise",
    place_field="lieuTravail",
    text_fields=("description",),
    offer_fields=schemas.FT_OFFER_FIELDS,
    searched_by_region=True,
    no_content_status=204,
    full_page_size=150,
)

WTTJ = Feed(
    name="wttj",
    source="wttj",
    offers_field="hits",
    id_field="objectID",
    title_field="name",
    company_field="organization",
    place_field="offices",
    text_fields=("key_missions", "profile"),
    offer_fields=schemas.WTTJ_OFFER_FIELDS,
    country="FR",
    page_count_field="nbPages",
)

# In priority order: when a vacancy appears in both feeds, FT has the more complete record.
FEEDS = (FT, WTTJ)


@dataclass(frozen=True)
class Hosts:
    """Hostnames used to build links."""

    search: str = "search.example"
    wttj: str = "wttj.example"
    ft: str = "ft.example"
