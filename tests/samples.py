"""Test data builders. All offers, employers and malformed responses here are synthetic."""

import hashlib
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlens.feeds import FT, WTTJ, Feed
from offerlens.sources.tables import SCHEMAS
from offerlens.vocabulary import REGIONS, ROLE_RULES, SKILL_TERMS

FIRST_DAY = date(2024, 2, 27)


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def key(name) -> str:
    return hashlib.md5(str(name).encode()).hexdigest()


def make_job(job_id, on: int = 0, **overrides) -> dict:
    """Build a curated job row. Nullable columns default to null."""
    row = {
        "job_id": str(job_id),
        "source": FT.source,
        "date_partition": day(on),
        "skills_nlp": [],
    }
    return row | {"dedup_key": key(job_id)} | overrides


def page(
    feed: Feed,
    search_no: int,
    page_no: int,
    offers: list = (),
    on: int = 0,
    **overrides,
) -> dict:
    """Build a row for a landed API response page containing the given offers."""
    return {
        "search_no": search_no,
        "page_no": page_no,
        "run_date": day(on),
        "role": "Data Engineer",
        "region_code": "11" if feed == FT else None,
        "status": 200,
        "fetched_at": datetime(2024, 2, 27, 7, tzinfo=UTC)
        + timedelta(days=on, minutes=search_no),
        "body": json.dumps({feed.offers_field: list(offers)}, ensure_ascii=False),
    } | overrides


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


_LONG_TITLE = "lead data engineer cloud azure python sql spark équipe produit paiements télétravail"
TITLES = [
    None,
    "",
    "  \t",
    "H/F",
    "Data Engineer",
    "DATA  ENGINEER ",
    "data engineer",
    "Data Engineer H/F",
    "Senior Cloud Data Engineer",
    "Cloud Data Engineer",
    "Business Analyste",
    "Cloud DevOps",
    "Ingénieur sécurité",
    "Développeur Full Stack",
    "Développeur Full Stack",
    'QA <b>"R&D"</b> 100% 🚀',
    "data_engineer\nd'études",
    _LONG_TITLE,
    f"{_LONG_TITLE} senior cdi",
    _LONG_TITLE.removeprefix("lead data "),
]
COMPANIES = [
    None,
    "",
    " ",
    "---",
    "Banque Catalane",
    "Fictiva Conseil",
    "FICTIVA CONSEIL SAS",
    "Fictiva  Conseils",
    "Fictivà Conseilz",
    "Fictivà Conseil S.A.",
    "Nulla SA",
    "Nullo",
    "Nulla sa sarl",
    "Œuvre & Fils\x1f",
    "東京",
]
PLACES = [
    None,
    "",
    "Paris",
    " paris ",
    "75 - Paris 08",
    "2A - Ajaccio",
    "971 - Basse-Terre",
    "69 - LYON",
    "38 - Seyssinet-Pariset",
    "Toulouse",
    "ÎLE-DE-FRANCE",
]
TEXTS = [
    None,
    "",
    " ",
    "R&D, scikit-learn",
    "nosql réseau python_legacy spark3",
    "AZURE SYNAPSE; CI/CD/Terraform",
    "power  bi, power bi",
    "r",
    "𝐀sql 🚀python java² ér",
    'C++ et .NET, "c#"\r\nSQL \\',
    "<<>a<b>c<",
    "<p>R&amp;D&#39;s</p><script>docker</script>",
    "<a\nhref='aws'>Git</a> < 3 &; &eacute",
    "mot " * 9000 + "Kafka",
]
SALARY_LABELS = [
    None,
    "",
    "Selon profil",
    "Annuel de 45000 Euros",
    "Annuel de 45000 sur 13 mois",
    "12.5",
    "1.2.3",
    "7. à ,8",
    "Mensuel de 3 000,50 à 3500",
    "Mensuel de 3000 à 3500 + restaurant",
    "Horaire de 16,15 à 16,40",
    "15000-200000",
    "40 000 à 50 000",
    "HEURE 9999999 - 20",
    "2147483647,9 à 2147483648",
    "9" * 400 + " à 5",
    "٣٠ à ٤٠",
]
TIMESTAMPS = [
    None,
    "",
    "2024-02-26",
    " 2024-02-25T23:59:59-11:00\n",
    "2024-03-09 10:00",
    "30/01/2024",
    "2024-02-30T00:00:00Z",
    "2024-2-3",
    "2024-02-26x",
    "2024-02-26\t10:00",
    "1582-10-10T00:00:00Z",
    "9999-12-31",
]
TAGS = [None, "", "sql", "SQL", "python", "spark", "aws", "power bi", "é", "a,b"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables from random combinations of the edge cases above. A third of the rows share one vacancy."""
    rng = random.Random(seed)
    tables = {
        "curated_jobs": _make_edge_case_jobs(rng),
        **_make_edge_case_lookup_tables(),
        "saved_searches": _make_edge_case_searches(rng),
    }
    for feed in (FT, WTTJ):
        tables[f"{feed.name}_offers"] = _add_duplicates(
            rng,
            [
                _make_edge_case_offer(
                    rng, feed, str(offer_id), [float("nan"), float("inf")]
                )
                | {"run_date": day(day_offset)}
                for offer_id in range(150)
                for day_offset in rng.sample([0, 1, 2, 4], 2)
            ],
        )
        tables[f"{feed.name}_pages"] = _add_duplicates(
            rng, _make_edge_case_pages(rng, feed)
        )
    posting_keys = sorted(
        {(row["source"], row["job_id"]) for row in tables["curated_jobs"]}
    ) + [("wttj", "unknown")]
    tables["role_labels"] = [
        {
            "source": source,
            "job_id": job_id,
            "role_class": rng.choice(["DevOps", "Autre"]),
        }
        for source, job_id in posting_keys[::-2]
    ]
    for feed in (FT, WTTJ):
        tables[f"{feed.name}_page_log"] = [
            row for row in tables[f"{feed.name}_pages"] if rng.random() < 0.7
        ]
    return tables


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _random_nullable_list(
    rng: random.Random, values: list, max_size: int = 3
) -> list | None:
    return (
        None if rng.random() < 0.15 else rng.choices(values, k=rng.randint(0, max_size))
    )


def _make_edge_case_offer(
    rng: random.Random, feed: Feed, offer_id: str | None, non_finite: list[float]
) -> dict:
    choice = rng.choice
    title, company, city = choice(
        [
            ("Data Engineer", "Fictiva Conseil", "Paris"),
            (
                choice(TITLES),
                "Fictiva Conseil",
                choice(["75 - Paris 08", "Paris", "Lyon", "Nice"]),
            ),
            (choice(TITLES), choice(COMPANIES), choice(PLACES)),
        ]
    )
    if feed == FT:
        return {
            "id": offer_id,
            "intitule": title,
            "description": choice(TEXTS),
            "dateCreation": choice(TIMESTAMPS),
            "entreprise": {"nom": company} if company != "" else None,
            "lieuTravail": {"libelle": city},
            "typeContrat": choice(
                [None, "", "CDI intérimaire", "mis", " CDD", "SAI", "AL"]
            ),
            "experienceLibelle": choice(
                [
                    None,
                    "",
                    "DÉBUTANT ou 2 ans",
                    "Debutant",
                    "18 Mois",
                    "2.5 ans",
                    "9" * 11,
                ]
            ),
            "salaire": (
                {"libelle": choice(SALARY_LABELS)} if rng.random() < 0.9 else None
            ),
            "secteurActiviteLibelle": choice([None, "Conseil"]),
            "trancheEffectifEtab": choice([None, "1 à 9 salariés"]),
            "formations": _random_nullable_list(
                rng, [None, {"niveauLibelle": None}, {"niveauLibelle": "Bac+5"}]
            ),
        }
    numbers = [
        None,
        0.0,
        -0.9,
        2.9,
        500.5,
        15000.0,
        45000.0,
        2147483647.5,
        3e9,
        *non_finite,
    ]
    office = {
        "city": city,
        "state": choice(PLACES),
        "country_code": choice(["FR", "FR", "FR", "fr", None]),
    }
    organization = {
        "name": company,
        "slug": choice([None, "", "fictiva"]),
        "nb_employees": choice([None, -1, 12, 2**31]),
    }
    return {
        "objectID": offer_id,
        "name": title,
        "slug": choice([None, "", 'é"job']),
        "published_at": choice(TIMESTAMPS),
        "organization": organization if company != "" else None,
        "offices": choice(
            [
                None,
                [],
                [None, office],
                *[[office]] * 5,
                [office, {"city": "Nice", "country_code": "FR"}],
            ]
        ),
        "contract_type": choice(
            [None, "", "FULL_TIME", "part_time", "temporary", "Graduate", "freelance "]
        ),
        "remote": choice([None, "partial", "Fulltime", "no", "unknown"]),
        "experience_level_minimum": choice(numbers),
        "salary_minimum": choice(numbers),
        "salary_maximum": choice(numbers),
        "salary_period": choice([None, "daily", "monthly", "Monthly", "hourly"]),
        "salary_currency": choice([None, "EUR", "eur", ""]),
        "sectors": _random_nullable_list(
            rng, [None, {"parent_name": None}, {"parent_name": "Tech"}]
        ),
        "key_missions": _random_nullable_list(rng, [None, "", " Power", "BI <b>"]),
        "profile": choice(TEXTS),
        "url_publique": choice([None, "", "https://wttj.example/a"]),
    }


def _make_edge_case_pages(rng: random.Random, feed: Feed) -> list[dict]:
    field = feed.offers_field
    valid_responses = [
        {"status": 206},
        {"status": 204},
        {"status": 399},
        {"body": " {}\n"},
    ] + [
        {"body": json.dumps({field: value})} for value in (None, "none", {"id": "1"}, 5)
    ]
    invalid_responses = (
        [{"status": status} for status in (None, 400, 429, 503)]
        + [{"status": 204, "body": None}]
        + [
            {"body": body}
            for body in (
                None,
                "",
                "null",
                "[]",
                "[{}]",
                "<html>",
                "{} x",
                "{}}",
                "{},{}",
                "{'a': 1}",
                f'{{"{field}": [{{"id": "1", "objectID": "1"}}, {{"id":',
            )
        ]
    )
    pages = []
    for search_no, overrides in enumerate(
        [{}] * 25 + valid_responses + invalid_responses
    ):
        search = {
            "role": rng.choice(
                ["Data Engineer", "DevOps", "Développeur", "Developpeur", "Unplanned"]
            )
        }
        for page_no in range(3):
            ids = rng.choices(
                [None, "", *"777777777777", *map(str, range(40))], k=rng.randint(0, 6)
            )
            offers = [
                _make_edge_case_offer(rng, feed, offer_id, []) for offer_id in ids
            ]
            day_offset = search_no % 3 + (page_no == 2 and search_no % 2)
            for offer in offers:
                offer.pop("url_publique", None)
                del offer[rng.choice(list(offer))]
                offer[["Extra", "extra", "Extra", "late"][day_offset]] = rng.choice(
                    [None, 1, {"deep": [None]}]
                )
            offers += rng.choice([[], [], [None], [5, "text"]])
            pages.append(
                page(
                    feed,
                    search_no,
                    page_no,
                    offers,
                    day_offset,
                    **search,
                    **(overrides if page_no == 2 else {}),
                )
            )
    return pages + [page(feed, 99, 0, on=5 if feed == FT else 6, status=500)]


def _make_edge_case_jobs(rng: random.Random) -> list[dict]:
    choice = rng.choice
    salaries = [
        None,
        None,
        0,
        -1200,
        15000,
        15001,
        199999,
        200000,
        2**31 - 1,
        -(2**31),
        *range(40000, 40030, 3),
    ]

    def generate_fields() -> dict:
        return {
            "titre": choice(TITLES),
            "entreprise": choice(COMPANIES),
            "ville": choice(PLACES),
            "region": choice(PLACES),
            "type_contrat": choice(
                [None, "", "CDI", "CDI", "CDI", "CDI", "CDD", "cdi", "Intérim"]
            ),
            "remote": choice(
                [None, "fulltime", "hybrid", "punctual", "no", "Fulltime"]
            ),
            "experience_annees": choice([None, -1, 2, 3, 5, 6]),
            "salaire_min": choice(salaries),
            "salaire_max": choice(salaries),
            "salaire_periode": choice([None, "annuel"]),
            "secteur": choice([None, "", "Non renseigné", "Tech"]),
            "description_full": choice(TEXTS[:-1]),
            "taille_entreprise": choice(
                [
                    None,
                    "",
                    "199",
                    "200",
                    " +5001\t",
                    "5000",
                    "-3",
                    "1e4",
                    "9" * 30,
                    "1 à 9",
                ]
            ),
            "date_publication": choice(
                [None, date(1969, 12, 28), *map(day, (-84, -83, -24, -9, -2, 4, 5, 30))]
            ),
            "url_publique": choice([None, "", 'https://wttj.example/?a=1&b="2"']),
            "skills_nlp": choice(
                [["python", "sql", "spark"], rng.choices(TAGS, k=rng.randint(0, 7))]
            ),
            "dedup_key": key(choice([0, rng.randrange(400), rng.randrange(400)])),
        }

    rows = []
    for source, job_no in (
        (source, job_no)
        for source in (FT.source, WTTJ.source, "other")
        for job_no in range(90)
    ):
        fields = generate_fields()
        for day_offset in sorted(rng.sample([0, 1, 2, 4, 5, 7], rng.randint(1, 5))):
            fields |= {
                name: value
                for name, value in generate_fields().items()
                if rng.random() < 0.1
            }
            rows.append(
                make_job(
                    f"{'é🚀～ '[job_no % 4]}{job_no}".strip(),
                    day_offset,
                    source=source,
                    **fields,
                )
            )
    return rng.sample(rows, len(rows))


def _make_edge_case_lookup_tables() -> dict[str, list[dict]]:
    rules = [rule._asdict() for rule in ROLE_RULES] + [
        {"rule_no": -5, "role_class": "Remote", "keywords": [None, "100%", "Cloud"]},
        {"rule_no": 2**40, "role_class": "DevOps", "keywords": ["data", "(.*"]},
        {"rule_no": 0, "role_class": "Never", "keywords": []},
    ]
    regions = [(region.code, region.name, region.keywords) for region in REGIONS]
    regions += [("01", "Nowhere", [None]), ("02", "Corse", ["par", "terre"])]
    roles = [
        ("Data Engineer",) * 2,
        ("DevOps",) * 2,
        ("data", "DevOps"),
        ("Développeur", "Developpeur"),
        ("100%",) * 2,
    ]
    return {
        "skill_terms": [
            {"term": term}
            for term in (*SKILL_TERMS, "c", "c++", "c#", ".net", "net", "r&d")
        ],
        "role_rules": rules[::-1],
        "search_regions": [
            dict(zip(("region_code", "region_name", "keywords"), region))
            for region in regions
        ],
        "search_roles": [{"role": role, "ft_role": ft_role} for role, ft_role in roles],
    }


def _make_edge_case_searches(rng: random.Random) -> list[dict]:
    return [{"search_id": -1}] + [
        {
            "search_id": search_id,
            "roles": _random_nullable_list(
                rng,
                [
                    None,
                    "",
                    "Data",
                    "DATA ENGINEER",
                    "data_engineer",
                    "100%",
                    "d'études",
                    "%",
                ],
            ),
            "source": rng.choice([None, None, "", FT.source, "WTTJ"]),
            "contracts": _random_nullable_list(rng, [None, "CDI", "CDI", ""], 2),
            "bands": _random_nullable_list(
                rng, [None, "Non renseigné", "Junior (0-2 ans)", "Expert"], 2
            ),
            "regions": _random_nullable_list(
                rng,
                [None, "Île-de-France", "Auvergne-Rhône-Alpes", "Corse", "Atlantide"],
            ),
            "max_age_days": rng.choice([None, 0, 2, 30, -3, 2**31 - 1]),
        }
        for search_id in range(60)
    ]
