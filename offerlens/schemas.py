"""Explicit schemas. Schema inference is not used, so a field missing from an entire partition reads as null."""

PAGE_SCHEMA = """
    search_no BIGINT, page_no BIGINT, run_date DATE, role STRING, region_code STRING,
    fetched_at TIMESTAMP, status INT, body STRING
"""

FT_OFFER_FIELDS = {
    "id": "STRING",
    "intitule": "STRING",
    "description": "STRING",
    "dateCreation": "STRING",
    "entreprise": "STRUCT<nom: STRING>",
    "lieuTravail": "STRUCT<libelle: STRING>",
    "typeContrat": "STRING",
    "experienceLibelle": "STRING",
    "salaire": "STRUCT<libelle: STRING>",
    "secteurActiviteLibelle": "STRING",
    "trancheEffectifEtab": "STRING",
    "formations": "ARRAY<STRUCT<niveauLibelle: STRING>>",
}

WTTJ_OFFER_FIELDS = {
    "objectID": "STRING",
    "name": "STRING",
    "slug": "STRING",
    "published_at": "STRING",
    "organization": "STRUCT<name: STRING, slug: STRING, nb_employees: BIGINT>",
    "offices": "ARRAY<STRUCT<city: STRING, state: STRING, country_code: STRING>>",
    "contract_type": "STRING",
    "remote": "STRING",
    "experience_level_minimum": "DOUBLE",
    "salary_minimum": "DOUBLE",
    "salary_maximum": "DOUBLE",
    "salary_period": "STRING",
    "salary_currency": "STRING",
    "sectors": "ARRAY<STRUCT<parent_name: STRING>>",
    "key_missions": "ARRAY<STRING>",
    "profile": "STRING",
    "url_publique": "STRING",
}

JOB_FIELDS = {
    "job_id": "STRING",
    "source": "STRING",
    "titre": "STRING",
    "entreprise": "STRING",
    "ville": "STRING",
    "region": "STRING",
    "type_contrat": "STRING",
    "remote": "STRING",
    "experience_annees": "INT",
    "salaire_min": "INT",
    "salaire_max": "INT",
    "salaire_periode": "STRING",
    "secteur": "STRING",
    "taille_entreprise": "STRING",
    "niveau_etudes": "STRING",
    "description_full": "STRING",
    "date_publication": "DATE",
    "url_publique": "STRING",
    "date_partition": "DATE",
    "skills_nlp": "ARRAY<STRING>",
    "dedup_key": "STRING",
}

# The run date of a curated row, and the composite key that identifies a posting across days.
PARTITION_COLUMN = "date_partition"
POSTING_KEY = ("source", "job_id")
# The same columns as a shuffle key. Spark sorts faster when the high-cardinality column comes first.
POSTING_SORT_KEY = ("job_id", "source")


def to_ddl(fields: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


JOB_SCHEMA = to_ddl(JOB_FIELDS)
