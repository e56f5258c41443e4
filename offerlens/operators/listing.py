"""Build the offer listing displayed on the dashboard."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from offerlens.feeds import Hosts
from offerlens.functions import display, labels
from offerlens.schemas import PARTITION_COLUMN, POSTING_KEY

# Curated columns required by the listing. Descriptions account for most of the data size and are never read.
LISTED_COLUMNS = (
    PARTITION_COLUMN,
    *POSTING_KEY,
    "titre",
    "entreprise",
    "ville",
    "type_contrat",
    "remote",
    "experience_annees",
    "salaire_min",
    "salaire_max",
    "date_publication",
    "url_publique",
    "skills_nlp",
)


def with_posting_link(jobs: DataFrame, hosts: Hosts = Hosts()) -> DataFrame:
    """Add each row's ``url`` and an escaped HTML ``anchor`` around its title."""
    jobs_with_url = jobs.withColumn("url", display.posting_url(hosts))
    return jobs_with_url.withColumn("anchor", display.anchor(col("url"), col("titre")))


def build_listing_view(
    jobs: DataFrame,
    *passthrough_cols: str,
    hosts: Hosts = Hosts(),
    as_of: date | None = None
) -> DataFrame:
    """Select ``passthrough_cols`` unchanged, followed by the formatted display columns."""
    return with_posting_link(jobs, hosts).select(
        *passthrough_cols,
        when(labels.is_new(as_of), "NEW").otherwise("").alias("badge"),
        col("anchor").alias("titre_link"),
        display.format_date(col("date_publication")).alias("date_text"),
        "entreprise",
        "ville",
        labels.contract_group().alias("contrat"),
        display.format_salary(col("salaire_min"), col("salaire_max")).alias("salaire"),
        labels.remote_label(display.NOT_STATED).alias("remote"),
        labels.experience_band().alias("experience"),
        display.skills_preview(col("skills_nlp")).alias("skills"),
    )
