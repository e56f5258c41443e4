"""Queries that expose the output of each curation step per distinct raw offer and run date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, datediff, size, sort_array

from offerlens.feeds import FEEDS, FT, WTTJ, Feed
from offerlens.functions import text
from offerlens.operators import curation, quality
from offerlens.schemas import PARTITION_COLUMN
from offerlens.sources.tables import DataFolder

_SALARY_COLUMNS = ("salaire_min", "salaire_max", "salaire_periode")


def with_skills_as_text(jobs: DataFrame) -> DataFrame:
    """Convert skill tags to a sorted, comma-separated string for flat output."""
    return jobs.withColumn("skills_nlp", array_join(sort_array("skills_nlp"), ","))


def read_distinct_offers(data: DataFolder, feed: Feed) -> DataFrame:
    """Read a feed's raw offers, deduplicated by id and run date."""
    return data.offers([feed])[feed].dropDuplicates([feed.id_field, "run_date"])


def read_normalized_columns(
    data: DataFolder, *columns: str, feeds: tuple[Feed, ...] = FEEDS
) -> DataFrame:
    """Read the given normalized columns, scanning only their source fields and shuffling only the selected values."""
    jobs = curation.union_sources(data.offers(feeds))
    return jobs.select(
        "source", col(PARTITION_COLUMN).alias("run_date"), "job_id", *columns
    ).distinct()


def build_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML from each WTTJ offer's profile and combine it with the missions into a description."""
    offers = read_distinct_offers(DataFolder(spark, data_dir), WTTJ).withColumnRenamed(
        WTTJ.id_field, "job_id"
    )
    cleaned = offers.withColumn("profile_text", text.strip_html(col("profile")))
    description = text.build_description(col("key_missions"), col("profile_text"))
    return cleaned.select(
        "run_date", "job_id", "profile_text", description.alias("description_full")
    )


def tag_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skills from each FT description by whole-word matching."""
    data = DataFolder(spark, data_dir)
    return (
        curation.with_skills(
            curation.union_sources(data.offers([FT])), data.skill_terms()
        )
        .select(
            col(PARTITION_COLUMN).alias("run_date"),
            "job_id",
            array_join("skills_nlp", ",").alias("skills"),
            size("skills_nlp").alias("n_skills"),
        )
        .distinct()
    )


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse FT's free-text salary labels into annual bounds and the stated pay period."""
    return read_normalized_columns(
        DataFolder(spark, data_dir), *_SALARY_COLUMNS, feeds=(FT,)
    ).drop("source")


def annualize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert WTTJ's daily and monthly salary bounds to annual amounts."""
    return read_normalized_columns(
        DataFolder(spark, data_dir), *_SALARY_COLUMNS, feeds=(WTTJ,)
    ).drop("source")


def parse_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's required experience into whole years."""
    return read_normalized_columns(DataFolder(spark, data_dir), "experience_annees")


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each offer's contract and remote-work codes to the shared vocabulary."""
    return read_normalized_columns(
        DataFolder(spark, data_dir), "type_contrat", "remote"
    )


def publication_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's publication date and its age in days as of the run date."""
    offers = read_normalized_columns(DataFolder(spark, data_dir), "date_publication")
    return offers.withColumn("age_days", datediff("run_date", "date_publication"))


def dedup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's deduplication key, a fingerprint of its title, company and city."""
    return read_normalized_columns(DataFolder(spark, data_dir), "dedup_key")


def _normalize_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return curation.with_skills(
        curation.normalize_offers(read_distinct_offers(data, feed), feed),
        data.skill_terms(),
    )


def normalize_ft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize FT offers to the shared 21-column schema."""
    return with_skills_as_text(_normalize_feed(spark, data_dir, FT))


def normalize_wttj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize WTTJ offers to the shared 21-column schema."""
    return with_skills_as_text(_normalize_feed(spark, data_dir, WTTJ))


def dedup_cross_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each offer in both feeds to the record that survives deduplication on its run date."""
    jobs = curation.union_sources(DataFolder(spark, data_dir).offers())
    return curation.trace_survivors(jobs).withColumnRenamed(
        PARTITION_COLUMN, "run_date"
    )


def validate_raw_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per validation rule, the raw offers with values that curation would drop or corrupt."""
    return quality.validate_raw_offers(DataFolder(spark, data_dir).offers())


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies present in both feeds, by exact key and after normalizing location formats."""
    return quality.feed_overlap(
        curation.union_sources(DataFolder(spark, data_dir).offers())
    )


def dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often deduplication drops a salary, link or other value that the surviving offer lacks."""
    data = DataFolder(spark, data_dir)
    return quality.dedup_losses(
        curation.union_sources(data.offers()), data.skill_terms()
    )
