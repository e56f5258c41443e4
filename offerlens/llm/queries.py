"""Run each corpus operator with production parameters on the full tables in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from offerlens.llm import neighbours, quality, sanitizing
from offerlens.llm.chosen_path import chosen_path_join
from offerlens.llm.collisions import link_near_duplicates
from offerlens.llm.identifiers import IDENTIFIER_TYPES
from offerlens.llm.main_text import extract_main_text
from offerlens.llm.mixing import mix_sources
from offerlens.llm.packing import pack_by_retrieval
from offerlens.llm.passages import find_passages
from offerlens.llm.tokens import Vocabulary
from offerlens.llm.training_order import write_training_order
from offerlens.sources import files
from offerlens.sources.workspace import generate_scratch_path

log = logging.getLogger(__name__)

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_STEP = 20
MIN_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("STRING").cast("BINARY")) % 5 == 0


def train_quality_model(
    statistics: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit a quality model on the labels outside the holdout set."""
    return quality.fit_quality_model(statistics, labels.filter(~is_held_out()))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on the training split and return a ``score`` for every document."""
    statistics = quality.compute_document_statistics(docs)
    return train_quality_model(statistics, labels).score(statistics)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact or near-duplicate passages of at least 50 words that a document shares with an earlier one."""
    return find_passages(table(spark, data_dir, "documents"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as shuffled token shards to the shared scratch directory and return each sequence's location."""
    output_dir = generate_scratch_path(spark, "token-shards")
    log.info("Writing token shards to %s", output_dir)
    return write_training_order(
        table(spark, data_dir, "documents"),
        output_dir,
        Vocabulary.load(TOKENIZER_FILE, END_ID),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing navigation, ads and markup."""
    return extract_main_text(table(spark, data_dir, "pages"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding the vector itself."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and links, using a Jaccard threshold of 0.8 on five-word shingles."""
    return chosen_path_join(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and links within its label, at a cosine similarity threshold of 0.98."""
    return link_near_duplicates(table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts by type, a hash of the PII spans, and all spans including sensitive terms."""
    docs = table(spark, data_dir, "documents")
    kinds = [kind.name for kind in IDENTIFIER_TYPES]

    def filter_spans_by_kind(*names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*names))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitizing.with_spans(docs, sanitizing.find_spans(docs)).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(name)).cast("BIGINT").alias(f"n_{name}")
            for name in kinds
        ),
        sha2(serialize_spans(filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, placing each document next to its lexical neighbours."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, END_ID)
    return pack_by_retrieval(
        table(spark, data_dir, "documents"), vocabulary, with_ids=False
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS).drop(
        "pieces"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``MIN_QUALITY``."""
    scores = score_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    meets_threshold = (col("score") >= MIN_QUALITY).cast("INT")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        meets_threshold.alias("predicted"),
    )
