"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). Its output is written to Parquet and read back as the next stage's
input, so an executor failure recomputes at most one stage's tasks. All stages but the last preserve the input columns.

Every stage treats null text as empty, processes long text without truncation, passes extra columns through regardless
of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.llm import queries, sanitizing
from offerlens.llm.chosen_path import chosen_path_join
from offerlens.llm.mixing import mix_sources, resample_documents
from offerlens.llm.packing import pack_by_retrieval
from offerlens.llm.quality import compute_document_statistics
from offerlens.llm.spans import pack_rows_with_key
from offerlens.llm.tokens import Vocabulary
from offerlens.llm.words import deduplicate_by_doc_id
from offerlens.sources.workspace import keeps_only_result, release_shuffles, scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that meet the minimum quality score. Each row is scored independently, regardless of its ID."""
    with scope(spark):
        model = queries.train_quality_model(
            compute_document_statistics(docs), queries.table(spark, sf_dir, "labels")
        )
    return docs.filter(model.score_of(col("text")) >= queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group. Null IDs are dropped."""
    retained_ids = chosen_path_join(docs).filter("kept").select("doc_id")
    release_shuffles(spark)
    # Force a sort-merge join: nearly all IDs are retained, too many to broadcast however well they compress.
    rows = pack_rows_with_key(deduplicate_by_doc_id(docs), col("doc_id")).join(
        retained_ids.hint("merge"), "doc_id", "left_semi"
    )
    return rows.select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that reveal them. All rows are kept, including duplicates and null IDs."""
    return sanitizing.sanitize(docs, sanitizing.find_spans(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the target source weights. Duplicate input rows count once."""
    return resample_documents(docs, mix_sources(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return their chunks with token IDs and sequence positions."""
    return pack_by_retrieval(
        docs, Vocabulary.load(queries.TOKENIZER_FILE, queries.END_ID)
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs
