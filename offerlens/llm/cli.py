"""Prepare a training corpus step by step. Each command reads a Parquet table and writes a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_parse_url

from offerlens.llm import mixing, neighbours, passages, quality, queries, sanitizing
from offerlens.llm.chosen_path import SimilarityConfig, chosen_path_join
from offerlens.llm.collisions import link_near_duplicates
from offerlens.llm.main_text import extract_main_text
from offerlens.llm.packing import pack_by_retrieval
from offerlens.llm.tokens import Vocabulary
from offerlens.llm.training_order import write_training_order
from offerlens.session import build_session
from offerlens.sources.workspace import scope


def _extract_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of each web page as a document, using the URL host as its source."""
    host = try_parse_url("url", lit("HOST")).alias("source")
    return extract_main_text(pages).select(
        col("page_id").alias("doc_id"), "text", host, "url", "n_chars"
    )


def _filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Fit a quality model on the labelled documents and filter the corpus by minimum score."""
    model = quality.fit_quality_model(
        quality.compute_document_statistics(docs),
        docs.sparkSession.read.parquet(args.labels),
    )
    return docs.filter(model.score_of(col("text")) >= args.min_score)


def _deduplicate_texts(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cluster near-duplicate documents and flag one per cluster to keep."""
    return chosen_path_join(docs, SimilarityConfig(args.threshold, args.shingle_words))


def _remove_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove duplicate passages that also appear in a document with a lower id."""
    return passages.remove_passages(
        docs, passages.find_passages(docs, passages.SeedConfig(args.min_words))
    )


def _mask_pii(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mask PII and the terms that could disclose it."""
    return sanitizing.sanitize(
        docs,
        sanitizing.find_spans(docs, sanitizing.SanitizationPolicy(args.max_disclosure)),
    )


def _mix_sources(docs: DataFrame, args: Namespace) -> DataFrame:
    """Resample documents to match the target source weights. Sources without a weight are dropped."""
    plan = mixing.mix_sources(
        docs, dict(args.weights), args.budget, args.max_epochs, seed=args.seed
    )
    return mixing.resample_documents(docs, plan, args.seed)


def _pack_sequences(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack related documents into sequences of token ids."""
    return pack_by_retrieval(docs, _load_vocabulary(args), args.sequence_length)


def _write_shards(docs: DataFrame, args: Namespace) -> DataFrame:
    """Write shuffled sequences as binary shards. The output is their index."""
    return write_training_order(
        docs, args.shards, _load_vocabulary(args), args.key, args.sequence_length
    )


def _deduplicate_vectors(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Cluster near-duplicate vectors within each label."""
    return link_near_duplicates(embeddings, args.min_cosine)


def _search_vectors(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Find each query's nearest neighbours by inner product."""
    query_vectors = embeddings.sparkSession.read.parquet(args.queries)
    return neighbours.search(
        neighbours.build_index(embeddings), query_vectors, args.neighbours
    )


def _load_vocabulary(args: Namespace) -> Vocabulary:
    return Vocabulary.load(args.tokenizer, args.end_id, args.tokenizer_dir)


def _parse_source_weight(setting: str) -> tuple[str, float]:
    source, weight = setting.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m offerlens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **defaults
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("input", help="Parquet file or folder to read")
        command.add_argument("output", help="folder to write, which must not exist")
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, type=type(value), default=value, help="default: %(default)s"
            )
        return command

    add_command("extract-text", _extract_text)
    command = add_command(
        "filter-quality", _filter_quality, min_score=queries.MIN_QUALITY
    )
    command.add_argument(
        "--labels", required=True, help="table of doc_id and quality, 0 or 1"
    )
    add_command(
        "link-texts",
        _deduplicate_texts,
        threshold=SimilarityConfig.threshold,
        shingle_words=SimilarityConfig.shingle_words,
    )
    add_command(
        "remove-passages", _remove_passages, min_words=passages.SeedConfig.min_words
    )
    add_command(
        "mask", _mask_pii, max_disclosure=sanitizing.SanitizationPolicy.max_disclosure
    )
    command = add_command("mix", _mix_sources, budget=1.0, max_epochs=3, seed=0)
    command.add_argument(
        "--weights",
        required=True,
        nargs="+",
        type=_parse_source_weight,
        metavar="SOURCE=WEIGHT",
    )

    token_defaults = {
        "tokenizer": queries.TOKENIZER_FILE,
        "end_id": queries.END_ID,
        "sequence_length": 2048,
    }
    pack_command = add_command("pack", _pack_sequences, **token_defaults)
    shards_command = add_command("write-shards", _write_shards, **token_defaults, key=0)
    shards_command.add_argument(
        "--shards", required=True, help="empty folder for the shards and their manifest"
    )
    for command in (pack_command, shards_command):
        command.add_argument(
            "--tokenizer-dir", help="default: the folder named by TOKENIZER_DIR"
        )

    add_command("link-vectors", _deduplicate_vectors, min_cosine=0.98)
    command = add_command("search-vectors", _search_vectors, neighbours=20)
    command.add_argument(
        "--queries", required=True, help="table of vec_id and embedding"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and clean up its intermediate tables."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session("offerlens-corpus")
    with scope(spark):
        args.run(spark.read.parquet(args.input), args).write.parquet(args.output)
