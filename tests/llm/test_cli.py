"""End-to-end tests for the corpus CLI, with Parquet input and output. All texts and addresses are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerlens.llm.cli import main
from offerlens.llm.training_order import read_training_order
from tests.llm.corpus import generate_prose

ONE = generate_prose(1, 60)
TWO = generate_prose(2, 60)
VECTORS = {
    "vec_id": [1, 2, 3],
    "embedding": [[1.0, 0.0], [2.0, 0.1], [0.0, 1.0]],
    "label": [0, 0, 0],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a command on a table and return the selected output columns as sorted rows. ``{input}`` is the input path."""

    def run_command(
        command_line: str, input_data: dict[str, list], *output_columns: str
    ) -> list[tuple]:
        input_path = str(tmp_path / "input.parquet")
        output_path = str(tmp_path / "output")
        pq.write_table(pa.table(input_data), input_path)
        command, *options = (
            arg.format(input=input_path, folder=tmp_path)
            for arg in command_line.split()
        )
        main([command, input_path, output_path, *options], spark)
        return sorted(
            map(
                tuple, spark.read.parquet(output_path).select(*output_columns).collect()
            )
        )

    return run_command


def make_docs(*texts: str, **columns: list) -> dict[str, list]:
    return {"doc_id": list(range(len(texts))), "text": list(texts)} | columns


def test_extract_text(run):
    pages = {
        "page_id": [1, 2],
        "url": ["https://news.example/a", "no url"],
        "html": [f"<p>{ONE}", None],
    }
    assert run("extract-text", pages, "doc_id", "text", "source") == [
        (1, ONE, "news.example"),
        (2, "", None),
    ]


def test_filter_quality(run):
    texts = [
        generate_prose(n, 60 + n) if n % 2 else "$$$ 123 " * (20 + n) for n in range(40)
    ]
    filtered_rows = run(
        "filter-quality --labels {input}",
        make_docs(*texts, quality=[0, 1] * 20),
        "doc_id",
    )
    assert filtered_rows == [(n,) for n in range(1, 40, 2)]


def test_link_texts(run):
    assert run(
        "link-texts", make_docs(ONE, TWO, f"{ONE} End."), "doc_id", "class_id"
    ) == [(0, 0), (1, 1), (2, 0)]


def test_remove_passages(run):
    assert run("remove-passages", make_docs(ONE, f"{ONE} {TWO}"), "doc_id", "text") == [
        (0, ONE),
        (1, f" {TWO}"),
    ]


def test_mask(run):
    assert run("mask", make_docs("Write to ana@mail.example now"), "text") == [
        ("Write to [EMAIL] now",)
    ]


def test_mix(run):
    assert run(
        "mix --weights a=1", make_docs(ONE, TWO, source=["a", "b"]), "doc_id"
    ) == [(0,), (0,)]


def test_pack(run, ids_of):
    lengths = [
        length
        for (length,) in run("pack --sequence-length 16", make_docs(ONE), "length")
    ]
    assert (sum(lengths), max(lengths)) == (len(ids_of(ONE)), 16)


def test_write_shards(run, ids_of, tmp_path):
    assert run(
        "write-shards --shards {folder}/shards", make_docs(ONE), "slot", "n_tokens"
    ) == [(0, len(ids_of(ONE)))]
    [sequence] = read_training_order(str(tmp_path / "shards"))
    assert sequence[: len(ids_of(ONE))].tolist() == ids_of(ONE)


def test_link_vectors(run):
    assert run("link-vectors", VECTORS, "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_search_vectors(run):
    neighbours = run(
        "search-vectors --queries {input} --neighbours 1", VECTORS, "query_id", "vec_id"
    )
    assert neighbours == [(1, 2), (2, 1), (3, 2)]
