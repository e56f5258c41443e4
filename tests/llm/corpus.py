"""Synthetic texts and vectors for the corpus operator tests."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "digest",
    "edits",
    "id",
    "node",
    "offset",
    "position",
    "row",
    "score",
    "size",
    "start",
    "_salt",
)

_WORDS = [
    "".join(syllables)
    for syllables in product(
        "ba ce di fo gu hä jé ko lu ma ni po ru sa ti vo".split(), repeat=3
    )
]
_STOP_WORDS = "the of and to a in is that it for".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words, about a third of which are stop words."""
    rng = random.Random(seed)
    return [
        rng.choice(_STOP_WORDS if rng.random() < 0.33 else _WORDS)
        for _ in range(n_words)
    ]


def generate_prose(seed: int, n_words: int) -> str:
    """Format the output of ``generate_words`` as twelve-word sentences."""
    words = generate_words(seed, n_words)
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def replace_random_words(original: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy with ``n_edits`` randomly chosen words replaced."""
    edit_positions = set(random.Random(seed).sample(range(len(original)), n_edits))
    return [
        f"edit{seed}x{pos}" if pos in edit_positions else word
        for pos, word in enumerate(original)
    ]


def table(
    spark, schema: str, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls and adding extra columns to expose name collisions."""
    n_columns = schema.count(",") + 1
    df = spark.createDataFrame(
        [(*row, *[None] * (n_columns - len(row))) for row in rows], schema
    )
    return (
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
        .repartition(n_partitions)
        .checkpoint()
    )


def compute_expected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its degree and the minimum ID in its connected component."""
    adjacency = {node: set() for node in node_ids}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {node: (len(adjacency[node]), component_ids[node]) for node in adjacency}
