"""Train/test splitting and feature token helpers for postings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, substring, transform, when

TRAIN, TEST = "train", "test"


def fold(label_column: str, unlabelled_fold: str) -> Column:
    """Split labelled rows 75/25 into 'train' and 'test' by ``dedup_key``, keeping reposts in the same fold."""
    is_held_out = substring("dedup_key", 1, 1).isin("0", "1", "2", "3")
    return (
        when(col(label_column).isNull(), unlabelled_fold)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
    )


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix each token with its source field, so the same word in different fields yields distinct features."""
    return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))
