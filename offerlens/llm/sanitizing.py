"""Redacts PII, and the terms that could re-identify it, using only built-in DataFrame functions.

Based on Sánchez and Batet, "C-sanitized" (2016). The protected entities are the identifiers matched by regex. The
information content of entity ``c`` is ``IC = -log p(c)``, of which a term ``t`` discloses ``PMI = log p(c|t) / p(c)``,
with probabilities estimated over all documents. Wherever ``c`` is masked, a term that reaches the disclosure
threshold is generalized, or removed if its generalization also reaches the threshold.

If an entity occurs in only one text, every rare word in that text would fully disclose it. PMI is therefore weighted
by co-occurrence evidence, which grows with the number of distinct texts and is 1 for a name near the identifier.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    reverse,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from offerlens.llm.identifiers import (
    IDENTIFIER_TYPES,
    find_identifiers,
    has_identifier,
    locate_matches,
)
from offerlens.llm.spans import apply_edits, collect_edits, pack_rows_with_key
from offerlens.operators.groups import salted_join
from offerlens.sources.workspace import keeps_only_result, materialize

TERM = r"[\p{L}\p{M}\p{N}]+"
# Terms that look like a proper name or a number. Capitalization is a weaker signal at the start of a sentence.
_CAPITALIZED = r"(?<![\p{L}\p{M}\p{N}])(?!\p{Ll})" + TERM
_NAME = r"(?<!^|[.!?]\s)" + _CAPITALIZED
_CHARS_PER_NEIGHBOUR = 64
GENERALIZED, REMOVED = "generalized", "removed"
SPAN_KINDS = (*(kind.name for kind in IDENTIFIER_TYPES), GENERALIZED, REMOVED)


def first_characters(term: Column) -> Column:
    """Generalize a term to its two-character prefix (the default strategy): ``75011`` becomes ``75*``."""
    return concat(left(term, lit(2)), lit("*"))


@dataclass(frozen=True)
class SanitizationPolicy:
    """Sanitization settings. A term is risky if it discloses at least ``max_disclosure`` of an entity's information.

    That fraction is weighted by evidence summed over the distinct texts containing both, capped at 1. Each text
    contributes ``far_evidence``, or ``near_evidence`` if the term is within ``reach`` words of the identifier, or 1 if
    it also looks like a name. A nearby capitalized term that starts a sentence contributes at least ``1 / n_texts``,
    where ``n_texts`` is the number of distinct texts that mention the entity.
    ``broader`` maps a lowercase term to its generalization, which must not itself be a valid term.
    """

    max_disclosure: float = 0.8
    far_evidence: float = 1 / 3
    near_evidence: float = 1 / 2
    reach: int = 5
    broader: Callable[[Column], Column] = first_characters


def _digest(text_col: str = "text") -> Column:
    return unhex(sha2(text_col, 256)).alias("digest")


@keeps_only_result
def find_spans(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return the spans (kind, start, end, replacement) of each distinct text, with its ``digest`` and row ``count``.

    Texts without an identifier, including null and empty ones, have no spans but count towards the statistics. Long
    texts are not truncated. Duplicate rows count as separate documents but as one distinct text. Only ``text`` is
    read, and empty input yields no spans.
    """
    grouped = (
        docs.filter(has_identifier(col("text")))
        .select(_digest(), "text")
        .groupBy("digest")
    )
    texts = materialize(
        grouped.agg(first("text").alias("text"), count("*").alias("count")),
        "texts-to-mask",
    )
    identifiers = materialize(find_identifiers(texts), "identifiers")
    mentions = materialize(
        _aggregate_entity_mentions(identifiers.join(texts.drop("text"), "digest")),
        "mentions",
    )
    risky_terms = _find_risky_terms(docs, texts, mentions, policy)

    words = locate_matches(
        texts.join(risky_terms, "digest", "left_semi"), {"term": TERM}
    )
    words = words.select("digest", "start", "end", lower("value").alias("term")).join(
        risky_terms, ["digest", "term"]
    )
    generalized = words.withColumn("term", policy.broader(col("term")))
    terms = generalized.join(
        risky_terms.withColumn("kind", lit(REMOVED)), ["digest", "term"], "left"
    )
    terms = terms.fillna(GENERALIZED, ["kind"])

    is_identifier = isnotnull("entity")
    window = Window.partitionBy("digest").orderBy("start")
    spans = identifiers.unionByName(terms, allowMissingColumns=True)
    spans = spans.withColumn(
        "masked_up_to", F.max(when(is_identifier, col("end")).otherwise(0)).over(window)
    )
    placeholder = concat(lit("["), upper("kind"), lit("]"))
    return (
        spans.filter(is_identifier | (col("start") >= col("masked_up_to")))
        .join(texts, "digest")
        .select(
            "digest",
            "count",
            "kind",
            "start",
            "end",
            when(col("kind") == GENERALIZED, col("term"))
            .otherwise(placeholder)
            .alias("replacement"),
        )
    )


def _aggregate_entity_mentions(identifiers: DataFrame) -> DataFrame:
    """Collect spans (``places``) per ``entity`` and text, with its document count ``n_entity`` and its ``n_texts``.

    Entities that occur in exactly the same texts have identical statistics and are merged, so a long contact list
    costs no more than a single contact.
    """
    spans = collect_list(struct("start", "end")).alias("places")
    mentions = identifiers.groupBy("entity", "digest", "count").agg(spans)
    entity_stats = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("digest")).alias("text_set"),
        F.sum("count").alias("n_entity"),
        count("*").alias("n_texts"),
    )
    mentions_with_stats = salted_join(
        mentions, entity_stats, ["entity"], spread_by=["digest"]
    )
    grouped = mentions_with_stats.groupBy(
        col("text_set").alias("entity"), "n_entity", "n_texts", "digest"
    )
    return grouped.agg(flatten(collect_list("places")).alias("places"))


def _terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(TERM), 0)


def _expand_with_generalizations(terms_col: str, policy: SanitizationPolicy) -> Column:
    """Extend an array of distinct terms with their distinct generalizations."""
    return concat(terms_col, array_distinct(transform(terms_col, policy.broader)))


def _compute_document_frequencies(
    docs: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return the document frequency ``n_term`` of each ``term`` and generalization."""
    terms = docs.select(array_distinct(_terms(col("text"))).alias("terms"))
    exploded = terms.select(
        explode(_expand_with_generalizations("terms", policy)).alias("term")
    )
    return exploded.groupBy("term").agg(count("*").alias("n_term"))


def _sightings(mentions: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return one row per text, entity and candidate ``term`` or generalization, with that text's ``evidence``."""
    text = col("text")
    width = lit(policy.reach * _CHARS_PER_NEIGHBOUR)
    n_texts = col("n_texts")

    def extract_context(span: Column) -> Column:
        before = text.substr(
            greatest(span.start - width, lit(0)) + 1, least(span.start, width)
        )
        return struct(
            before.alias("before"), text.substr(span.end + 1, width).alias("after")
        )

    def get_near_terms(context: Column) -> Column:
        sides = reverse(_terms(context.before)), _terms(context.after)
        return concat(*(F.slice(side, 1, policy.reach) for side in sides))

    def make_matcher(pattern: str) -> Callable[[Column], Column]:
        def match_near_terms(context: Column) -> Column:
            matches = regexp_extract_all(
                concat_ws(" ", context.before, context.after), lit(pattern), 0
            )
            return array_intersect(
                get_near_terms(context), _terms(array_join(matches, " "))
            )

        return match_near_terms

    extractors = {
        "names": make_matcher(_NAME),
        "capitalized": make_matcher(_CAPITALIZED),
        "near": get_near_terms,
    }
    tiers = {
        name: flatten(transform("contexts", extractor))
        for name, extractor in extractors.items()
    }
    # The disclosed fraction is at most 1, so a far term needs multiple texts unless far_evidence meets the threshold.
    needs_far_terms = (n_texts > 1) | lit(policy.far_evidence >= policy.max_disclosure)
    tiers["far"] = when(needs_far_terms, _terms(text)).otherwise(array())
    weights = (
        1.0,
        greatest(1 / n_texts, lit(policy.near_evidence)),
        policy.near_evidence,
        policy.far_evidence,
    )

    base_cols = "digest", "count", "entity", "n_entity"
    df = mentions.withColumn("contexts", transform("places", extract_context))
    df = df.select(
        *base_cols,
        "n_texts",
        *(array_distinct(terms).alias(name) for name, terms in tiers.items())
    )
    df = df.withColumns(
        {name: _expand_with_generalizations(name, policy) for name in tiers}
    )
    weighted_tiers = (
        struct(
            array_except(name, previous_tier).alias("terms"),
            lit(weight).alias("evidence"),
        )
        for name, previous_tier, weight in zip(tiers, [array(), *tiers], weights)
    )
    df = df.select(*base_cols, inline(array(*weighted_tiers)))
    return df.select(*base_cols, "evidence", explode("terms").alias("term"))


def _find_risky_terms(
    docs: DataFrame, texts: DataFrame, mentions: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return, for each text (digest), every ``term`` or generalization in it that discloses one of its entities."""
    n_docs = lit(float(docs.count()))
    n_both = col("n_both")
    information_content = log(n_docs / col("n_entity"))
    weighted_pmi = col("weight") * (information_content + log(n_both / col("n_term")))

    occurrences = _sightings(texts.join(mentions, "digest"), policy)
    pairs = occurrences.groupBy("entity", "n_entity", "term").agg(
        F.sum("count").alias("n_both"),
        count("*").alias("count"),
        least(F.round(F.sum("evidence"), 9), lit(1.0)).alias("weight"),
    )
    pairs = materialize(
        pairs.filter(col("weight") >= policy.max_disclosure), "co-occurrences"
    )
    pair_stats = salted_join(
        pairs, _compute_document_frequencies(docs, policy), ["term"]
    )
    risky_pairs = pair_stats.filter(
        (weighted_pmi > 0)
        & (weighted_pmi >= policy.max_disclosure * information_content)
    )
    risky_terms = salted_join(
        occurrences,
        risky_pairs.select("entity", "term"),
        ["entity", "term"],
        counts=pairs,
    )
    return materialize(risky_terms.select("digest", "term").distinct(), "risky-terms")


def sanitize(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Redact the spans from ``find_spans``, keeping all rows and columns. Rows without identifiers are not shuffled."""
    has_pii = has_identifier(col("text"))
    packed = pack_rows_with_key(docs.filter(has_pii), _digest())
    edits = collect_edits(spans, "digest")
    masked = apply_edits(
        salted_join(
            packed,
            edits,
            ["digest"],
            "left",
            ["row.doc_id"],
            _get_duplicate_counts(spans),
        )
    )
    return docs.filter(~has_pii).union(masked)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and array of ``spans`` (kind, start, end), ordered by kind and then start."""
    kind_rank = array_position(array(*map(lit, SPAN_KINDS)), col("kind"))
    sorted_spans = sort_array(
        collect_list(struct(kind_rank, struct("kind", "start", "end").alias("span")))
    )
    spans_by_digest = spans.groupBy("digest").agg(sorted_spans.span.alias("spans"))
    doc_digests = materialize(docs.select("doc_id", _digest()), "text-digests")
    joined = salted_join(doc_digests, spans_by_digest, ["digest"], "left")
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def _get_duplicate_counts(spans: DataFrame) -> DataFrame:
    return spans.select("digest", "count").distinct()
