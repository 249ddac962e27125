"""Mask PII and the terms that could re-identify it (Sanchez and Batet, 2016).

Masking an address is not enough if a rare surname in the same text occurs only with that address.
The protected entities are the identifiers found by the detectors. An entity's information content
is -log P(entity). A term discloses log P(entity | term) - log P(entity) of it, their pointwise
mutual information (PMI). Both are estimated from document frequencies over the whole corpus. In a
document that mentions an entity, terms that disclose too much are generalised, or redacted if the
generalised form is also unsafe.

The implementation uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.expressions import let, null_to_empty
from lexitally.llm.frames import is_broadcastable, write_table
from lexitally.llm.identifiers import DETECTORS, Detector, find_matches, replace_spans
from lexitally.operators.joins import join_lookup
from lexitally.session import get_shuffle_partitions

TERM = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
REMOVED = "[REDACTED]"
# Documents with more entities than this are salted in the entity-term join to spread the work across tasks.
ENTITIES_PER_PIECE = 64


def keep_first_three(term: Column) -> Column:
    """Generalise a term to a prefix of up to three characters, e.g. the postcode ``90210`` becomes ``902*``."""
    return F.concat(F.left(term, F.least(F.lit(3), F.length(term) - 1)), F.lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which identifiers to protect and how much a term may disclose."""

    detectors: Sequence[Detector] = DETECTORS
    # A term is unsafe if it discloses at least this fraction of an entity's information content.
    max_disclosure: float = 0.9
    # Minimum number of distinct texts in which the term and entity must co-occur. 1 is safest: a name that
    # occurs only once, next to an address, uniquely identifies it. Higher values preserve rare but harmless words.
    min_texts: int = 1
    # Maps a lowercased term to its generalised form.
    generalise: Callable[[Column], Column] = keep_first_three


def compute_term_disclosures(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``entity, term, disclosure`` for terms and generalised forms that meet ``policy.min_texts``.

    Entities are hashed.
    """
    rows = _with_document_key(docs, id_col, text_col)
    total = rows.count()
    mentions = _extract_mentions(rows, policy)
    entity_docs = _build_entity_documents(mentions, policy).withColumn(
        "max_with_term", F.lit(total)
    )
    return _compute_disclosures(
        _build_entity_term_pairs(rows, mentions, entity_docs, policy), total, policy
    )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``sanitised`` (the masked text) and ``spans`` (an array of ``kind, start, end, replacement``).

    Spans are ordered by detector, then by start offset, with ``term`` spans last. Spans of different
    kinds may overlap. Texts without identifiers are unchanged, and null texts stay null with no spans.
    Long texts are not truncated.

    Duplicate texts count towards the probabilities, but only once towards ``policy.min_texts``. An
    entity that appears in every document has zero information content, so no term discloses it. A
    term exactly at the threshold is unsafe.

    Returns one row per input row regardless of id, so empty input gives empty output. Other columns
    pass through, unless they are named ``spans`` or ``sanitised``.
    """
    annotated = _with_spans(docs, policy, id_col, text_col)
    other_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("spans", "sanitised")
    ]
    return annotated.select(
        *other_cols,
        "spans",
        replace_spans(F.col("text"), F.col("spans")).alias("sanitised"),
    )


def mask_texts(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with ``text_col`` replaced by the masked text that ``sanitise`` would produce."""
    masked = replace_spans(F.col("text"), F.col("spans"))
    columns = [
        (masked if name == text_col else F.col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return _with_spans(docs, policy, id_col, text_col).select(*columns)


def _with_spans(
    docs: DataFrame, policy: SanitisationPolicy, id_col: str, text_col: str
) -> DataFrame:
    """Return ``row, text, spans``, where ``row`` is a struct of all input columns."""
    rows = _with_document_key(docs, id_col, text_col)
    unsafe_terms = _find_unsafe_terms(rows, policy)

    def build_identifier_span(detector: Detector, match: Column) -> Column:
        return _span(detector.kind, match, F.lit(f"[{detector.kind.upper()}]"))

    keyed_rows = rows.drop("text")
    text = F.col("row")[text_col]
    identifier_spans = _map_identifiers(text, policy, build_identifier_span)
    if is_broadcastable(unsafe_terms):
        annotated = keyed_rows.join(F.broadcast(unsafe_terms), "key", "left")
    else:
        # Only texts with an identifier can have unsafe terms, so the rest can skip the shuffle.
        joined = keyed_rows.filter(F.size(identifier_spans) > 0).join(
            unsafe_terms, "key", "left"
        )
        annotated = joined.unionByName(
            keyed_rows.filter(F.size(identifier_spans) == 0), allowMissingColumns=True
        )
    spans = _concat_non_null(
        identifier_spans, _term_spans(text, F.col("unsafe"), policy)
    )
    return annotated.select("row", text.alias("text"), spans.alias("spans"))


def _with_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``key, text, row``, where the join key is a hash of the id and text.

    Including the id spreads duplicate texts across tasks. Including the text allows non-unique ids.
    """
    return docs.select(F.xxhash64(id_col, text_col), text_col, F.struct("*")).toDF(
        "key", "text", "row"
    )


def _find_unsafe_terms(rows: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``key, unsafe``, where ``unsafe`` lists the terms that disclose any entity in the document.

    Two optimisations prune pairs without changing the result. First, a term co-occurs with an entity in at
    most ``with_entity`` documents, which bounds the document frequency at which it can reach the threshold.
    Second, entities with identical document sets (e.g. entries in one address book) have the same
    disclosure scores, so they are deduplicated.
    """
    total = rows.count()
    mentions = _extract_mentions(rows, policy)
    merged = _build_entity_documents(mentions, policy).select(
        "document", F.col("document_set").alias("entity"), "with_entity"
    )
    max_doc_freq = F.col("with_entity") * F.pow(
        total / F.col("with_entity"), 1 - policy.max_disclosure
    )
    # Add a tolerance so that floating-point rounding does not prune a term exactly at the threshold.
    entity_docs = merged.distinct().withColumn(
        "max_with_term", max_doc_freq * (1 + 1e-9)
    )
    pairs = write_table(_build_entity_term_pairs(rows, mentions, entity_docs, policy))
    disclosures = _compute_disclosures(pairs, total, policy)
    unsafe_pairs = write_table(
        disclosures.filter(F.col("disclosure") >= policy.max_disclosure).drop(
            "disclosure"
        )
    )
    unsafe_occurrences = join_lookup(
        pairs, unsafe_pairs, ["entity", "term"], "left_semi"
    )
    return write_table(
        unsafe_occurrences.groupBy("key").agg(F.collect_set("term").alias("unsafe"))
    )


def _extract_mentions(rows: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per document that contains an identifier, with its distinct ``entities`` and ``terms``."""

    def hash_entity(detector: Detector, match: Column) -> Column:
        return F.xxhash64(F.lit(detector.kind), detector.canonical(match["value"]))

    def build_mention(entities: Column) -> Column:
        terms = _unmasked_terms(F.col("text"), policy)
        return F.when(
            F.size(entities) > 0,
            F.array(F.struct(entities.alias("entities"), terms.alias("terms"))),
        )

    indexed_rows = rows.withColumns(
        {"document": F.monotonically_increasing_id(), "content": F.xxhash64("text")}
    )
    mentions = let(
        F.array_distinct(_map_identifiers(F.col("text"), policy, hash_entity)),
        build_mention,
    )
    return write_table(
        indexed_rows.select("key", "document", "content", F.inline(mentions))
    )


def _build_entity_documents(
    mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``entity, document`` pairs with each entity's document frequency and a hash of its document set."""
    entity_docs = mentions.select("document", F.explode("entities").alias("entity"))
    doc_set_hash = F.bit_xor(F.xxhash64("document")).alias("document_set")
    doc_freqs = entity_docs.groupBy("entity").agg(
        F.count("*").alias("with_entity"), doc_set_hash
    )
    return join_lookup(
        entity_docs,
        write_table(doc_freqs.filter(F.col("with_entity") >= policy.min_texts)),
        ["entity"],
    )


def _build_entity_term_pairs(
    rows: DataFrame,
    mentions: DataFrame,
    entity_docs: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Pair each document's entities with its terms whose document frequency is at most ``max_with_term``."""
    occurrences = rows.select(
        F.explode(_unmasked_terms(F.col("text"), policy)).alias("term")
    )
    doc_freqs = write_table(
        occurrences.groupBy("term").agg(F.count("*").alias("with_term"))
    )

    entity_docs = write_table(entity_docs)
    num_salts = F.ceil(F.count("*") / ENTITIES_PER_PIECE).alias("pieces")
    doc_stats = write_table(
        entity_docs.groupBy("document").agg(
            num_salts, F.max("max_with_term").alias("commonest")
        )
    )
    terms = join_lookup(mentions, doc_stats, ["document"]).withColumn(
        "term", F.explode("terms")
    )
    terms = join_lookup(terms.drop("entities", "terms"), doc_freqs, ["term"])
    terms = terms.filter(
        F.col("with_term").between(policy.min_texts, F.col("commonest"))
    )

    all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
    salted_terms = terms.select(
        "key", "document", "content", "term", "with_term", all_salts
    )
    salted_entities = join_lookup(entity_docs, doc_stats, ["document"]).withColumn(
        "piece", F.pmod("entity", "pieces")
    )
    # The inputs are small relative to the join output, so broadcasting or coalescing partitions would undo the salting.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    join_keys = ["document", "piece"]
    pairs = salted_terms.repartition(num_partitions, *join_keys).join(
        salted_entities.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    candidates = pairs.filter(F.col("with_term") <= F.col("max_with_term"))
    return candidates.select(
        "key", "document", "content", "entity", "term", "with_entity", "with_term"
    )


def _compute_disclosures(
    pairs: DataFrame, total: int, policy: SanitisationPolicy
) -> DataFrame:
    group_cols = "entity", "term", "with_entity", "with_term"
    counts_by_text = pairs.groupBy(*group_cols, "content").count()
    pair_counts = counts_by_text.groupBy(*group_cols).agg(
        F.sum("count").alias("together"), F.count("*").alias("texts")
    )
    supported_pairs = pair_counts.filter(F.col("texts") >= policy.min_texts)

    entity_info = F.log(total / F.col("with_entity"))
    residual_info = F.log(F.col("with_term") / F.col("together"))
    return supported_pairs.select(
        "entity",
        "term",
        (1 - F.try_divide(residual_info, entity_info)).alias("disclosure"),
    )


def _unmasked_terms(text: Column, policy: SanitisationPolicy) -> Column:
    """Return the distinct terms left after masking valid identifiers, plus their generalised forms."""
    blank_spans = _map_identifiers(
        text, policy, lambda detector, match: _span(detector.kind, match, F.lit(" "))
    )
    return _with_general_forms(
        _terms(let(blank_spans, lambda spans: replace_spans(text, spans))), policy
    )


def _terms(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(TERM), 0),
        lambda term: F.lower(term),
    )


def _with_general_forms(terms: Column, policy: SanitisationPolicy) -> Column:
    return let(
        F.array_distinct(terms),
        lambda unique: F.array_union(unique, F.transform(unique, policy.generalise)),
    )


def _term_spans(
    text: Column, unsafe_terms: Column, policy: SanitisationPolicy
) -> Column:
    """Return a span for every occurrence of an unsafe term anywhere in the text, or null if ``unsafe_terms`` is null."""

    def build_term_span(match: Column) -> Column:
        generalised = policy.generalise(F.lower(match["value"]))
        return _span(
            TERM_KIND,
            match,
            F.when(~F.array_contains(unsafe_terms, generalised), generalised).otherwise(
                REMOVED
            ),
        )

    matches = F.filter(
        find_matches(text, TERM),
        lambda match: F.array_contains(unsafe_terms, F.lower(match["value"])),
    )
    return F.when(unsafe_terms.isNotNull(), F.transform(matches, build_term_span))


def _span(kind: str, match: Column, replacement: Column) -> Column:
    bounds = match["start"].alias("start"), match["end"].alias("end")
    return F.struct(
        F.lit(kind).alias("kind"), *bounds, replacement.alias("replacement")
    )


def _map_identifiers(
    text: Column,
    policy: SanitisationPolicy,
    map_fn: Callable[[Detector, Column], Column],
) -> Column:
    def map_matches(detector: Detector) -> Column:
        return F.transform(detector.find(text), lambda match: map_fn(detector, match))

    return _concat_non_null(*map(map_matches, policy.detectors))


def _concat_non_null(*arrays: Column) -> Column:
    return F.flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))
