"""Redact personally identifiable information (PII) and the terms that disclose it, using only DataFrame operations.

An entity c has information content IC(c) = -log p(c), of which a term t discloses PMI(c; t) =
log(p(c | t) / p(c)). Terms that disclose nearly all of it are redacted along with the entity (Sánchez and
Batet, "C-sanitized", 2016). All probabilities are relative document frequencies in the corpus.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.frames import (
    MAX_BROADCAST_ROWS,
    can_broadcast,
    join_by_id,
    select_unique_texts,
)
from plantkpi.llm.identifiers import (
    DETECTORS,
    WORD_CHARACTER,
    Detector,
    find_mentions,
    build_phrase_detector,
)
from plantkpi.llm.spans import (
    count_below,
    running_max_end,
    matches,
    replace_spans,
    bind_once,
)
from plantkpi.operators.lookups import join_salted
from plantkpi.sources.scratch import stored

_WORD_PATTERN = f"{WORD_CHARACTER}+"


def sanitise(
    documents: DataFrame,
    protected: Sequence[str] = (),
    max_disclosure: float = 0.95,
    context_words: int = 8,
    min_documents: int = 1,
    prefix_length: int = 2,
) -> DataFrame:
    """Redact identifiers and the terms that disclose them from documents (``doc_id``, ``text``).

    The entities are the e-mail addresses, IP addresses, card and phone numbers in the corpus, plus any
    ``protected`` phrases. Each is replaced by its kind, e.g. ``[EMAIL]``. A term co-occurs with an entity when
    it is within ``context_words`` of it. If it co-occurs in at least ``min_documents`` and discloses more than
    ``max_disclosure`` of the entity's information content, it is redacted in every document: generalised to its
    first ``prefix_length`` characters and ``*``, or replaced by ``[REMOVED]`` if the prefix could disclose too much.

    Returns ``doc_id``, the sanitised ``text``, and ``spans`` in the original text, sorted by start: ``kind``,
    ``start``, ``end`` and ``replacement``. Identifiers of different kinds may overlap; all are listed.

    Null text is treated as empty, and long texts are not truncated. Rows with a null id are dropped, and
    duplicate ids keep the text that sorts first. Empty input returns an empty DataFrame.
    """
    detectors = (
        [*DETECTORS, build_phrase_detector(protected)] if protected else DETECTORS
    )
    texts = select_unique_texts(documents, "doc_id")
    contexts = stored(_extract_contexts(texts, detectors, context_words))
    term_counts = stored(
        _document_frequencies(texts).filter(F.col("n_term") >= min_documents)
    )
    risky_terms = stored(
        _find_risky_terms(
            contexts,
            term_counts,
            texts.count(),
            max_disclosure,
            min_documents,
            prefix_length,
        )
    )
    hits = stored(_find_term_occurrences(texts, risky_terms, term_counts))
    hits_by_doc = hits.groupBy("id").agg(
        F.collect_list(F.struct("word", "generalise")).alias("hits")
    )
    texts = join_by_id(texts, hits_by_doc, "id", "left", hits.count())
    texts = texts.withColumn(
        "spans",
        _redaction_spans(F.col("text"), F.col("hits"), detectors, prefix_length),
    )
    return texts.select(
        F.col("id").alias("doc_id"),
        replace_spans(F.col("text"), F.col("spans")).alias("text"),
        "spans",
    )


def _extract_terms() -> Column:
    """Return the lowercased words of ``text``. Tokenize first, as the regex may not recognise a letter in both cases."""
    words = F.array_join(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0), " ")
    return F.array_remove(F.split(F.lower(words), " "), "")


def _extract_contexts(
    texts: DataFrame, detectors: Sequence[Detector], context_words: int
) -> DataFrame:
    """Return one row per mention: the document ``id``, the ``entity`` hash and the ``terms`` starting on either side."""

    def build_context(mention: Column, words: Column) -> Column:
        start_idx, end_idx = (
            count_below(words["starts"], mention[bound]) for bound in ("start", "end")
        )
        n_left = F.least(start_idx, F.lit(context_words))
        windows = F.slice(words["values"], start_idx - n_left + 1, n_left), F.slice(
            words["values"], end_idx + 1, context_words
        )
        terms = F.array_distinct(
            F.transform(F.concat(*windows), lambda word: F.lower(word))
        )
        return F.struct(
            F.xxhash64(F.lower(mention["value"])).alias("entity"), terms.alias("terms")
        )

    def build_contexts(mentions: Column) -> Column:
        words = bind_once(
            matches(text, _WORD_PATTERN),
            lambda m: F.struct(m.start.alias("starts"), m.value.alias("values")),
        )
        return F.when(
            F.size(mentions) > 0,
            bind_once(
                words, lambda w: F.transform(mentions, lambda m: build_context(m, w))
            ),
        )

    text = F.col("text")
    mentions = F.concat(*(find_mentions(text, detector) for detector in detectors))
    return texts.select(
        "id", F.inline_outer(bind_once(mentions, build_contexts))
    ).filter("entity IS NOT NULL")


def _document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the documents containing each ``term``, as ``n_term``."""
    terms = texts.select(
        F.explode_outer(F.array_distinct(_extract_terms())).alias("term")
    )
    return terms.groupBy("term").agg(F.count("*").alias("n_term"))


def _find_risky_terms(
    contexts: DataFrame,
    term_counts: DataFrame,
    n_documents: int,
    max_disclosure: float,
    min_documents: int,
    prefix_length: int,
) -> DataFrame:
    """Return the hash of each ``term`` to redact, and whether it is safe to ``generalise`` it to a prefix.

    A prefix's document frequency is estimated as that of its most frequent term, which errs towards removal.
    """
    entity_counts = stored(
        contexts.groupBy("entity").agg(F.count_distinct("id").alias("n_entity"))
    )
    pairs = contexts.select("id", "entity", F.explode("terms").alias("term"))

    def find_disclosing_terms(pairs: DataFrame, term_counts: DataFrame) -> DataFrame:
        pair_counts = pairs.groupBy("entity", "term").agg(
            F.count_distinct("id").alias("n_both")
        )
        pair_counts = stored(pair_counts.filter(F.col("n_both") >= min_documents))
        pair_counts = join_salted(
            join_salted(pair_counts, entity_counts, "entity", ["term"], "inner"),
            term_counts,
            "term",
            ["entity"],
            "inner",
        )
        information_content = F.log(n_documents / F.col("n_entity"))
        pmi = (
            F.log(F.least(F.col("n_both") / F.col("n_term"), F.lit(1.0)))
            + information_content
        )
        return (
            pair_counts.filter(pmi > max_disclosure * information_content)
            .select("term")
            .distinct()
        )

    prefix = F.substring("term", 1, prefix_length)
    prefix_counts = term_counts.groupBy(prefix.alias("term")).agg(
        F.max("n_term").alias("n_term")
    )
    unsafe_prefixes = stored(
        find_disclosing_terms(pairs.withColumn("term", prefix), prefix_counts)
    )
    risky_terms = stored(
        find_disclosing_terms(pairs, term_counts).withColumn("general", prefix)
    )
    risky_terms = join_salted(
        risky_terms,
        unsafe_prefixes.selectExpr("term AS general", "true AS unsafe"),
        "general",
        ["term"],
        "left",
    )
    return risky_terms.selectExpr(
        "xxhash64(term) AS term", "unsafe IS NULL AND general <> term AS generalise"
    )


def _find_term_occurrences(
    texts: DataFrame, risky_terms: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Return the document ``id`` and ``word`` index of every occurrence of a risky term.

    If there are too many risky terms to broadcast, the most frequent safe terms are broadcast and filtered out
    instead. They make up most of a corpus of any size, so only the rare words are shuffled.
    """
    words = texts.select(
        "id", F.posexplode_outer(_extract_terms()).alias("word", "term")
    )
    words = words.withColumn("term", F.xxhash64("term"))
    if can_broadcast(risky_terms):
        return words.join(F.broadcast(risky_terms), "term").drop("term")
    frequent_terms = _commonest(term_counts, MAX_BROADCAST_ROWS).select(
        F.xxhash64("term").alias("term")
    )
    safe_terms = stored(frequent_terms.join(risky_terms, "term", "left_anti"))
    candidates = stored(words.join(F.broadcast(safe_terms), "term", "left_anti"))
    return join_salted(candidates, risky_terms, "term", ["id"], "inner").drop("term")


def _commonest(term_counts: DataFrame, max_terms: int) -> DataFrame:
    """Return the most frequent terms, using the lowest power-of-two count threshold that keeps at most ``max_terms``."""
    bucket = F.floor(F.log2("n_term"))
    bucket_sizes = dict(
        sorted(term_counts.groupBy(bucket).count().collect(), reverse=True)
    )
    return term_counts.filter(
        bucket.isin(
            [
                b
                for b, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
                if total <= max_terms
            ]
        )
    )


def _redaction_spans(
    text: Column, hits: Column, detectors: Sequence[Detector], prefix_length: int
) -> Column:
    """Return the spans of identifiers and of risky terms that do not start inside one, sorted by start, then kind."""

    def build_sortable_span(
        match: Column, order: int, kind: str, replacement: Column
    ) -> Column:
        fields = (
            F.lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        )
        span = F.struct(*fields, replacement.alias("replacement"))
        return F.struct(
            match["start"].alias("start"),
            F.lit(order).alias("order"),
            span.alias("span"),
        )

    def build_identifier_spans(order: int, detector: Detector) -> Column:
        placeholder = F.lit(f"[{detector.kind.upper()}]")
        return F.transform(
            find_mentions(text, detector),
            lambda match: build_sortable_span(match, order, detector.kind, placeholder),
        )

    def build_term_span(word: Column, generalise: Column) -> Column:
        masked = F.concat(F.substring(word["value"], 1, prefix_length), F.lit("*"))
        return build_sortable_span(
            word,
            len(detectors),
            "term",
            F.when(generalise, masked).otherwise("[REMOVED]"),
        )

    def drop_overlapping_terms(spans: Column) -> Column:
        return bind_once(
            running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span["kind"] != "term")
                | (span["start"] >= max_ends[i]),
            ),
        )

    term_spans = bind_once(
        matches(text, _WORD_PATTERN),
        lambda words: F.transform(
            hits, lambda h: build_term_span(words[h.word], h.generalise)
        ),
    )
    identifier_spans = [
        build_identifier_spans(order, detector)
        for order, detector in enumerate(detectors)
    ]
    sorted_spans = F.sort_array(
        F.concat(
            *identifier_spans, F.when(hits.isNotNull(), term_spans).otherwise(F.array())
        )
    )
    return bind_once(sorted_spans["span"], drop_overlapping_terms)
