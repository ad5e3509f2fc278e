"""Information-theoretic PII redaction (based on Sánchez and Batet, 2016) in pure Spark SQL.

The protected entities are the ``identifiers`` in the corpus. Redacting an identifier is not enough
if it can be inferred from its context. An entity ``c`` has information content ``-log p(c)``, and
its pointwise mutual information (PMI) with a term ``t`` is ``log(p(c, t) / (p(c) p(t)))``, where
all probabilities are relative document frequencies. A term's *disclosure* is the PMI divided by
the information content; a disclosure of 1 means the term never occurs without the entity.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.identifiers import (
    IDENTIFIER_RULES,
    NUMBERS,
    has_identifier,
    extract_identifiers,
)
from tillhouse.llm.tasks import filter_by_keys, utf8_text_or_empty
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import staged

TERM = "term"

_TERM_CHAR_CLASS = r"\p{L}\p{M}\p{N}"
_PASSAGE_WORDS = 32
_PAGE_CHARS = 1024


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure thresholds and minimum support for generalising or removing a term.

    A term must co-occur with an entity in at least ``min_texts`` distinct texts and pass a
    significance test. It is then redacted in every document that contains an identifier.
    Co-occurrence in near-duplicates does not show that a term identifies the entity elsewhere, so
    other documents are redacted only if the average term overlap between the entity's texts is at
    most ``max_overlap``.

    By default, every entity found in more than one distinct text is tested for significance. A
    single text, however often it is duplicated, is not enough to separate entity-specific terms
    from unrelated words.
    """

    generalise_from: float = 0.9
    remove_from: float = 0.99
    min_texts: int = 2
    max_overlap: float = 0.5


def sensitive_spans(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each ``doc_id`` with its sensitive ``spans``, sorted by start offset and then kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``replacement``. The kind is an identifier type, ``numbers`` (a card or phone number that runs
    into adjacent numbers), or ``term``. Spans may overlap.

    Null and empty texts have no spans, and long texts are never truncated. The output has one row
    per input row, including duplicates and rows with a null ``doc_id``; empty input gives empty
    output. Other columns are ignored.
    """
    keyed_docs = docs.select("doc_id", _text_id())
    spans = F.coalesce("spans", F.array()).alias("spans")
    docs_with_spans = join_lookups(
        keyed_docs, {"text_id": _find_spans_by_text(docs, policy)}, row_id="doc_id"
    )
    return docs_with_spans.select("doc_id", spans)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact every sensitive span in the ``text`` column.

    Identifiers are replaced with a placeholder for their kind, such as ``[email]``. Revealing terms
    are removed or generalised to ``[name]``, ``[number]`` or ``[word]``. Null and empty texts,
    duplicate rows and other columns (whatever their names) are preserved. Empty input gives empty
    output.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), _text_id())
    redacted_text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
        _redact_spans("row.text", "spans")
    )
    docs_with_spans = join_lookups(
        keyed_docs, {"text_id": _find_spans_by_text(docs, policy)}, row_id="row.doc_id"
    )
    return docs_with_spans.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _find_spans_by_text(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the sensitive spans of each distinct text, omitting texts that have none."""
    texts = docs.select(_text_id(), utf8_text_or_empty().alias("text"))
    pii_texts = staged(
        texts.filter(has_identifier(F.col("text")))
        .groupBy("text_id", "text")
        .agg(F.count("*").alias("copies"))
    )
    pii_text_count = pii_texts.count()
    identifiers = staged(extract_identifiers(pii_texts), about=pii_text_count)
    entities_by_text = _find_recurring_entities(identifiers, pii_texts, policy)
    revealing_terms = staged(
        _find_revealing_terms(texts, pii_texts, entities_by_text, policy),
        about=pii_text_count,
    )
    words = _explode_words_with_offsets(
        _select_texts_to_redact(texts, pii_texts, revealing_terms)
    ).withColumn("term", F.lower("word"))
    matches = staged(
        filter_by_keys(words, revealing_terms.select("term"), "semi"),
        about=pii_text_count,
    )
    term_spans = _build_term_spans(matches, revealing_terms, policy)

    identifier_spans = identifiers.withColumn(
        "replacement", F.format_string("[%s]", "kind")
    )
    spans = term_spans.union(identifier_spans.select(*term_spans.columns)).withColumn(
        "order",
        F.array_position(F.lit([*IDENTIFIER_RULES, NUMBERS, TERM]), F.col("kind")),
    )
    span_window = Window.partitionBy("text_id").orderBy("start", "order")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "order", "kind", "end", "replacement", "covered")
    return staged(
        spans.withColumn("covered", F.zeroifnull(max_previous_end))
        .filter(
            F.col("kind").isin(*IDENTIFIER_RULES) | (F.col("end") > F.col("covered"))
        )
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list(span)).alias("spans")),
        about=pii_text_count,
    )


def _find_recurring_entities(
    identifiers: DataFrame, pii_texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each text's recurring entities, with their distinct-text and document counts."""
    mentions = identifiers.select("text_id", "entity").distinct()
    mentions = staged(
        mentions.join(pii_texts.select("text_id", "copies"), "text_id"),
        about=identifiers.count(),
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("entity_texts"),
            F.sum("copies").alias("with_entity"),
            F.bit_xor(F.xxhash64("text_id")).alias("places"),
        )
        .filter(F.col("entity_texts") >= policy.min_texts)
        # Deduplicate entities found in exactly the same texts (e.g. a mirrored directory), since
        # they produce identical disclosure scores.
        .groupBy("places", "entity_texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    recurring_mentions = join_lookups(
        mentions, {"entity": entities}, "inner", row_id="text_id"
    )
    entity = F.struct("entity", "entity_texts", "with_entity")
    return recurring_mentions.groupBy("text_id").agg(
        F.collect_list(entity).alias("entities")
    )


def _find_revealing_terms(
    texts: DataFrame,
    pii_texts: DataFrame,
    entities_by_text: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return each revealing ``term`` with its maximum ``disclosure``.

    ``everywhere`` is the score that applies corpus-wide: the maximum over entities within the
    policy's ``max_overlap``, or null if there are none.
    """
    cooccurrences = staged(
        pii_texts.join(entities_by_text, "text_id")
        .select("copies", "entities", _explode_terms())
        .select("copies", "term", F.inline("entities"))
        .groupBy("term", "entity", "entity_texts", "with_entity")
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("together"))
    )
    overlap = F.expr(
        "try_divide(sum(texts * (texts - 1D)), sum(texts * (entity_texts - 1D)))"
    )
    overlap_flags = cooccurrences.groupBy("entity").agg(
        (overlap <= policy.max_overlap).alias("travels")
    )
    doc_frequencies = (
        texts.select(_explode_terms())
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    log_doc_count = log(max(1, texts.count()))
    information_content = log_doc_count - F.log("with_entity")
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    disclosure = F.try_divide(pmi, information_content)
    frequent_pairs = cooccurrences.filter(F.col("texts") >= policy.min_texts)
    return (
        join_lookups(
            frequent_pairs, {"entity": overlap_flags, "term": doc_frequencies}, "inner"
        )
        .filter(disclosure >= policy.generalise_from)
        .filter(F.col("together") * pmi > log_doc_count)
        .groupBy("term")
        .agg(
            F.max(disclosure).alias("disclosure"),
            F.max(F.when(F.col("travels"), disclosure)).alias("everywhere"),
        )
    )


def _select_texts_to_redact(
    texts: DataFrame, pii_texts: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Return the distinct texts to redact terms from, flagging those that contain an identifier."""
    flagged_texts = pii_texts.select("text_id", "text", F.lit(True).alias("is_holder"))
    global_terms = revealing_terms.filter(F.col("everywhere").isNotNull()).select(
        "term"
    )
    if global_terms.isEmpty():
        return flagged_texts
    matched_ids = filter_by_keys(
        texts.select("text_id", _explode_terms()), global_terms, "semi"
    ).select("text_id")
    term_only_ids = staged(
        matched_ids.distinct().join(pii_texts.select("text_id"), "text_id", "anti")
    )
    return flagged_texts.union(
        filter_by_keys(texts, term_only_ids, "semi")
        .distinct()
        .select("*", F.lit(False))
    )


def _explode_words_with_offsets(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per ``word`` with its ``end`` offset.

    Computing the offsets shuffles whole passages rather than individual words.
    """
    # A segment is a word plus all the separator characters before it.
    segment_pattern = f"[^{_TERM_CHAR_CLASS}]*+[{_TERM_CHAR_CLASS}]++"
    passages = F.regexp_extract_all(
        "text", F.lit(rf"\G(?:{segment_pattern}){{1,{_PASSAGE_WORDS}}}+"), 0
    )
    passage_end = F.sum(F.length("passage")).over(
        Window.partitionBy("text_id").orderBy("number")
    )
    offsets = F.aggregate(
        F.regexp_extract_all("passage", F.lit(segment_pattern), 0),
        F.array(F.col("through") - F.length("passage")),
        lambda acc, segment: F.array_append(
            acc, F.element_at(acc, -1) + F.length(segment)
        ),
    )
    words = F.regexp_extract_all("passage", F.lit(f"[{_TERM_CHAR_CLASS}]++"), 0)
    words_with_offsets = F.inline(
        F.arrays_zip(words, F.slice(offsets, 2, _PASSAGE_WORDS))
    ).alias("word", "end")
    return (
        texts.select(
            "text_id", "is_holder", F.posexplode(passages).alias("number", "passage")
        )
        .withColumn("through", passage_end)
        .select("text_id", "is_holder", words_with_offsets)
    )


def _build_term_spans(
    matches: DataFrame, revealing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    disclosure = F.when(F.col("is_holder"), F.col("disclosure")).otherwise(
        F.col("everywhere")
    )
    replacement = (
        F.when(disclosure >= policy.remove_from, "")
        .when(F.col("word").rlike(r"^\p{Lu}"), "[name]")
        .when(F.col("word").rlike(r"^\p{N}"), "[number]")
        .otherwise("[word]")
    )
    return (
        join_lookups(matches, {"term": revealing_terms}, "inner")
        .filter(disclosure.isNotNull())
        .select(
            "text_id", F.lit(TERM), F.col("end") - F.length("word"), "end", replacement
        )
        .toDF("text_id", "kind", "start", "end", "replacement")
    )


def _redact_spans(text: str, spans_column: str) -> Column:
    """Substitute each span in the text with its replacement.

    ``covered`` is the maximum end offset of the preceding spans, which ensures that the full union
    of overlapping spans is redacted.
    """

    def redact_pages(pages: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page, last_page = (
                F.floor(offset / _PAGE_CHARS).cast("int") for offset in (start, end)
            )
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return F.substring(page_text, start % _PAGE_CHARS + 1, end - start)

        def redact_span(span: Column) -> Column:
            prefix = slice_text(span.covered, F.greatest(span.covered, span.start))
            return F.when(span.end > span.covered, F.concat(prefix, span.replacement))

        suffix = slice_text(F.array_max(F.col(spans_column).end), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans_column, redact_span), ""), suffix
        )

    # Character indexing scans from the start of the string, so split the text into pages once.
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return F.transform(F.array(pages), redact_pages)[0]


def _text_id() -> Column:
    return F.unhex(F.sha1(utf8_text_or_empty())).alias("text_id")


def _explode_terms() -> Column:
    """Explode ``text`` into one row per distinct lowercase alphanumeric term."""
    terms = F.regexp_extract_all(F.lower("text"), F.lit(f"[{_TERM_CHAR_CLASS}]++"), 0)
    return F.explode(F.array_distinct(terms)).alias("term")
