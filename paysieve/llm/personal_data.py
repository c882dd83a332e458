"""Redact personal data and the terms that could re-identify it (based on Sánchez and Batet, 2016).

The protected entities are the direct identifiers detected by `identifiers`. Redacting an address is not
enough if a name that always co-occurs with it remains. Corpus statistics are therefore used to measure
the fraction of an entity c's information content that a term t discloses:

    disclosure = PMI(c, t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

Here p(c), p(t) and p(c, t) are the fractions of all documents that contain c, t and both, at any distance.
A term above the threshold is generalised to its stem, such as `zor*`. If the stem also exceeds it, the
term is removed. A single co-occurrence is enough, so a word that happens to be rare is redacted like a name.
Documents without identifiers are unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    ALPHANUMERIC,
    TextBatch,
    arrow_type,
    as_bytes,
    map_texts,
    merge_partial_counts,
    count_by_key,
    text_batches,
    to_valid_utf8,
    xxhash64,
)
from paysieve.llm.identifiers import IdentifierSpan, canonical_form, find_identifiers
from paysieve.llm.joins import BlockedBloomFilter, document_key, with_findings
from paysieve.operators.joins import join_lookup
from paysieve.scratch import Workspace, materialize, materialize_with_metrics

STEM_LENGTH = 3
REDACTION_PLACEHOLDER = "[REMOVED]"

# Regex equivalent of the `ALPHANUMERIC` tokenization, used when word offsets are needed.
_TERM = re.compile(r"[A-Za-z0-9\x80-\U0010FFFF]+")
_MENTIONS_SCHEMA = "terms array<string>, entities array<bigint>"
_REDACTED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Threshold above which a term is considered to disclose an entity."""

    max_disclosure: float = 0.8


def find_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each document's `doc_id`, redacted `text`, and the `spans` replaced in the original text.

    Spans (`kind`, `start`, `end`) use code point offsets and are sorted by start. `kind` is an identifier
    kind, `term`, or `adjacent` for an identifier detected only after its neighbour is masked, such as a card
    number concatenated with an IP address. Overlapping spans share one replacement. Null text stays null.
    """
    return _redact_documents(documents, policy).select(
        "document.doc_id", "document.text", "spans"
    )


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact `text` as in `find_personal_data`, preserving all rows and other columns."""
    return _redact_documents(documents, policy).select("document.*")


def term_disclosures(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the maximum `disclosure` per `term` or stem that co-occurs with an entity, for threshold tuning."""
    return _compute_disclosures(documents, _extract_mentions(documents))


def _redact_documents(documents: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    with Workspace(documents.sparkSession) as workspace:
        mentions = _extract_mentions(documents)
        disclosures = _compute_disclosures(
            documents, mentions, floor=policy.max_disclosure
        )
        sensitive_terms = materialize(
            disclosures.filter(F.col("disclosure") > policy.max_disclosure).select(
                "term"
            )
        )
        matches = _join_term_mentions(mentions, sensitive_terms)
        findings = workspace.keep(
            matches.groupBy("key").agg(F.collect_set("term").alias("revealing"))
        )
    redact_batch = partial(
        _map_candidate_texts, _redact_text, arrow_type(_REDACTED_SCHEMA)
    )
    redacted = with_findings(documents, findings).select(
        "document",
        map_texts(redact_batch, _REDACTED_SCHEMA, "document.text", "revealing").alias(
            "new"
        ),
    )
    return redacted.select(
        F.col("document")
        .withField("text", F.coalesce("new.text", "document.text"))
        .alias("document"),
        F.coalesce("new.spans", F.array()).alias("spans"),
    )


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Materialize one row per document that has an identifier, with its distinct terms, stems and entities."""
    extract_batch = partial(
        _map_candidate_texts, _describe, arrow_type(_MENTIONS_SCHEMA)
    )
    extracted = documents.select(
        document_key(),
        map_texts(extract_batch, _MENTIONS_SCHEMA, "text").alias("found"),
    )
    return materialize(
        extracted.filter(F.isnotnull("found.entities")).select("key", "found.*")
    )


def _compute_disclosures(
    documents: DataFrame, mentions: DataFrame, floor: float | None = None
) -> DataFrame:
    """Compute the maximum `disclosure` per `term`, pruning entity-term pairs that cannot exceed `floor`, if set.

    A pair cannot occur in more documents than its entity, so it can exceed the floor only if its term occurs in
    fewer than n_entity * (total / n_entity) ** (1 - floor) documents. Scores above the floor are therefore exact.
    """
    total = documents.count()
    information = F.log(total / F.col("n_entity"))
    max_doc_freq = (
        F.lit(total)
        if floor is None
        else F.ceil(F.col("n_entity") * F.exp(information * (1 - floor)))
    )
    entity_texts, metrics = materialize_with_metrics(
        _entity_occurrences(mentions).withColumn("reach", max_doc_freq),
        reach=F.max("reach"),
    )
    rare_terms = materialize(
        _term_document_frequencies(documents, mentions).filter(
            F.col("n_term") <= (metrics["reach"] or 0)
        )
    )
    term_texts = (
        _join_term_mentions(mentions, rare_terms)
        .select("key.text_hash", "term", "n_term")
        .distinct()
    )

    cooccurrences = term_texts.join(entity_texts, "text_hash").filter(
        F.col("n_term") <= F.col("reach")
    )
    pair_counts = cooccurrences.groupBy("entity", "n_entity", "term", "n_term").agg(
        F.sum("copies").alias("n_both")
    )
    mutual_information = information + F.log(F.col("n_both") / F.col("n_term"))
    disclosure = F.coalesce(F.try_divide(mutual_information, information), F.lit(0.0))
    return pair_counts.groupBy("term").agg(F.max(disclosure).alias("disclosure"))


def _entity_occurrences(mentions: DataFrame) -> DataFrame:
    """Return one row per `entity` and text, with the text's `copies` and the entity's document frequency `n_entity`.

    Entities that occur in exactly the same texts have identical disclosure scores, so they are deduplicated to
    one representative. A long list of addresses is therefore joined to its terms only once.
    """
    occurrences = mentions.select(
        "key.text_hash", F.explode("entities").alias("entity")
    )
    occurrences = materialize(
        occurrences.groupBy("text_hash", "entity").agg(F.count("*").alias("copies"))
    )
    entities = occurrences.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), F.bit_xor("text_hash").alias("texts")
    )
    representatives = (
        entities.groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return join_lookup(
        occurrences,
        materialize(representatives),
        ["entity"],
        spread="text_hash",
        how="inner",
    )


def _term_document_frequencies(documents: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute the corpus-wide document frequency `n_term` of each `term` in `mentions`."""
    might_contain = BlockedBloomFilter(
        mentions.select(F.explode("terms").alias("term")), F.xxhash64("term")
    ).for_tasks()
    texts = documents.select(to_valid_utf8().alias("text"))
    partial_counts = texts.mapInArrow(
        lambda batches: merge_partial_counts(_count_documents(might_contain, batches)),
        "term string, n bigint",
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))


def _join_term_mentions(mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """Join the materialized `terms` table to the `key` of every mention that contains the `term`."""
    mention_terms = mentions.select("key", F.explode("terms").alias("term"))
    candidates, _ = BlockedBloomFilter(terms, F.xxhash64("term")).split(
        mention_terms, F.xxhash64("term")
    )
    return join_lookup(candidates, terms, ["term"], spread="key", how="inner")


def _count_documents(
    might_contain: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies for the terms and stems that pass the `might_contain` filter."""
    for record_batch in batches:
        for (batch,) in text_batches(record_batch["text"]):
            words = batch.words(ALPHANUMERIC)
            (term_codes, terms), doc_indices = words.coded(), words.owners()
            stems = pc.utf8_slice_codeunits(terms, 0, STEM_LENGTH).dictionary_encode()
            wildcard_stems = pc.binary_join_element_wise(stems.dictionary, "*", "")
            for vocabulary, codes in (
                (terms, term_codes),
                (wildcard_stems, stems.indices.to_numpy()[term_codes]),
            ):
                mask = might_contain(xxhash64(as_bytes(vocabulary)))[codes]
                term_doc_pairs, _ = count_by_key(
                    codes[mask].astype(np.int64) * len(batch) + doc_indices[mask]
                )
                unique_codes, counts = count_by_key(term_doc_pairs // len(batch))
                yield pa.record_batch(
                    {"term": vocabulary.take(unique_codes), "n": counts}
                )


def _map_candidate_texts(
    work: Callable, result_type: pa.DataType, batch: TextBatch, *others: pa.Array
) -> pa.Array:
    """Apply `work` to texts with a digit or `@`. Other texts cannot contain an identifier and map to null."""
    match_offsets = np.flatnonzero(
        (batch.data - np.uint8(ord("0")) < 10) | (batch.data == ord("@"))
    )
    texts = batch.strings()
    results = [None] * len(batch)
    for row in np.flatnonzero(np.diff(np.searchsorted(match_offsets, batch.offsets))):
        results[row] = work(*(column[row].as_py() for column in (texts, *others)))
    return pa.array(results, result_type)


def _describe(text: str) -> tuple | None:
    identifiers = find_identifiers(text)
    if not identifiers:
        return None
    entities = {canonical_form(text, span).encode() for span in identifiers}
    return _with_stems(match[0] for match in _find_terms(text, identifiers)), xxhash64(
        entities
    ).view(np.int64)


def _redact_text(text: str, revealing: list[str] | None) -> tuple | None:
    replacements = {span: f"[{span.kind.upper()}]" for span in find_identifiers(text)}
    if not replacements:
        return None
    while adjacent_spans := find_identifiers(_mask_spans(text, replacements)):
        replacements |= {
            span._replace(kind="adjacent"): f"[{span.kind.upper()}]"
            for span in adjacent_spans
        }
    if sensitive_terms := set(revealing or ()):
        for match in _find_terms(text, list(replacements)):
            if (term := match[0]) in sensitive_terms:
                use_stem = (
                    len(term) > STEM_LENGTH and _stem(term) not in sensitive_terms
                )
                replacements[IdentifierSpan("term", *match.span())] = (
                    _stem(term) if use_stem else REDACTION_PLACEHOLDER
                )
    spans = sorted(replacements, key=lambda span: span.start)
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacements[span]]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:], spans


def _find_terms(
    text: str, excluded_spans: Iterable[IdentifierSpan]
) -> Iterator[re.Match]:
    return _TERM.finditer(_mask_spans(text, excluded_spans).encode().lower().decode())


def _mask_spans(text: str, spans: Iterable[IdentifierSpan]) -> str:
    """Overwrite each span with `#`, which cannot be part of a word or an identifier."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").copy()
    for span in spans:
        code_points[span.start : span.end] = ord("#")
    return str(code_points, "utf-32-le")


def _stem(term: str) -> str:
    return f"{term[:STEM_LENGTH]}*"


def _with_stems(terms: Iterable[str]) -> list[str]:
    unique_terms = set(terms)
    return sorted(unique_terms.union(map(_stem, unique_terms)))
