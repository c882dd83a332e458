"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams in a single pass over all labelled texts. The model is a matrix of log probabilities
per language and hash bucket, so its size is independent of the corpus size. It is broadcast, and each
batch of texts is scored by multiplying a sparse matrix of n-gram counts by the model matrix.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    TextBatch,
    map_texts,
    to_struct_array,
    count_by_key,
    text_batches,
    to_valid_utf8,
)

UNDETERMINED = "und"
# Together, these limits cap the model size at 128 MB.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << BUCKET_BITS
_WORD_SEPARATOR = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Extracts hashed character n-grams from lowercased text, collapsing everything between words to one separator."""

    folding: Broadcast
    longest: int

    def of(self, batch: TextBatch) -> np.ndarray:
        """Return one integer per n-gram, with the text index in the high bits and the hash in the low `BUCKET_BITS`."""
        code_points, offsets = batch.code_points()
        folded = np.insert(
            self.folding.value.take(code_points),
            np.repeat(offsets, 2)[1:-1],
            _WORD_SEPARATOR,
        )
        text_keys = np.repeat(
            np.arange(len(batch), dtype=np.uint32) << BUCKET_BITS, np.diff(offsets) + 2
        )
        keep_mask = np.append(
            True,
            (folded[1:] != _WORD_SEPARATOR)
            | (folded[:-1] != _WORD_SEPARATOR)
            | (text_keys[1:] != text_keys[:-1]),
        )
        folded = folded[keep_mask]
        text_keys = text_keys[keep_mask]
        hashes = folded * _HASH_MULTIPLIER
        ngrams = [(text_keys | hashes >> (32 - BUCKET_BITS))[folded != _WORD_SEPARATOR]]
        for shift in range(1, self.longest):
            hashes = ((hashes ^ hashes >> 15)[:-1] + folded[shift:]) * _HASH_MULTIPLIER
            ngrams.append(
                (text_keys[shift:] | hashes >> (32 - BUCKET_BITS))[
                    text_keys[shift:] == text_keys[:-shift]
                ]
            )
        return np.concatenate(ngrams)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. `log_likelihoods` is zero for buckets not seen in training."""

    grams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: Broadcast

    @classmethod
    def fit(
        cls, documents: DataFrame, max_ngram_length: int = 3, smoothing: float = 0.1
    ) -> LanguageIdentifier:
        """Train on the `text` of every row whose `lang` is not null."""
        sc = documents.sparkSession.sparkContext
        labelled = documents.filter(F.isnotnull("lang"))
        doc_counts = dict(
            labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang holds more than {MAX_LANGUAGES} different labels."
            )
        grams = CharacterNgrams(
            sc.broadcast(_build_case_folding_table()), max_ngram_length
        )
        partial_counts = labelled.select(
            "lang", to_valid_utf8().alias("text")
        ).mapInArrow(partial(_count_ngrams, grams), "lang string, bucket int, n bigint")
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(doc_counts), _NUM_BUCKETS))
        lang_indices = pc.index_in(
            totals["lang"], pa.array(list(doc_counts), pa.string())
        )
        counts[lang_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        seen_mask = counts.any(axis=0)
        smoothed = counts[:, seen_mask] + smoothing
        log_likelihoods = np.zeros(counts.shape, np.float32)
        log_likelihoods[:, seen_mask] = np.log(
            smoothed / (smoothed.sum(axis=1, keepdims=True) + smoothing)
        )
        return cls(
            grams,
            list(doc_counts),
            np.log(list(doc_counts.values())),
            sc.broadcast(log_likelihoods),
        )

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely language, `lang_pred`, and a `score` from 0 to 1.

        The score is the language's posterior probability times the fraction of the text's n-grams
        seen in training, so it is low for an unseen script. Ties go to the first language by name.
        The result is `und` with score 0 if the text has no letters or the model has no languages.
        """
        return map_texts(self._predict, "lang_pred string, score double", text)

    def _predict(self, batch: TextBatch) -> pa.Array:
        if not self.languages:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(batch)),
                score=np.zeros(len(batch)),
            )
        packed_keys, counts = count_by_key(self.grams.of(batch))
        text_indices = (packed_keys >> BUCKET_BITS).astype(np.intp)
        buckets = (packed_keys % _NUM_BUCKETS).astype(np.intp)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, len(batch))

        log_likelihoods = self.log_likelihoods.value
        log_joint = (
            np.column_stack(
                [sum_by_text(row.take(buckets) * counts) for row in log_likelihoods]
            )
            + self.log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        coverage = sum_by_text(
            (log_likelihoods[0].take(buckets) < 0) * counts
        ) / np.maximum(sum_by_text(counts), 1)
        has_letter = [
            any(map(str.isalpha, text)) for text in batch.strings().to_pylist()
        ]
        predictions = pc.if_else(
            has_letter,
            pa.array(self.languages).take(log_joint.argmax(axis=1)),
            UNDETERMINED,
        )
        return to_struct_array(
            lang_pred=predictions, score=posterior * coverage * has_letter
        )


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose predicted language scores at least `min_score` and is in `languages`, if given.

    Texts without letters are always dropped. If the model has no languages, all other documents are kept.
    """
    if not identifier.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    allowed_languages = sorted(
        set(identifier.languages if languages is None else languages) - {UNDETERMINED}
    )
    predictions = documents.select(
        F.struct("*").alias("document"), identifier.predict().alias("found")
    )
    is_accepted = F.col("found.lang_pred").isin(allowed_languages) & (
        F.col("found.score") >= min_score
    )
    return predictions.filter(is_accepted).select("document.*")


def _count_ngrams(
    grams: CharacterNgrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for record_batch in batches:
        for language in record_batch["lang"].unique():
            counts = np.zeros(_NUM_BUCKETS, np.int64)
            for (text_batch,) in text_batches(
                record_batch["text"].filter(pc.equal(record_batch["lang"], language))
            ):
                counts += np.bincount(
                    grams.of(text_batch) & (_NUM_BUCKETS - 1), minlength=_NUM_BUCKETS
                )
            buckets = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to the separator."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char)[0] in "LM"
            else _WORD_SEPARATOR
        )
        for char in characters
    )
    return np.fromiter(folded, np.uint32)
