"""Score documents by their marginal probability under a unigram model of subword pieces.

The model samples pieces independently until it emits the end-of-text token. A document's probability is
the sum over all its segmentations. Pieces never cross word boundaries, so that sum factorises over
words, and the lattice of each distinct word in the corpus is computed only once.

The pieces and their initial scores come from an existing vocabulary. Expectation maximisation (EM) over
the training word counts then fits the scores to the corpus without changing the set of pieces.

Frequent words are scored with a broadcast lookup. Only rare words need a shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    NON_SPACE,
    TextBatch,
    to_list_array,
    map_texts,
    to_struct_array,
    text_batches,
    to_valid_utf8,
)
from paysieve.llm.joins import document_key
from paysieve.llm.lattice import Lattice, PieceIndex
from paysieve.llm.vocabularies import read_piece_probabilities, vocabulary_path
from paysieve.operators.joins import join_lookup
from paysieve.scratch import Workspace, materialize, materialize_with_metrics

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Limits the broadcast table to 12 MB with the default number of frequent words.
_MAX_FREQUENT_WORD_LENGTH = 64
# Per-word measures that are summed for each document.
_MEASURES = ("known", "log_count", "log_probability")


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model holding the natural log probability of each indexed piece, with the end-of-text token last."""

    index: PieceIndex
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[bytes, float]) -> SubwordModel:
        """Build a model from `read_piece_probabilities` output, giving end-of-text the mean piece probability."""
        weights = np.append(list(pieces.values()), sum(pieces.values()) / len(pieces))
        return cls(PieceIndex(list(pieces)), np.log(weights / weights.sum()))

    def fitted_to(
        self, words: DataFrame, n_documents: int, steps: int, prior_pieces: float
    ) -> SubwordModel:
        """Re-estimate the scores with EM from the `count` of each `word`.

        The current scores act as a prior with a total pseudo-count of `prior_pieces`.
        """
        prior = prior_pieces * np.exp(self.log_probabilities)
        model = self
        training = words.filter(F.col("count") > 0).select(
            _with_leading_space("word").alias("word"), "count"
        )
        for _ in range(steps):
            expected_counts = training.mapInArrow(
                model._expected_uses, "piece bigint, uses double"
            )
            totals = (
                expected_counts.groupBy("piece")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            piece_counts = prior + np.bincount(
                totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(prior)
            )
            piece_counts[-1] += n_documents
            model = replace(
                model, log_probabilities=np.log(piece_counts / piece_counts.sum())
            )
        return model

    def log10_probability(self, word: Column | str) -> Column:
        """Return the log10 marginal probability of a word."""

        def score(words: TextBatch) -> pa.Array:
            return pa.array(
                Lattice(self.index, words).log_marginals(self.log_probabilities)
                / math.log(10)
            )

        return map_texts(score, "double", _with_leading_space(word))

    def _expected_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(self.log_probabilities))
        for record_batch in batches:
            for words, counts in text_batches(
                record_batch["word"], record_batch["count"]
            ):
                piece_counts += Lattice(self.index, words).expected_uses(
                    self.log_probabilities, counts.to_numpy()
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )


def score_documents(
    documents: DataFrame,
    is_training: Column | bool = True,
    model: SubwordModel | None = None,
    fitting_steps: int = 2,
    prior_pieces: float = 10_000,
    frequent_words: int = 1 << 17,
) -> DataFrame:
    """Return each document's log10 probability under a model fitted to the rows where `is_training` is true.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended; null or empty
    text has only that token. The output has `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, a `base_score` from add-one smoothed token counts, the lattice `score` and per-token `perplexity`.
    With no fitting steps or no training documents, the vocabulary's original scores are used.
    """
    model = model or SubwordModel.of(
        read_piece_probabilities(vocabulary_path(DEFAULT_SENTENCEPIECE_MODEL))
    )
    is_training = F.lit(is_training).eqNullSafe(True)
    n_train_docs = documents.filter(is_training).count()
    with Workspace(documents.sparkSession) as workspace:
        words, totals = materialize_with_metrics(
            word_counts(documents, is_training),
            tokens=F.sum("count"),
            distinct=F.count_if(F.col("count") > 0),
        )
        model = model.fitted_to(words, n_train_docs, fitting_steps, prior_pieces)
        measure_columns = (
            F.signum("count"),
            F.log10(F.col("count") + 1),
            model.log10_probability("word"),
        )
        words = workspace.keep(
            words.withColumns(dict(zip(_MEASURES, measure_columns))).drop("count")
        )

    train_tokens = (totals["tokens"] or 0) + n_train_docs
    distinct_tokens = totals["distinct"] + bool(n_train_docs)
    n_tokens = F.col("n_words") + 1
    base_score = (
        F.col("log_count")
        + math.log10(n_train_docs + 1)
        - n_tokens * math.log10(train_tokens + distinct_tokens + 1)
    )
    score = F.col("log_probability") + float(model.log_probabilities[-1]) / math.log(10)
    return _sums_by_document(documents, words, frequent_words).select(
        "key.doc_id",
        n_tokens.alias("n_tokens"),
        (F.round("known").cast("bigint") + int(bool(n_train_docs))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def word_counts(documents: DataFrame, is_training: Column) -> DataFrame:
    """Return each distinct `word` with its `count` in the training documents and its `occurrences` in all documents."""
    texts = documents.select(
        to_valid_utf8().alias("text"), is_training.alias("is_training")
    )
    partial_counts = texts.mapInArrow(
        _count_words, "word string, count bigint, occurrences bigint"
    )
    return partial_counts.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in ("count", "occurrences")]
    )


def _sums_by_document(
    documents: DataFrame, words: DataFrame, frequent_words: int
) -> DataFrame:
    """Return each row's `key`, `n_words` and the sums of `_MEASURES` over its words."""
    short_words = words.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    most_frequent = short_words.orderBy(F.desc("occurrences")).limit(frequent_words + 1)
    threshold = most_frequent.agg(
        F.when(F.count("*") > frequent_words, F.min("occurrences")).otherwise(0)
    ).first()[0]
    frequent = (
        short_words.filter(F.col("occurrences") > threshold)
        .select("word", *_MEASURES)
        .toArrow()
        .combine_chunks()
    )
    sum_measures = partial(
        _sum_frequent_word_measures,
        documents.sparkSession.sparkContext.broadcast(frequent),
    )
    schema = ", ".join(
        [
            "n_words bigint",
            "rare array<string>",
            *[f"{name} double" for name in _MEASURES],
        ]
    )
    partial_sums = documents.select(
        document_key(), map_texts(sum_measures, schema, "text").alias("sums")
    ).select("key", "sums.*")
    partial_sums = materialize(partial_sums.withColumn("n_rare", F.size("rare")))

    rare_words = join_lookup(
        partial_sums.select("key", F.explode("rare").alias("word")),
        words,
        ["word"],
        spread="key",
        how="inner",
    )
    # Aggregate with means because duplicate rows would inflate sums.
    rare_means = rare_words.groupBy("key").agg(
        *[F.avg(name).alias(f"rare_{name}") for name in _MEASURES]
    )
    rare_sums = {
        name: F.coalesce(F.col(f"rare_{name}") * F.col("n_rare"), F.lit(0))
        for name in _MEASURES
    }
    return partial_sums.join(rare_means, "key", "left").withColumns(
        {name: F.col(name) + rare_sums[name] for name in _MEASURES}
    )


def _with_leading_space(word: Column | str) -> Column:
    return F.concat(F.lit(" "), word)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record_batch in batches:
        for batch, is_training in text_batches(
            record_batch["text"], record_batch["is_training"]
        ):
            words = batch.words(NON_SPACE)
            codes, distinct_words = words.coded()
            training_codes = codes[
                np.repeat(is_training.to_numpy(zero_copy_only=False), words.counts())
            ]
            counts = {
                "count": np.bincount(training_codes, minlength=len(distinct_words)),
                "occurrences": np.bincount(codes),
            }
            yield pa.record_batch({"word": distinct_words, **counts})


def _sum_frequent_word_measures(frequent: Broadcast, batch: TextBatch) -> pa.Array:
    words = batch.words(NON_SPACE)
    lookup = frequent.value
    rows = pc.index_in(words.values, lookup["word"]).fill_null(-1).to_numpy()
    rare_indices = np.flatnonzero(rows < 0)
    matched_rows = rows[rows >= 0]
    doc_indices = words.owners()[rows >= 0]
    sums = {
        name: np.bincount(
            doc_indices, lookup[name].to_numpy()[matched_rows], len(batch)
        ).astype(float)
        for name in _MEASURES
    }
    rare_words = to_list_array(
        np.searchsorted(rare_indices, words.offsets), words.values.take(rare_indices)
    )
    return to_struct_array(n_words=words.counts(), rare=rare_words, **sums)
