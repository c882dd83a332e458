"""Detect licence notices in a corpus and classify them by licence family.

A multinomial logistic regression over word n-grams classifies every paragraph. Each family is trained on
augmented copies of its notices, and the `unknown` class on hard negatives and prose sampled from the corpus.
A held-out set then calibrates the model's confidence and the odds of `unknown`. A prediction is confirmed
only if the paragraph is also similar to one of that family's notices.
"""

from __future__ import annotations

import random
import textwrap
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numbers import DEFAULT_SEED, deterministic_uniform
from paysieve.llm.batches import (
    ALPHANUMERIC,
    TextBatch,
    arrow_type,
    character_starts,
    map_texts,
    count_by_key,
    to_valid_utf8,
)
from paysieve.llm.licence_texts import (
    LICENCE_NAMES,
    PASSAGES,
    get_hard_negatives,
    get_family_notices,
)

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *LICENCE_NAMES)

_MAX_NGRAM_LENGTH = 3
_MAX_SAMPLED_PARAGRAPH_CHARS = 2000
# A full match needs at least this many shared word bigrams, or all of the notice's bigrams if it has fewer.
_BIGRAM_MATCH_THRESHOLD = 8
_SCAN_SCHEMA = """n_paragraphs bigint, unknown_probability double, notices array<struct<
    family: string, start: int, end: int, probability: double, similarity: double, confirmed: boolean>>"""


class WordNgrams:
    """Maps the word n-grams of the given phrases to feature indices. Out-of-vocabulary n-grams are ignored."""

    def __init__(self, phrases: Sequence[str]) -> None:
        batch = _to_text_batch(phrases)
        self._words = batch.words(ALPHANUMERIC).values.unique()
        self._codes = np.unique(self._coded(batch)[1])

    def __len__(self) -> int:
        return len(self._codes)

    def present_in(self, paragraphs: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero row and column indices of the binary paragraph-feature matrix, in row-major order."""
        rows, codes = self._coded(paragraphs)
        columns = np.searchsorted(self._codes, codes)
        flat_indices, _ = count_by_key(
            (rows * len(self) + columns)[
                self._codes.take(columns, mode="clip") == codes
            ]
        )
        return np.divmod(flat_indices, len(self))

    def _coded(self, paragraphs: TextBatch) -> np.ndarray:
        """Return the paragraph index and integer code of each n-gram of known words, with one digit per word ID."""
        words = paragraphs.words(ALPHANUMERIC)
        word_ids = pc.index_in(words.values, self._words).fill_null(-1).to_numpy() + 1
        paragraph_indices = words.owners()
        remaining = words.remaining()
        starts = np.flatnonzero(word_ids)
        codes = np.zeros(len(starts), np.int64)
        ngrams = []
        for offset in range(_MAX_NGRAM_LENGTH):
            next_ids = word_ids.take(starts + offset, mode="clip") * (
                remaining[starts] > offset
            )
            starts = starts[next_ids > 0]
            codes = (codes * (len(self._words) + 1) + next_ids)[next_ids > 0]
            ngrams.append(np.stack([paragraph_indices[starts], codes]))
        return np.hstack(ngrams)


class NoticeTemplates:
    """The word bigrams of each family's notices, used for similarity scoring."""

    def __init__(self) -> None:
        self._pairs = {
            family: _word_bigrams(get_family_notices(family))
            for family in LICENCE_NAMES
        }

    def similarities(
        self, paragraphs: Sequence[str], families: Sequence[str]
    ) -> list[float]:
        """Return each paragraph's highest bigram overlap with a notice of its family, from 0 to 1.

        The overlap is normalised by the shorter text, so a notice may be one sentence of a paragraph, and a
        paragraph may be one line of a notice.
        """

        def overlap(paragraph_bigrams: set, notice_bigrams: set) -> float:
            return len(paragraph_bigrams & notice_bigrams) / min(
                len(notice_bigrams),
                max(len(paragraph_bigrams), _BIGRAM_MATCH_THRESHOLD),
            )

        pairs = zip(_word_bigrams(paragraphs), families)
        return [
            max(overlap(bigrams, notice) for notice in self._pairs[family])
            for bigrams, family in pairs
        ]


@dataclass(frozen=True)
class LicenceClassifier:
    """A calibrated linear classifier with one weight per class and feature. Its size depends only on the notices."""

    grams: WordNgrams
    templates: NoticeTemplates
    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, paragraphs: TextBatch) -> np.ndarray:
        rows, columns = self.grams.present_in(paragraphs)
        sums = [
            np.bincount(rows, weights[columns], len(paragraphs))
            for weights in self.weights
        ]
        return np.column_stack(sums) + self.intercepts

    def probabilities(self, paragraphs: TextBatch) -> np.ndarray:
        """Return class probabilities, with one row per paragraph and one column per entry in `CLASSES`."""
        return _softmax(self.logits(paragraphs))


def train_licence_classifier(
    documents: DataFrame,
    sampled_paragraphs: int = 2000,
    examples_per_family: int = 400,
    seed: int = DEFAULT_SEED,
) -> LicenceClassifier:
    """Train a classifier on 75% of the examples and calibrate it on the rest.

    At most `sampled_paragraphs` paragraphs of up to 2,000 characters are sampled from the corpus. Those that resemble
    no notice serve as `unknown` examples and as surrounding context when augmenting the notices.
    """
    templates = NoticeTemplates()
    rng = random.Random(seed)
    sampled = _sample_paragraphs(documents, sampled_paragraphs, seed)
    max_similarities = np.max(
        [
            templates.similarities(sampled, [family] * len(sampled))
            for family in LICENCE_NAMES
        ],
        axis=0,
    )
    prose = [
        paragraph
        for paragraph, similarity in zip(sampled, max_similarities)
        if similarity < 0.5
    ]
    examples = list(_generate_examples(prose, examples_per_family, rng))
    rng.shuffle(examples)
    texts, labels = zip(*examples)
    n_train = len(examples) * 3 // 4

    ngrams = WordNgrams(
        [
            *get_hard_negatives(),
            *(
                notice
                for family in LICENCE_NAMES
                for notice in get_family_notices(family)
            ),
        ]
    )
    weights, intercepts = _fit_classifier(
        documents.sparkSession, ngrams, texts[:n_train], labels[:n_train]
    )
    logits = LicenceClassifier(ngrams, templates, weights, intercepts).logits(
        _to_text_batch(texts[n_train:])
    )
    scale, bias = calibrate(logits, np.array(labels[n_train:]))
    return LicenceClassifier(
        ngrams, templates, weights * scale, intercepts * scale + bias
    )


def scan_licences(
    documents: DataFrame,
    classifier: LicenceClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return each document's `doc_id`, its sorted confirmed licence `families`, and the detected `notices`.

    Paragraphs are split on line breaks. A paragraph is a notice if its top family reaches `min_probability`,
    and is `confirmed` if it also reaches `min_similarity`. `start` and `end` are code point offsets.
    `unknown_probability` is the minimum over the `n_paragraphs` paragraphs, or 1 for null or empty text. Ties
    between families are broken by their order in `CLASSES`.
    """
    scan = partial(
        _scan_batch,
        classifier,
        min_probability,
        min_similarity,
        arrow_type(_SCAN_SCHEMA),
    )
    scanned = documents.select(
        "doc_id", map_texts(scan, _SCAN_SCHEMA, "text").alias("scan")
    )
    confirmed = F.filter("scan.notices", lambda notice: notice.confirmed)
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct(confirmed.family)).alias("families"),
        "scan.*",
    )


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search for the logit scale and `unknown` class bias that maximise the likelihood of the labels."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def log_likelihood(candidate: tuple[float, np.ndarray]) -> float:
        scale, bias = candidate
        return np.log(
            _softmax(logits * scale + bias)[np.arange(len(labels)), labels]
        ).sum()

    return max(
        product(
            np.geomspace(0.25, 4, 17), np.outer(np.linspace(-4, 4, 17), is_unknown)
        ),
        key=log_likelihood,
    )


def _sample_paragraphs(documents: DataFrame, limit: int, seed: int) -> list[str]:
    """Return a deterministic sample of up to `limit` paragraphs.

    About `limit` documents are sampled first; otherwise every task would return `limit` paragraphs of its own.
    """
    sampled_documents = documents.filter(
        deterministic_uniform("prose", seed, "doc_id", "text") * documents.count()
        < limit
    )
    paragraphs = sampled_documents.select(
        "doc_id", F.explode(F.split(to_valid_utf8(), "\n")).alias("paragraph")
    )
    eligible = paragraphs.filter(
        F.length("paragraph").between(1, _MAX_SAMPLED_PARAGRAPH_CHARS)
    )
    hashed = eligible.select(
        F.xxhash64(F.lit(seed), "doc_id", "paragraph").alias("draw"), "paragraph"
    )
    return [row.paragraph for row in hashed.orderBy("draw").take(limit)]


def _generate_examples(
    prose: list[str], examples_per_family: int, rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield (text, label) examples, augmented with random surrounding prose and word dropout for long notices.

    Passages are also line-wrapped, as in source files. A line shared by several families is labelled `unknown`.
    """

    def augment(notice: str) -> str:
        words = notice.split()
        retained_words = (
            words
            if len(words) < 15
            else [word for word in words if not word.islower() or rng.random() < 0.8]
        )
        prefix, suffix = (
            rng.choice(prose) if prose and rng.random() < 0.3 else "" for _ in range(2)
        )
        return " ".join([prefix, *retained_words, suffix])

    yield from ((paragraph, 0) for paragraph in prose)
    yield from (
        (augment(negative), 0)
        for negative in rng.choices(get_hard_negatives(), k=3 * examples_per_family)
    )
    for label, family in enumerate(LICENCE_NAMES, 1):
        notices = get_family_notices(family) + 4 * PASSAGES.get(family, [])
        yield from (
            (augment(notice), label)
            for notice in rng.choices(notices, k=examples_per_family)
        )
        other_passages = " ".join(
            passage
            for other in PASSAGES.keys() - {family}
            for passage in PASSAGES[other]
        )
        for passage, width in product(PASSAGES.get(family, []), range(55, 100, 3)):
            lines = (
                line
                for line in textwrap.wrap(passage, width)
                if len(line.split()) > _BIGRAM_MATCH_THRESHOLD
            )
            yield from (
                (line, 0 if line in other_passages else label) for line in lines
            )


def _fit_classifier(
    spark: SparkSession, ngrams: WordNgrams, texts: Sequence[str], labels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = ngrams.present_in(_to_text_batch(texts))
    features = np.split(columns, np.searchsorted(rows, np.arange(1, len(texts))))
    vectors = [
        SparseVector(len(ngrams), indices, np.ones(len(indices)))
        for indices in features
    ]
    training = spark.createDataFrame(
        list(zip(vectors, map(float, labels))), ["features", "label"]
    ).coalesce(1)
    model = LogisticRegression(
        family="multinomial", maxIter=40, regParam=1e-4, standardization=False
    ).fit(training)
    return (
        np.ascontiguousarray(model.coefficientMatrix.toArray()),
        model.interceptVector.toArray(),
    )


def _scan_batch(
    classifier: LicenceClassifier,
    min_probability: float,
    min_similarity: float,
    fields: pa.DataType,
    batch: TextBatch,
) -> pa.Array:
    paragraphs = TextBatch(
        batch.data,
        np.union1d(batch.offsets, np.flatnonzero(batch.data == ord("\n")) + 1),
    )
    doc_indices = np.searchsorted(batch.offsets, paragraphs.offsets[:-1], "right") - 1
    probabilities = classifier.probabilities(paragraphs)
    min_unknown_probabilities = np.ones(len(batch))
    np.minimum.at(min_unknown_probabilities, doc_indices, probabilities[:, 0])

    notice_indices = np.flatnonzero(probabilities[:, 1:].max(axis=1) >= min_probability)
    labels = probabilities[notice_indices, 1:].argmax(axis=1) + 1
    texts = [
        text.rstrip("\r\n")
        for text in paragraphs.strings().take(notice_indices).to_pylist()
    ]
    similarities = classifier.templates.similarities(
        texts, [CLASSES[label] for label in labels]
    )
    to_char_offset = partial(np.searchsorted, character_starts(batch.data))
    starts = to_char_offset(paragraphs.offsets[notice_indices]) - to_char_offset(
        batch.offsets[doc_indices[notice_indices]]
    )
    notices = [[] for _ in range(len(batch))]
    for index, label, start, text, similarity in zip(
        notice_indices, labels, starts, texts, similarities
    ):
        evidence = (
            probabilities[index, label],
            similarity,
            similarity >= min_similarity,
        )
        notices[doc_indices[index]].append(
            (CLASSES[label], start, start + len(text), *evidence)
        )
    return pa.array(
        zip(
            np.bincount(doc_indices, minlength=len(batch)),
            min_unknown_probabilities,
            notices,
        ),
        fields,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _to_text_batch(texts: Sequence[str]) -> TextBatch:
    return TextBatch.of(pa.array(texts, pa.string()))


def _word_bigrams(texts: Sequence[str]) -> list[set[tuple[str, str]]]:
    words = _to_text_batch(texts).words(ALPHANUMERIC)
    return [
        set(pairwise(words.values[start:end].to_pylist()))
        for start, end in pairwise(words.offsets)
    ]
