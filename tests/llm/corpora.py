"""Small test corpora. All texts, names, addresses and numbers in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paysieve.llm.batches import TextBatch
from paysieve.session import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th ing er wh ould ight ea sh".split(),
    "de": "sch ung ei keit zu pf ü ber".split(),
    "fr": "eau que oi ment è aux ç ier".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "…",
    "a b c\x1cd",
    "🙂 ÄÖÜ İß 漢字 é\r\n\r\n",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate seeded random words from the syllables of the given language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with sequential IDs starting at zero."""
    return create_local_dataframe(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )


def create_text_batch(texts: Iterable[str]) -> TextBatch:
    return TextBatch.of(pa.array(texts, pa.string()))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
