"""Test PII detection against reference regexes, and redaction of terms that disclose PII. All data is synthetic."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import chain, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from paysieve.llm.personal_data import (
    DisclosurePolicy,
    find_personal_data,
    term_disclosures,
)
from paysieve.llm.queries import personal_data_spans
from paysieve.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@...  -+(_aé1",
    "b.c",
    "x@y.z",
    "255",
    "256",
    "0007",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+44 20",
]


def is_valid_identifier(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", candidate))]
    luhn_sum = sum(
        2 * digit - 9 * (digit > 4) if position % 2 else digit
        for position, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def find_expected_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_identifier(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], IDENTIFIER_KINDS.index(span[0])))


@settings(max_examples=2000, deadline=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == find_expected_spans(text)


@pytest.mark.parametrize("filler", ["a", "1", "0.", "a@", "+1 ", "1 "])
def test_identifier_search_does_not_hang_on_long_repetitive_input(filler):
    assert find_identifiers(f"{filler * 300_000}, jo@example.org")[-1].kind == "email"


def test_sample_document_spans_match_reference(spark, medium_dir):
    rows = collect_by_id(personal_data_spans(spark, medium_dir))
    for doc_id, text in collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        row, expected_spans = rows.pop(doc_id), find_expected_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in expected_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected_spans) for kind in IDENTIFIER_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(IDENTIFIER_KINDS)
        ] == formatted_spans
        assert bool(row.spans) == bool(expected_spans)
    assert not rows


@pytest.fixture(scope="module")
def letters():
    signed_texts = [
        f"{generate_text(n, 30)} regards Thorvald Zorblax TZ@example.org {generate_text(n + 50, 30)}"
        for n in range(4)
    ]
    duplicate_texts = ["A note from Quillfeather at qf@example.org"] * 3
    clean_texts = [f"{generate_text(n, 30)} regards, thoughts" for n in range(100, 200)]
    return [
        *signed_texts,
        f"Zorblax pays by 4111-1111-1111-1111 {generate_text(9, 30)}",
        *duplicate_texts,
        *clean_texts,
    ]


def build_background_texts(*texts: str) -> list[str]:
    """Build PII-free documents so that the words in `texts` are not associated with an identifier."""
    return [" ".join(texts)] * 5


def test_disclosure_is_mutual_information_over_information_content(spark, letters):
    disclosures = dict(
        collect_sorted_rows(term_disclosures(create_documents_df(spark, letters)))
    )
    n_documents = len(letters)
    for term, min_frequency in {
        "thorvald": 4,
        "zorblax": 5,
        "zor*": 5,
        "regards": 104,
        "tho*": 104,
    }.items():
        doc_frequency = sum(
            bool(re.search(rf"\b{term.rstrip('*')}", text.lower())) for text in letters
        )
        assert doc_frequency >= min_frequency
        assert disclosures[term] == pytest.approx(
            math.log(n_documents / doc_frequency) / math.log(n_documents / 4)
        )
    assert disclosures["quillfeather"] == pytest.approx(1)


def test_disclosing_terms_are_generalised_or_redacted_and_clean_texts_are_unchanged(
    spark, as_if_large, letters
):
    letters = [
        *letters,
        *build_background_texts(
            "A note from, at, pays by", *(generate_text(n, 30) for n in range(54))
        ),
    ]
    rows = collect_by_id(find_personal_data(create_documents_df(spark, letters)))
    assert rows[0].text == letters[0].replace(
        "Thorvald Zorblax TZ@example.org", "tho* [REMOVED] [EMAIL]"
    )
    assert [(kind, letters[0][start:end]) for kind, start, end in rows[0].spans] == [
        ("term", "Thorvald"),
        ("term", "Zorblax"),
        ("email", "TZ@example.org"),
    ]
    assert rows[4].text.startswith("[REMOVED] pays by [CARD] ")
    assert rows[5].text == "A note from [REMOVED] at [EMAIL]"
    assert all(
        (rows[n].text, rows[n].spans) == (letters[n], [])
        for n in range(8, len(letters))
    )


def test_redacts_overlapping_adjacent_and_trailing_identifiers(spark):
    long_text = generate_text(1, 250_000)
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        "🙂é +1 202.55.50.143 ü": "🙂é [PHONE] ü",
        "4111111111111111 10.0.0.1": "[CARD] [IP]",
        "4111111111111112 and 10.0.0.256": "4111111111111112 and 10.0.0.256",
        f"{long_text} jo@example.org": f"{long_text} [EMAIL]",
    }
    rows = collect_by_id(
        find_personal_data(
            create_documents_df(
                spark, [*cases, *build_background_texts(long_text, "🙂é ü")]
            )
        )
    )
    assert [rows[n].text for n in range(len(cases))] == list(cases.values())
    assert rows[len(EDGE_CASE_TEXTS)].spans == [("phone", 3, 19), ("ip", 6, 19)]


def test_entity_present_in_every_document_has_no_disclosing_terms(spark):
    texts = ["write to help@example.org", "or write to help@example.org"]
    redacted_df = find_personal_data(create_documents_df(spark, texts))
    assert collect_sorted_rows(redacted_df, "text") == [
        ("or write to [EMAIL]",),
        ("write to [EMAIL]",),
    ]


def test_rare_name_in_email_address_is_redacted_from_single_document(spark, letters):
    filler = generate_text(3, 40)
    cases = {
        f"Ms Vexmoor thoughts {filler} thoughts.vexmoor7@example.org": f"Ms [REMOVED] thoughts {filler} [EMAIL]",
        "Ask Thoxley: jthoxley@example.org": "Ask tho*: [EMAIL]",
        "Vexmoor and Thoxley name no identifier here": "Vexmoor and Thoxley name no identifier here",
    }
    rows = collect_by_id(
        find_personal_data(
            create_documents_df(
                spark, [*cases, *letters, *build_background_texts(filler, "Ms, Ask")]
            )
        )
    )
    assert [rows[n].text for n in range(len(cases))] == list(cases.values())


def test_disclosure_is_independent_of_distance_to_identifier(spark, as_if_large):
    filler = generate_text(1, 20)
    distant_texts = [
        f"Zorblax {filler} call +44 20 7946 0000 letter {n}" for n in range(20)
    ]
    mostly_distant_texts = [
        f"Vexmoor {filler * (n >= 4)} call 10.0.0.1 letter {n}" for n in range(20)
    ]
    clean_texts = [f"{filler} call letter {n % 20}" for n in range(200)]
    documents_df = create_documents_df(
        spark, [*distant_texts, *mostly_distant_texts, *clean_texts]
    )
    disclosures = dict(collect_sorted_rows(term_disclosures(documents_df)))
    assert [disclosures.get("zorblax"), disclosures.get("vexmoor")] == pytest.approx(
        [1, 1]
    )
    expected = [
        text.replace("Zorblax", "[REMOVED]").replace("+44 20 7946 0000", "[PHONE]")
        for text in distant_texts
    ]
    expected += [
        text.replace("Vexmoor", "[REMOVED]").replace("10.0.0.1", "[IP]")
        for text in mostly_distant_texts
    ]
    assert collect_sorted_rows(
        find_personal_data(documents_df), "doc_id", "text"
    ) == list(enumerate([*expected, *clean_texts]))


def test_single_cooccurrence_links_name_to_any_identifier_kind(spark):
    filler = generate_text(1, 20)
    cases = {
        "Zorblax: +44 20 7946 0000": "[REMOVED]: [PHONE]",
        f"Vexmoor {filler} 4111111111111111": f"[REMOVED] {filler} [CARD]",
        f"10.0.0.1 {filler} Quillfeather": f"[IP] {filler} [REMOVED]",
    }
    rows = collect_by_id(
        find_personal_data(
            create_documents_df(spark, [*cases, *build_background_texts(filler)])
        )
    )
    assert [rows[n].text for n in range(len(cases))] == list(cases.values())


@pytest.mark.parametrize("threshold", [0.45, 0.8])
def test_redacted_terms_match_brute_force_over_entity_term_pairs(
    spark, letters, threshold
):
    texts = [
        *letters,
        *(
            f"10.0.0.{n % 3} {generate_text(n, 25)} 10.0.1.{n % 3} and 10.0.2.{n // 2}"
            for n in range(9)
        ),
    ]
    entities = [
        {text[start:end] for _, start, end in find_expected_spans(text)}
        for text in texts
    ]
    words = [
        re.findall(r"\w+", re.sub("|".join(PII_PATTERNS.values()), " ", text).lower())
        for text in texts
    ]
    terms = [
        {*doc_words, *(f"{word[:3]}*" for word in doc_words)} for doc_words in words
    ]
    entity_counts = Counter(chain(*entities))
    term_counts = Counter(chain(*terms))
    disclosing_terms = set()
    for (entity, term), pair_count in Counter(
        chain(*map(product, entities, terms))
    ).items():
        inverse_frequency = len(texts) / entity_counts[entity]
        if (
            math.log(
                inverse_frequency * pair_count / term_counts[term], inverse_frequency
            )
            > threshold
        ):
            disclosing_terms.add(term)
    rows = collect_by_id(
        find_personal_data(
            create_documents_df(spark, texts), DisclosurePolicy(threshold)
        )
    )
    for n, text in enumerate(texts):
        redacted_terms = [
            text[start:end].lower()
            for kind, start, end in rows[n].spans
            if kind == "term"
        ]
        assert redacted_terms == [
            word for word in words[n] if entities[n] and word in disclosing_terms
        ]
