"""Test PII detection against reference regexes, and masking of disclosing terms. All personal data is synthetic."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from lexitally.llm import frames, sanitisation
from lexitally.llm.identifiers import replace_spans
from lexitally.llm.sanitisation import (
    SanitisationPolicy,
    mask_texts,
    sanitise,
    compute_term_disclosures,
)
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "jo.b@mail.example",
        "@x.y",
        "10.0.255.1",
        "1.2.3.256",
        "0000.01.2.0255",
        "4111 1111-1111 1111",
    ]
    parts += ["+1 (555) 010-9999", "+49 30", *" .-_+7é\n\U0001f319", " ", " "]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=25)) for _ in range(300)]
    texts += [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        " ".join(f"u{i}@mail.example" for i in range(20_000)),
    ]

    result_df = sanitise(
        with_conflicting_columns(documents(spark, texts)),
        SanitisationPolicy(min_texts=1000),
    )

    for text, (_, spans, masked) in zip(
        texts,
        collect_sorted(result_df.select("doc_id", "spans", "sanitised")),
        strict=True,
    ):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans
        ] == reference_spans(text)
        assert (masked == text) == (not spans)
    assert masked == " ".join(["[EMAIL]"] * 20_000)


def test_overlapping_spans_are_fully_replaced(spark):
    spans = [(5, 8, "C"), (1, 6, "A"), (2, 3, "inside"), (1, 2, "shorter"), (8, 9, "D")]
    schema = "text string, spans array<struct<start int, end int, replacement string>>"
    df = create_df(
        spark,
        [
            ("\U0001f319123456789", spans),
            ("ab", [(0, 2, "")]),
            ("same", []),
            (None, []),
        ],
        schema,
    )

    replaced_df = df.select(replace_spans(F.col("text"), F.col("spans")))

    assert collect_sorted(replaced_df) == [
        (None,),
        ("",),
        ("same",),
        ("\U0001f319ACD9",),
    ]


def make_docs_with_pii():
    """Build texts where an email co-occurs with a unique name, a postcode with a common prefix, and a common word."""
    rng = random.Random(2)
    texts = [
        f"{word} Zyxwood, 90210 writes ann@mail.example" for word in ("ba", "de", "ki")
    ]
    texts[0] += " ba" * 30 + " ZYXWOOD"
    texts += ["Loner once@mail.example"] + ["Copied twice@mail.example"] * 3
    return texts + [f"{prose(rng, 20)} writes 902{i % 9}9" for i in range(93)]


@pytest.mark.parametrize("is_large", [False, True])
def test_disclosing_terms_are_generalised_or_redacted(
    spark, request, monkeypatch, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    texts = make_docs_with_pii()

    masked = [
        text
        for _, text in collect_sorted(
            mask_texts(documents(spark, texts), SanitisationPolicy(min_texts=3))
        )
    ]

    assert (
        masked[0] == "ba [REDACTED], 902* writes [EMAIL]" + " ba" * 30 + " [REDACTED]"
    )
    assert masked[3:7] == ["Loner [EMAIL]"] + ["Copied [EMAIL]"] * 3
    assert masked[7:] == texts[7:]


def test_default_policy_masks_single_occurrence_names(spark):
    texts = make_docs_with_pii()

    masked = [text for _, text in collect_sorted(mask_texts(documents(spark, texts)))]

    assert masked[3:7] == ["lon* [EMAIL]"] + ["[REDACTED] [EMAIL]"] * 3
    assert masked[1] == "de [REDACTED], 902* writes [EMAIL]" and masked[7:] == texts[7:]


def test_disclosure_is_mutual_information_over_information_content(spark):
    disclosure = {
        term: score
        for _, term, score in collect_sorted(
            compute_term_disclosures(documents(spark, make_docs_with_pii()))
        )
    }

    assert disclosure["zyxwood"] == disclosure["zyx*"] == disclosure["90210"] == 1
    assert disclosure["writes"] == pytest.approx(
        math.log((3 / 96) / (3 / 100)) / -math.log(3 / 100)
    )


@pytest.mark.parametrize("near", [0, 4])
def test_name_is_masked_regardless_of_distance_from_email(spark, near):
    gaps = [" "] * near + [" ba" * 40 + " "] * (10 - near)
    texts = [f"Zyxwood{gap}ann@mail.example" for gap in gaps] + ["ba de"] * 90

    masked = [text for _, text in collect_sorted(mask_texts(documents(spark, texts)))]

    assert masked == [f"[REDACTED]{gap}[EMAIL]" for gap in gaps] + texts[10:]


def test_only_valid_identifiers_are_excluded_from_terms(spark):
    # The card number, names and email address are synthetic.
    texts = [
        "4111 1111 1111 1111, exp 12/27, holder Zyxwood, 90210",
        "Quillby quillby@mail.example",
    ]
    texts += ["quillby@mail.example"] * 8 + ["exp 12/27, holder 90299"] * 90

    masked = [text for _, text in collect_sorted(mask_texts(documents(spark, texts)))]

    assert masked[:2] == [
        "[CARD], exp 12/27, holder [REDACTED], 902*",
        "[REDACTED] [EMAIL]",
    ]
    assert masked[2:] == ["[EMAIL]"] * 8 + texts[10:]


def test_masked_terms_match_brute_force_pair_counting(spark, monkeypatch):
    monkeypatch.setattr(sanitisation, "ENTITIES_PER_PIECE", 2)
    rng = random.Random(3)
    doc_words = [
        [*prose(rng, 30).split(), str(rng.randrange(100, 200))] for _ in range(150)
    ]
    doc_emails = [
        {
            f"u{rng.randrange(90)}@mail.example"
            for _ in range(rng.choice([0, 0, 0, 1, 7]))
        }
        for _ in doc_words
    ]
    doc_emails[0] |= {f"only{i}@mail.example" for i in range(5)}
    texts = [
        " ".join([*words, *sorted(emails)])
        for words, emails in zip(doc_words, doc_emails)
    ]

    def compute_disclosure(word, email):
        cooccurs = [
            email in emails
            for words, emails in zip(doc_words, doc_emails)
            if word in words
        ]
        information_content = math.log(
            len(texts) / sum(email in emails for emails in doc_emails)
        )
        return 1 - math.log(len(cooccurs) / sum(cooccurs)) / information_content

    result = collect_sorted(
        sanitise(
            documents(spark, texts), SanitisationPolicy(max_disclosure=0.7)
        ).select("doc_id", "spans")
    )

    for text, words, emails, (_, spans) in zip(
        texts, doc_words, doc_emails, result, strict=True
    ):
        expected = [
            word
            for word in words
            if any(compute_disclosure(word, email) >= 0.7 for email in emails)
        ]
        assert [
            text[span["start"] : span["end"]]
            for span in spans
            if span["kind"] == "term"
        ] == expected


@pytest.mark.parametrize("ids", [[], [None, 1, 1, 1]])
def test_preserves_rows_with_null_or_duplicate_ids(spark, ids):
    docs_df = create_df(
        spark,
        [(doc_id, f"all of {n} see a@b.example") for n, doc_id in enumerate(ids)] * 2,
        SCHEMA,
    )

    masked_df = mask_texts(with_conflicting_columns(docs_df))

    assert masked_df.columns == with_conflicting_columns(docs_df).columns
    assert [row[:2] for row in collect_sorted(masked_df)][::2] == [
        (doc_id, f"all of {n} see [EMAIL]") for n, doc_id in enumerate(ids)
    ]
