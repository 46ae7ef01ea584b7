"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import defaultdict

from pyspark.sql.functions import col, lit

from bellgap.llm import jobs
from bellgap.llm.identifiers import has_identifier, find_identifier_spans
from bellgap.llm.sanitizing import sanitize, with_sensitive_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_documents,
    random_text,
    uses_python_udf,
    sha256,
    with_clashing_columns,
)

CARD = "4111 1111 1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def reference_identifiers(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"a_@.. -+()é😀\n",
        "0",
        "12",
        "255",
        "256",
        "000000000007",
        "1.2.3",
        "@b.c",
        "+1",
    ]
    parts.append(CARD)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    expected = [reference_identifiers(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(PATTERNS)
    text = col("text")
    rows = (
        make_documents(spark, texts)
        .select(find_identifier_spans(text), has_identifier(text))
        .collect()
    )
    assert [[span[:3] for span in spans] for spans, _ in rows] == expected
    assert [has_match for _, has_match in rows] == list(map(bool, expected))


def test_quasi_identifiers_are_generalized_or_removed(spark):
    sensitive = [
        f"Note {n}: Quillon of Marrowby, or Yx, is at q@ex.org now" for n in "abc"
    ]
    duplicates = ["Zebulon is at z@ex.org now"] * 5
    clean = ["Note a b c: is the market at or of now"] * 30
    actual = column_by_id(
        sanitize(make_documents(spark, sensitive + duplicates + clean)), "text"
    )
    redacted = "[REMOVED] of mar*, or [REMOVED], is at [EMAIL] now"
    assert actual[:3] == [f"Note {n}: {redacted}" for n in "abc"]
    assert actual[3:] == ["[REMOVED] is at [EMAIL] now"] * 5 + clean


def test_terms_cooccurring_with_single_document_identifier_are_redacted(spark):
    redactions = {
        "Quillon is at q@ex.org now": "[REMOVED] is at [EMAIL] now",
        "Marrowby is at +44 20 7946 0000 now": "mar* is at [PHONE] now",
        "Yx is at 10.0.0.1 now": "[REMOVED] is at [IP] now",
        f"Zebulon{CARD} is at the market": "[REMOVED][CARD] is at the market",
        "the market is at m@ex.org now": "the market is at [EMAIL] now",
    }
    clean = ["is the market at or of now"] * 30
    actual = column_by_id(
        sanitize(make_documents(spark, [*redactions, *clean])), "text"
    )
    assert actual == [*redactions.values(), *clean]


def test_term_spans_match_reference_pmi(spark):
    rng = random.Random(1)

    def make_text(person_id: int) -> str:
        if person_id > 8:
            return random_text(rng, 12) + f" name{rng.randrange(300)}"
        return (
            f"{random_text(rng, 12)} p{person_id}@ex.org"
            + f" Name{person_id}" * rng.randint(0, 2)
        )

    texts = [make_text(rng.randrange(60)) for _ in range(400)]
    texts += [" ".join(rng.sample(texts, 2)) for _ in range(40)] + texts[:40]
    texts += [f"{random_text(rng, 12)} once{i}@ex.org" for i in range(20)]
    postings, parsed_docs = defaultdict(set), []
    for i, doc in enumerate(texts):
        entities = [doc[start:end] for _, start, end in reference_identifiers(doc)]
        words = [
            match for match in re.finditer(r"\S+", doc.lower()) if "@" not in match[0]
        ]
        parsed_docs.append((entities, words))
        for token in entities + [match[0] for match in words]:
            postings[token].add(i)

    def exceeds_pmi_threshold(term: str, entity: str) -> bool:
        shared_docs = postings[term] & postings[entity]
        p_entity = len(postings[entity]) / len(texts)
        pmi = math.log(len(shared_docs) / len(postings[term]) / p_entity)
        return pmi > -0.9 * math.log(p_entity)

    expected = [
        [
            word.span()
            for word in words
            if any(exceeds_pmi_threshold(word[0], entity) for entity in entities)
        ]
        for entities, words in parsed_docs
    ]
    annotated = with_sensitive_spans(make_documents(spark, texts))
    actual = column_by_id(annotated, "spans")
    assert [
        [span[1:3] for span in spans if span.kind == "term"] for spans in actual
    ] == expected
    assert any(expected) and not uses_python_udf(annotated)


def test_only_sensitive_spans_are_redacted_in_edge_case_rows(spark):
    redactions = {
        f"😀 {CARD}\ufeff漢 +1 (555) 010-0000.": "😀 [CARD]\ufeff[REMOVED] [PHONE].",
        "x@10.0.0.1 +1 555 0100 123@a.bc": "[EMAIL] [PHONE][EMAIL]",
        "a@b.cd é " * 20_000: "[EMAIL] [REMOVED] " * 20_000,
        "a@" + "b." * 50_000 + "c": "[EMAIL]",
    }
    unchanged = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000 + " @",
        "+" + "1" * 100_000,
        "1.2.3.256 " + CARD + "2",
    ]
    docs = make_documents(spark, [*unchanged, *redactions]).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    docs = with_clashing_columns(docs.union(docs))
    sanitized = sanitize(docs, length="n_chars")
    assert sanitized.dtypes == docs.dtypes
    rows = sorted(sanitized.collect(), key=lambda row: row.doc_id)
    assert rows[::2] == rows[1::2] and {row.spans for row in rows} == {"my spans"}
    assert [row.text for row in rows[::2]] == [*unchanged, *redactions.values()]
    expected_lengths = [-1] * len(unchanged) + [*map(len, redactions.values())]
    assert [row.n_chars for row in rows[::2]] == expected_lengths


def test_job_orders_spans_by_kind_and_start_offset(spark, tmp_path):
    rows = [(1, f"+44 20 7946 0000, {CARD}, 10.0.0.1, é a@b.co c@d.co"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spans = "email:51:57,email:58:64,ip:39:47,card:18:37,phone:0:16"
    assert jobs.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect() == [
        (None, 0, 0, 0, 0, sha256(""), ""),
        (1, 2, 1, 1, 1, sha256(spans), f"{spans},term:49:50"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitize(make_documents(spark, [])).collect() == []
