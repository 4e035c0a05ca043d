"""Tests for PII detection: plain spans against reference regexes, obfuscated spans against source offsets.

All addresses and numbers are synthetic.
"""

from __future__ import annotations

import hashlib
import re
from random import Random

from bidloom.llm import queries
from bidloom.llm.pii import KINDS, find_personal_data, redact_personal_data
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows

OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] org"),
    ("email", "jo(AT)example(DOT)org"),
    ("email", "jo dot doe at mail dot example dot org"),
    ("email", "jo @ example.org"),
    ("email", "jo_at_example[.]org"),
    ("email", "j\N{CYRILLIC SMALL LETTER O}＠ex\N{ZERO WIDTH SPACE}ample．org"),
    ("email", "\N{LATIN SMALL LIGATURE FI}ona@example.o\N{LATIN SMALL LIGATURE FF}"),
    ("ip", "192 dot 0 dot 2 dot seven"),
    ("ip", "192[.]0[.]2[.]33"),
    ("card", "four one one one 1111 1111 11one one"),
    ("card", "４１１１ 𝟏𝟏𝟏𝟏 ١١١١ ①①①①"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+49 drei null 555 fünffünf 01"),
    ("phone", "＋1 202\N{NON-BREAKING HYPHEN}555\N{EN DASH}0143"),
]
NON_PII_TEXTS = [
    "Look at example.org, one of two or three sites.",
    "We met at seven. Someone often phones at noon.",
    "Version 1.2.3 has a polka dot pattern, plus 4 more.",
    "Order 4111 1111 1111 111 un peu plus tard.",
    "Съешь ещё этих мягких французских булок.",
]


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_plain_spans_match_reference_regexes_on_random_text(spark):
    rng = Random(0)
    fragments = [
        *"a_@@..+- (é😀",
        "1",
        "00",
        "25",
        "256",
        "1.2",
        "b.c",
        "x@y.z",
        "4111",
        "+4",
        "555 ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(3000)]
    rows += [(-n, "".join(rng.choices("0123456789 -.+", k=80))) for n in range(1, 1000)]
    actual = find_personal_data(documents(spark, rows)).collect()
    plain_spans = [
        (row.doc_id, [span[:3] for span in row.spans if not span.disguised])
        for row in actual
    ]
    assert {span[0] for _, spans in plain_spans for span in spans} == set(KINDS)
    assert_rows(
        plain_spans, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


def test_obfuscated_spans_map_to_source_offsets(spark):
    prefix = "😀 ﬁve\N{SOFT HYPHEN} (dot) nine: "
    rows = [
        (doc_id, f"{prefix}{text}, bye")
        for doc_id, (_, text) in enumerate(OBFUSCATED_PII)
    ]
    spans_by_doc = dict(find_personal_data(documents(spark, rows)).collect())
    for doc_id, (kind, text) in enumerate(OBFUSCATED_PII):
        assert (kind, len(prefix), len(prefix + text), True) in spans_by_doc[
            doc_id
        ], text


def test_non_pii_text_edge_cases_and_long_near_misses_have_no_spans(spark):
    near_misses = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "@a" * 100_000,
        "two " * 50_000,
        " at a" * 50_000,
    ]
    rows = [*enumerate(NON_PII_TEXTS + near_misses), *make_edge_case_rows()]
    assert_rows(
        find_personal_data(documents(spark, rows)), [(doc_id, []) for doc_id, _ in rows]
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(
        spark,
        [
            (1, "é jo [dot] doe@example.org or +1 202.55.50.143!"),
            *make_edge_case_rows(),
        ],
    )
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    assert_rows(
        redacted.select("doc_id", "text"),
        [(1, "é <EMAIL> or <PHONE>!"), *make_edge_case_rows()],
    )


def test_query_matches_reference_regexes(spark, data_dir, sample_rows):
    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    actual = queries.personal_data_spans(spark, data_dir).drop("spans")
    assert_rows(actual, [build_expected_row(*row) for row in sample_rows])
