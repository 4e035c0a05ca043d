"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The same detectors run twice: on the raw text, and again after a chain of transducers has normalized
homoglyphs, spelled-out digits and "at"/"dot" obfuscation. Spans from the second pass are mapped back
through the chain, so all offsets refer to the source text. No shuffle is required, and every pattern
runs in linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import make_text_udf
from bidloom.llm.columns import sanitized_text
from bidloom.llm.transducers import DEOBFUSCATION, source_span

KINDS = ("email", "ip", "card", "phone")

PII_TYPES = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Detect PII and return (doc_id, spans) for each row of `docs`.

    A span is (kind, start, end, disguised), with offsets in code points and `end` exclusive. Spans are
    sorted by start, then in `KINDS` order. `disguised` flags spans detected only after deobfuscation.
    Raw-text spans of the same kind never overlap, but an obfuscated span may overlap a raw-text one.
    IP octets are at most 255, card numbers have 12 to 19 digits and pass the Luhn check, and phone
    numbers have a leading plus sign and 9 to 15 digits.

    A null or empty text has no spans, and texts are never truncated. Each row is scanned independently,
    even if it is a duplicate or has a null id. Other columns are ignored, and empty input produces
    empty output.
    """
    spans_udf = make_text_udf(
        _find_spans,
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>",
    )
    return docs.select("doc_id", spans_udf(sanitized_text()).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span from `find_personal_data` with a tag like <EMAIL>, preserving all rows and columns.

    Overlapping spans are merged and use the first span's tag. A null text stays null.
    """
    return docs.withColumn(
        "text",
        F.coalesce(make_text_udf(_redact_text, "string")(sanitized_text()), "text"),
    )


def _redact_text(text: str) -> str | None:
    """Return the redacted text, or None if it is unchanged, to avoid sending it back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end, _ in _find_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    obfuscation_flags = dict.fromkeys(_detect(text), False)
    alignments = []
    for transducer in DEOBFUSCATION:
        text, edits = transducer.run(text)
        alignments.append(edits)
    for kind, start, end in _detect(text):
        for edits in reversed(alignments):
            start, end = source_span(edits, start, end)
        obfuscation_flags.setdefault((kind, start, end), True)
    spans = [
        (*span, is_obfuscated) for span, is_obfuscated in obfuscation_flags.items()
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    # Anchor email matching on the @. Trying every character as a start would be quadratic in word length.
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(PII_TYPES))
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
