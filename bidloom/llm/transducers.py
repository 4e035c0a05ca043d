"""Regex transducers that deobfuscate addresses and numbers while tracking source offsets."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

from bidloom.llm.homoglyphs import UNUSUAL_CHARACTER_PATTERN, plain_form


class Edit(NamedTuple):
    """A replacement of input span `[source_start, source_end)` with output span `[start, end)`."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of a pattern."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def run(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that align it with the input."""
        edits = []

        def replace_and_track(match: re.Match) -> str:
            replacement = self.replace(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_track, text), edits


def source_span(edits: list[Edit], start: int, end: int) -> tuple[int, int]:
    """Map a non-empty span of a transducer's output back to its input span."""
    return _source_span_at(edits, start)[0], _source_span_at(edits, end - 1)[1]


def _source_span_at(edits: list[Edit], position: int) -> tuple[int, int]:
    num_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[num_preceding - 1] if num_preceding else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Digit names that are also common words. They are only converted when adjacent to another digit name.
_AMBIGUOUS_DIGIT_NAMES = {
    "one",
    "null",
    "acht",
    "un",
    "sept",
    "neuf",
    "uno",
    "dos",
    "tres",
}

_DIGIT_NAME_PATTERN = "|".join(sorted(_DIGITS, key=len, reverse=True))
_DIGIT_NAME_RE = re.compile(_DIGIT_NAME_PATTERN)
_DIGIT_NAME_BEFORE_RE = re.compile(rf"(?<![^\W\d])(?:{_DIGIT_NAME_PATTERN})[ .-]$")
_DIGIT_NAME_AFTER_RE = re.compile(rf"[ .-](?:{_DIGIT_NAME_PATTERN})(?![^\W\d])")
_UPPERCASE_RE = re.compile("[A-Z]+")


def _replace_digit_names(match: re.Match) -> str:
    text, (start, end) = match.string, match.span()
    adjacent = _DIGIT_NAME_AFTER_RE.match(text, end) or _DIGIT_NAME_BEFORE_RE.search(
        text, max(0, start - 8), start
    )
    if match[0] in _AMBIGUOUS_DIGIT_NAMES and not adjacent:
        return match[0]
    return _DIGIT_NAME_RE.sub(lambda name_match: _DIGITS[name_match[0]], match[0])


def _deobfuscate_symbol(match: re.Match) -> str:
    return "@" if match[1] in ("at", "@") else "."


# A bare "at" is usually just a word, so it is only converted to @ before a domain with an obfuscated dot.
_OBFUSCATED_DOT_PATTERN = r"(?: dot | ?[\[({<] ?(?:dot|\.) ?[\])}>] ?)"

DEOBFUSCATION = (
    Transducer(UNUSUAL_CHARACTER_PATTERN, plain_form),
    Transducer(_UPPERCASE_RE, lambda match: match[0].lower()),
    Transducer(
        re.compile(rf" (at) (?=[a-z0-9.-]++{_OBFUSCATED_DOT_PATTERN}[a-z])"),
        _deobfuscate_symbol,
    ),
    Transducer(re.compile(r" ?[\[({<] ?(at|@|dot|\.) ?[\])}>] ?"), _deobfuscate_symbol),
    Transducer(
        re.compile(r"[ _](?<=[a-z0-9].)(dot|@|(?<=_)at(?=_))[ _](?=[a-z0-9])"),
        _deobfuscate_symbol,
    ),
    Transducer(
        re.compile(rf"(?<![^\W\d])(?:{_DIGIT_NAME_PATTERN})++(?![^\W\d])"),
        _replace_digit_names,
    ),
    Transducer(re.compile(r"plus(?<!\wplus) ?(?=[0-9])"), lambda _: "+"),
)
