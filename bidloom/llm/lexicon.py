"""Match a weighted lexicon against normalised text using an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

import ahocorasick

from bidloom.llm.homoglyphs import UNUSUAL_CHARACTER_PATTERN, plain_form

# Maps leetspeak digits and symbols to the letters they replace.
_SUBSTITUTES = str.maketrans("0134578@$!", "oieastbasi")
_SUBSTITUTE_RUN = re.compile(r"[0-9@$!][0-9@$!]*")
_PUNCTUATION = re.compile(r"[^\w ]")


def fold(text: str) -> str:
    """Normalise text to lowercase words separated by single spaces, replacing homoglyphs and leetspeak."""
    decoded = _SUBSTITUTE_RUN.sub(
        _decode_leetspeak, UNUSUAL_CHARACTER_PATTERN.sub(plain_form, text).lower()
    )
    return " ".join(_PUNCTUATION.sub(" ", decoded).replace("_", " ").split())


def _decode_leetspeak(match: re.Match) -> str:
    """Decode a run only if it is adjacent to a letter. A trailing "!" or "$$$" is treated as punctuation."""
    text, run = match.string, match[0]
    if text[match.end() : match.end() + 1].isalpha():
        return (
            run.translate(_SUBSTITUTES)
            if len(run) <= 2 or any(map(str.isdigit, run))
            else run
        )
    suffix = run.rstrip("!")
    if text[match.start() - 1 : match.start()].isalpha() and (
        len(suffix) <= 2 or suffix[0].isdigit()
    ):
        return suffix.translate(_SUBSTITUTES)
    return run


class LexiconMatcher:
    """Finds all terms and exception phrases in a single pass, regardless of lexicon size."""

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]) -> None:
        entries = {fold(term): weight for term, weight in weights.items()}
        entries |= dict.fromkeys(map(fold, exceptions), 0.0)
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in entries.items():
            if phrase:
                # Pad with spaces to match whole words only.
                self._automaton.add_word(f" {phrase} ", (len(phrase), weight))
        self._automaton.make_automaton()

    def weigh(self, normalised_text: str) -> tuple[float, int]:
        """Return the total match weight and word count of `fold` output, ignoring matches inside longer ones."""
        matches = (
            self._automaton.iter(f" {normalised_text} ") if len(self._automaton) else ()
        )
        total, max_end = 0.0, 0
        for _, negated_end, weight in sorted(
            (end - length, -end, weight) for end, (length, weight) in matches
        ):
            if -negated_end > max_end:
                total, max_end = total + weight, -negated_end
        return total, normalised_text.count(" ") + bool(normalised_text)
