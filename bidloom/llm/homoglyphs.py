"""Mappings for normalising Unicode homoglyphs to ASCII and removing invisible characters."""

from __future__ import annotations

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs, keyed by the ASCII character they resemble.
_HOMOGLYPHS = {
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "a": "аαɑ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "е",
    "g": "ɡ",
    "h": "һ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "х",
    "y": "у",
    "-": "‐‑‒–−",
    ".": "。·",
}
_INVISIBLE_CHARACTERS = (
    "\N{SOFT HYPHEN}",
    "\N{ZERO WIDTH SPACE}",
    "\N{ZERO WIDTH NON-JOINER}",
    "\N{ZERO WIDTH JOINER}",
    "\N{LEFT-TO-RIGHT MARK}",
    "\N{RIGHT-TO-LEFT MARK}",
    "\N{WORD JOINER}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
)


def _styled_characters() -> dict[str, str]:
    """Map full-width, circled and mathematical forms, ligatures, and digits from other scripts to ASCII."""
    mapping = {}
    for character in map(chr, range(0x80, 0x20000)):
        normalised = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if normalised.isascii() and (len(normalised) == 1 or normalised.isalpha()):
            mapping[character] = normalised
    return mapping


CANONICAL_FORMS = {
    **_styled_characters(),
    **{
        variant: canonical
        for canonical, variants in _HOMOGLYPHS.items()
        for variant in variants
    },
    **dict.fromkeys(_INVISIBLE_CHARACTERS, ""),
}

# Matches anything but ASCII and Latin-1 letters. Accented letters occur in ordinary words, so they are kept.
UNUSUAL_CHARACTER_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\xff]")


def plain_form(match: re.Match) -> str:
    """Return the canonical form of an `UNUSUAL_CHARACTER_PATTERN` match, or the character itself if unmapped."""
    return CANONICAL_FORMS.get(match[0], match[0])
