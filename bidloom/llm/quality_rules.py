"""Heuristic quality filters for text, in the style of Rae et al., "Gopher" (2021)."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import compress, islice, pairwise, starmap
from operator import eq
from typing import Any

import numpy as np

_WINDOW_WORDS = 8
_WHITE_SPACE = " \t\n\v\f\r"


class Document:
    """A text with lazily computed, cached metrics: `document[words]` splits it only once."""

    def __init__(self, text: str) -> None:
        self.text = text
        self._measured = {}

    def __getitem__(self, metric: Callable[[Document], Any]) -> Any:
        if metric not in self._measured:
            self._measured[metric] = metric(self)
        return self._measured[metric]


def utf8(document: Document) -> bytes:
    """Encode the text as UTF-8."""
    return document.text.encode()


def words(document: Document) -> list[bytes]:
    """Split the text on ASCII whitespace."""
    return document[utf8].split()


def lines(document: Document) -> list[bytes]:
    """Return the non-blank lines."""
    return [line for line in document[utf8].split(b"\n") if line.strip()]


def n_words(document: Document) -> int:
    """Count the words."""
    return len(document[words])


def word_chars(document: Document) -> int:
    """Count the code points, excluding ASCII whitespace."""
    return len(document.text) - sum(map(document.text.count, _WHITE_SPACE))


def n_symbols(document: Document) -> int:
    """Count the characters that are typical of markup and spam."""
    return sum(map(document.text.count, "#*$%&|<>"))


def n_dup_lines(document: Document) -> int:
    """Count the lines that duplicate an earlier line."""
    return len(document[lines]) - len(set(document[lines]))


def n_repeat_words(document: Document) -> int:
    """Count the words covered by any repeated 8-gram, including its first occurrence."""

    def iter_ngrams() -> Iterator[tuple[bytes, ...]]:
        return zip(
            *(islice(document[words], offset, None) for offset in range(_WINDOW_WORDS))
        )

    # Prefilter by hash so that only candidate duplicates need to be stored and compared.
    _, hash_indices, hash_counts = np.unique(
        np.fromiter(map(hash, iter_ngrams()), np.int64),
        return_inverse=True,
        return_counts=True,
    )
    repeated = hash_counts[hash_indices] > 1
    if not repeated.any():
        return 0
    counts = Counter(compress(iter_ngrams(), repeated))
    repeated[repeated.copy()] = [
        counts[ngram] > 1 for ngram in compress(iter_ngrams(), repeated)
    ]
    return int(np.count_nonzero(np.convolve(repeated, np.ones(_WINDOW_WORDS))))


def too_few_words(document: Document) -> bool:
    """Return True if the document has fewer than 20 words."""
    return document[n_words] < 20


def repeated_passages(document: Document) -> bool:
    """Return True if more than 30% of the words are in repeated 8-grams."""
    return 100 * document[n_repeat_words] > 30 * document[n_words]


def repeated_lines(document: Document) -> bool:
    """Return True if more than 30% of the lines are duplicates."""
    return 100 * document[n_dup_lines] > 30 * len(document[lines])


def stuttering(document: Document) -> bool:
    """Return True if more than 30% of the words repeat the previous word."""
    return 100 * sum(starmap(eq, pairwise(document[words]))) > 30 * document[n_words]


def too_many_symbols(document: Document) -> bool:
    """Return True if the symbol-to-word ratio exceeds 0.1."""
    return 10 * document[n_symbols] > document[n_words]


def odd_word_length(document: Document) -> bool:
    """Return True if the mean word length is below 3 or above 12 characters."""
    return not 3 * document[n_words] <= document[word_chars] <= 12 * document[n_words]


def shouting(document: Document) -> bool:
    """Return True if more than 40% of the words are uppercase."""
    return 100 * sum(map(bytes.isupper, document[words])) > 40 * document[n_words]


def too_few_letters(document: Document) -> bool:
    """Return True if fewer than half of the characters in words are alphabetic."""
    return 2 * sum(map(str.isalpha, document.text)) < document[word_chars]


def too_compressible(document: Document) -> bool:
    """Return True if the text compresses to under 15% of its size, as generated lists and filler do."""
    return 100 * len(zlib.compress(document[utf8], 1)) < 15 * len(document[utf8])


STANDARD_RULES = (
    too_few_words,
    repeated_passages,
    repeated_lines,
    stuttering,
    too_many_symbols,
    odd_word_length,
    shouting,
    too_few_letters,
    too_compressible,
)
