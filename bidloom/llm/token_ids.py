"""Token ids from a `tokenizers` file, for the texts of one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bidloom.llm.batches import split_words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 16 * 2**20
# An ordinary word is some of these letters, and maybe some of these marks after them.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '!"#$%&)*,.:;?'
_PROBE_TEXTS = [" Élan,\n\t\r\v\f ONE. a; straße: c?! don't 12 ", f"word{_PUNCTUATION}"]


class Encoder:
    """Gives the same ids as the tokenizer itself, without special tokens added.

    If the tokenizer ignores case and spacing, a word's ids don't depend on its neighbours. Each
    distinct word is then encoded once and remembered, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._forget()
        self._encode = self._encode_whole
        if tokenizer.normalizer and tokenizer.pre_tokenizer:
            prepare = tokenizer.normalizer.normalize_str
            split = tokenizer.pre_tokenizer.pre_tokenize_str
            self._model_letters = {
                ord(letter): split(prepare(letter))[0][0] for letter in _LETTERS
            }
            added = [
                f"a{token} {token}."
                for token in tokenizer.get_added_tokens_decoder().values()
            ]
            probe = pa.array(_PROBE_TEXTS + added)
            if self._encode_by_word(probe) == self._encode_whole(probe):
                self._encode = self._encode_by_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds between the texts."""
        lists = self._encode(texts.cast(pa.string()))
        return lists.values.to_numpy(), lists.offsets.to_numpy()

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.distinct)
        ).dictionary_encode()
        pairs = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        of_words = _gather_and_concat(
            self._recall(parts.dictionary), pairs, np.arange(0, len(pairs) + 1, 2)
        )
        return _gather_and_concat(of_words, words.codes, words.bounds)

    def _recall(self, parts: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        places = (
            pc.index_in(parts, value_set=self._known).fill_null(-1).to_numpy().copy()
        )
        is_letters = pc.equal(pc.utf8_ltrim(parts, _LETTERS), "").to_numpy(
            zero_copy_only=False
        )
        plain, mixed = (
            np.flatnonzero((places < 0) & kind) for kind in (is_letters, ~is_letters)
        )
        new = np.append(plain, mixed)
        places[new] = len(self._known) + np.arange(len(new))
        encoded = [
            self._encode_letters(parts.take(plain)),
            self._encode_whole(parts.take(mixed)),
        ]
        self._known = pa.concat_arrays([self._known, parts.take(new)])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(places)

    def _encode_letters(self, stems: pa.Array) -> pa.ListArray:
        """Plain letters go straight to the model, since normalising and splitting is most of the work."""
        tokenize = self._tokenizer.model.tokenize
        ids, bounds = [], [0]
        for stem in stems.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(stem.translate(self._model_letters))]
            bounds.append(len(ids))
        return pa.ListArray.from_arrays(bounds, pa.array(ids, pa.uint32()))

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Cut "Word," into "word" and ",", which leaves fewer distinct parts. Odd words stay whole."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    endings = pc.utf8_ltrim(words, _LETTERS)
    is_ordinary = pc.equal(pc.ascii_rtrim(endings, _PUNCTUATION), "")
    return [
        pc.if_else(is_ordinary, pc.utf8_lower(stems), words),
        pc.if_else(is_ordinary, endings, ""),
    ]


def _gather_and_concat(
    lists: pa.ListArray, codes: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """For each stretch of `codes` between two bounds, the lists with those numbers in a row."""
    taken = lists.take(codes)
    return pa.ListArray.from_arrays(taken.offsets.take(bounds), taken.values)
