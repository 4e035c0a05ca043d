"""Encode a task's texts as token ids using a byte-level tokenizer."""

from __future__ import annotations

import json
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from bidloom.llm.buffers import from_buffer, to_buffer

_MAX_CACHE_BYTES = 64 * 2**20
_ENTRY_OVERHEAD_BYTES = 128
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x180)])))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")

# Byte classes. Classes at or above `_VISIBLE` are guaranteed not to be whitespace.
_UNKNOWN, _SPACE, _LINE_FEED, _VISIBLE, _MARK, _LETTER = range(6)
_BYTE_CLASSES = np.full(256, _UNKNOWN, np.uint8)
_BYTE_CLASSES[list(b" \n")] = _SPACE, _LINE_FEED
_BYTE_CLASSES[0x21:0x7F] = _VISIBLE
_BYTE_CLASSES[list(b".,;:!?")] = _MARK
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_TWO_BYTE_LETTERS = [
    int.from_bytes(letter.encode()) for letter in _LETTERS if not letter.isascii()
]


class ByteLevelEncoder:
    """Caching encoder that produces the same ids as the tokenizer, without adding special tokens.

    Texts are split at pre-tokenization boundaries, and each distinct chunk is encoded once and cached.
    If those boundaries can't be guaranteed for the tokenizer, each text is encoded as a single chunk.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known, self._known_bytes = {}, 0
        self._may_cut = _supports_chunked_encoding(tokenizer)
        if self._may_cut:
            pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
            self._model_letters = {
                ord(letter): pre_tokenize(letter)[0][0] for letter in f" {_LETTERS}"
            }
            self._tokenize = tokenizer.model.tokenize
            if isinstance(tokenizer.model, BPE):
                # Only cache misses reach the model, so its own cache would waste memory.
                tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _find_split_points(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_buffer(data, chunk_offsets).dictionary_encode()
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            ids or self._learn(chunk)
            for chunk, ids in zip(distinct, map(self._known.get, distinct))
        ]
        ids, token_offsets = to_buffer(
            pa.array(encoded, pa.large_binary()).take(chunks.indices), np.uint32
        )
        return ids, token_offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _learn(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if self._may_cut and _PLAIN_WORD_PATTERN.fullmatch(text):
            ids = [
                token.id
                for token in self._tokenize(text.translate(self._model_letters))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._known[chunk] = packed = array("I", ids).tobytes()
        self._known_bytes += len(chunk) + len(packed) + _ENTRY_OVERHEAD_BYTES
        return packed


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of adjacent byte pairs that the byte-level regex splits regardless of context."""
    classes = _BYTE_CLASSES[data]
    lead_offsets = np.flatnonzero(data[:-1] >= 0xC0)
    letter_offsets = lead_offsets[
        np.isin(
            data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1],
            _TWO_BYTE_LETTERS,
        )
    ]
    classes[letter_offsets] = classes[letter_offsets + 1] = _LETTER
    left, right = classes[:-1], classes[1:]
    is_boundary = (left >= _VISIBLE) & ((right == _SPACE) | (right == _LINE_FEED))
    is_boundary |= (left == _LETTER) & (right == _MARK)
    is_boundary[1:] |= (
        is_boundary[:-1] & (left[1:] == _LINE_FEED) & (right[1:] == _LETTER)
    )
    return is_boundary


def _supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether texts are split only by the byte-level regex and no added token can span chunks."""
    if tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return False
    settings = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return expected.items() <= settings.items() and not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or token.content.isalpha()
        or re.search(r"\s", token.content)
        or _find_split_points(np.frombuffer(token.content.encode(), np.uint8)).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
