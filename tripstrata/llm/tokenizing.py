"""Token ids of a batch of texts, by a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripstrata.llm.batches import SPACE, from_utf8, utf8_bytes

# The first UTF-8 byte of every white space character outside ASCII.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_LINE_BREAK = ord("\n")
_WORDS_PER_CALL = 200
# The tokenizer never splits a word of Latin or Cyrillic letters before merging its bytes.
_PLAIN_WORD_PATTERN = (
    r"^ ?[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}\x{400}-\x{481}]+$"
)
_PLAIN_WORDS_PER_CALL = 16
# No UTF-8 text holds this byte, so no merge reaches across it.
_SEPARATOR_BYTE = 0xFF
# Byte-level vocabularies spell a visible byte as itself, and number the others from 256.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != SPACE for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
_IS_VISIBLE_ASCII = _IS_VISIBLE & (np.arange(256) < 128)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Common words turn up early, so the first ones seen are the ones to remember. Every worker holds
# them, twice while they grow, and rarer words would save it little time.
_MEMORY_BYTES = 12_000_000


class BatchEncoder:
    """Gives the ids of ``tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    Byte-level BPE never merges across the space that opens a word, or the punctuation that ends it.
    For such a tokenizer, texts are cut there and only words that have not been seen yet are encoded,
    which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._by_words = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        self._ends_word = np.isin(np.arange(256), list(b".,;:!?\n"))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._opens_word[token.content.encode()[0]] = False
            self._ends_word[list(token.content.encode())] = False
        self._known_words = pa.array([], pa.large_string())
        # The ids of a word are one binary value, which is smaller and faster to copy than a list.
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text in them."""
        data, bounds = utf8_bytes(texts)
        if not self._by_words or not len(data):
            return _encode_each(self._tokenizer, map(str, texts))
        cuts = self._cuts(data, bounds)
        words = from_utf8(data, cuts).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        id_bytes, word_bounds = utf8_bytes(ids)
        text_bounds = (
            word_bounds[np.searchsorted(cuts, bounds)] // self._id_type.itemsize
        )
        return id_bytes.view(self._id_type).astype(np.uint32), text_bounds

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Places that no token spans: around texts, before and after words, after a lone line break."""
        is_cut = np.append(self._begins_word(data), True)
        marks = 1 + np.flatnonzero(self._ends_word[data[1:-1]])
        is_cut[marks] = _IS_LETTER[data[marks - 1]]
        breaks = marks[
            (data[marks] == _LINE_BREAK) & _IS_VISIBLE_ASCII[data[marks - 1]]
        ]
        is_cut[breaks + 1] |= _IS_LETTER[data[breaks + 1]]
        is_cut[bounds] = True
        return np.flatnonzero(is_cut)

    def _look_up(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of distinct words, from memory where possible."""
        place = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        known = np.flatnonzero(place >= 0)
        new = np.delete(np.arange(len(words)), place[known])
        is_plain = pc.match_substring_regex(
            words.take(new), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain, mixed = new[is_plain], new[~is_plain]
        new = np.append(plain, mixed)
        encoded = [
            self._merge_words(words.take(plain)),
            self._encode_words(words.take(mixed)),
        ]
        new_words = words.take(new)
        new_ids = pa.concat_arrays(encoded)
        ids = pa.concat_arrays([self._known_ids.take(known), new_ids])
        if self._known_words.nbytes + self._known_ids.nbytes < _MEMORY_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.append(place[known], new)))

    def _begins_word(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == SPACE)
        begins = np.zeros(len(data), bool)
        begins[spaces] = self._opens_word[data[spaces + 1]]
        return begins

    def _merge_words(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Encode plain words with the merges alone, which spares the tokenizer its costly splitting."""
        data, bounds = utf8_bytes(words)
        spelled = (
            _BYTE_TO_UNICODE[np.insert(data, bounds[1:], _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (bounds + np.arange(len(bounds)))[:-1:_PLAIN_WORDS_PER_CALL]
        runs = (
            spelled[start:stop] for start, stop in pairwise([*starts, len(spelled)])
        )
        ids, _ = _encode_each(self._merges_only, runs)
        return self._by_word(
            ids[ids != self._tokenizer.token_to_id(chr(_SEPARATOR_BYTE))], bounds
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Encode any words, many per call."""
        data, bounds = utf8_bytes(words)
        may_follow = self._begins_word(data)[bounds[:-1]] & (np.diff(bounds) > 1)
        may_follow[::_WORDS_PER_CALL] = False
        runs = from_utf8(data, bounds[np.append(~may_follow, True)])
        return self._by_word(_encode_each(self._tokenizer, map(str, runs))[0], bounds)

    def _by_word(self, ids: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
        """Divide ids among words by the bytes that they cover."""
        bytes_before = np.append(0, np.cumsum(self._token_bytes[ids]))
        offsets = np.searchsorted(bytes_before, bounds) * self._id_type.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(self._id_type))]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _encode_each(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = array("I"), [0]
    for text in texts:
        # One text per call keeps the tokenizer on the one core that a task has.
        ids.fromlist(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        bounds.append(len(ids))
    return np.asarray(ids, np.uint32), np.array(bounds)


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    spans_a_cut = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in definition.get("added_tokens", [])
    )
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and sum(chr(_SEPARATOR_BYTE) in token for token in model["vocab"]) == 1
        and not (model.get("ignore_merges") or model.get("dropout"))
        and not spans_a_cut
    )
