"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of each distinct word."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedloom.llm.arrays import sizes_to_offsets

# A worker stops caching new words once its cache reaches this size.
MEMORY_BYTES = 48 << 20

_WORDS_PER_CALL = 256
_IDS_TYPE = pa.list_(pa.uint32())

# Delimits words that are encoded in one call. If any word contains it, the words are encoded individually.
_SEPARATOR = "~"

# Covers every ASCII whitespace character, between words that begin and end in letters, digits, marks and punctuation.
_PROBE_TEXT = (
    " The  quick,\tfox's\n\n12 34\r\n(año)\x0b\u0301e\x0c... ! yes; no: why?! end. "
)


class WordwiseTokenizer:
    """Caching tokenizer that returns the same ids as the library does with ``add_special_tokens=False``.

    A tokenizer that discards whitespace, never merges across it and splits off punctuation can be applied word by
    word, so most words are cache hits. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_word = _build_word_end_mask(self._tokenizer)
        self.n_ids = len(self._ends_word)
        self._separator = self._ids(_SEPARATOR)
        pretokenized_probe = " ".join(
            _detach_punctuation(pa.array(_PROBE_TEXT.split())).to_pylist()
        )
        wordwise_ids = [
            token_id
            for word in pretokenized_probe.split()
            for token_id in self._ids(word)
        ]
        self._wordwise = (
            self._ids(_PROBE_TEXT) == wordwise_ids and len(self._separator) == 1
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, along with the offsets of the text boundaries."""
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._wordwise:
            ids = _encode_by_word(
                texts.cast(pa.string()),
                lambda words: _encode_by_word(_detach_punctuation(words), self._recall),
            )
        else:
            ids = pa.array([self._ids(text) for text in texts.to_pylist()], _IDS_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_plain = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        plain_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_plain, ~is_plain)
        )
        misses = np.append(plain_misses, other_misses)
        new_words, cache_indices[misses] = words.take(misses), len(
            self._words
        ) + np.arange(len(misses))
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                *map(self._encode_plain_words, _batch_words(words.take(plain_misses))),
                *map(self._encode_words, _batch_words(words.take(other_misses))),
            ]
        )
        if self._words.nbytes + new_words.nbytes + word_ids.nbytes <= MEMORY_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_plain_words(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words without a separator, splitting on end-of-word tokens.

        Each word yields at least one such token, so the boundaries are unambiguous when the counts match.
        """
        ids = np.array(self._ids(" ".join(words)), np.uint32)
        ends = np.flatnonzero(self._ends_word[ids])
        if len(ends) != len(words):
            return self._encode_words(words)
        return pa.ListArray.from_arrays(np.append(0, ends + 1).astype(np.int32), ids)

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids = np.array(
            self._ids(f" {_SEPARATOR} ".join(itertools.chain(words, [""]))), np.uint32
        )
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(words):
            return pa.array([self._ids(word) for word in words], _IDS_TYPE)
        offsets = sizes_to_offsets(np.diff(ends, prepend=-1) - 1)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), np.delete(ids, ends))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of end-of-word token ids. It is all false unless every byte has an end-of-word token."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return is_word_end


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Encode the distinct words of ``texts``, then concatenate their token ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _detach_punctuation(words: pa.Array) -> pa.Array:
    """Insert a space before trailing punctuation, but only after an ASCII letter, where it is normalisation-safe."""
    return pc.replace_substring_regex(words, r"([A-Za-z])([.,;:!?]+)$", r"\1 \2")


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    return (
        words[start : start + _WORDS_PER_CALL].to_pylist()
        for start in range(0, len(words), _WORDS_PER_CALL)
    )
