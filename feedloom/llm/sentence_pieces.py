"""Batch encoding and decoding of documents with a SentencePiece BPE model.

The ``sentencepiece`` library is only used to load the model. Token ids come from vectorized merge rounds and
match the library's output. Models must use byte fallback and identity normalization, apart from a leading space.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedloom.errors import FeedloomError
from feedloom.llm.arrays import (
    Batches,
    binary_array,
    flatten_binary,
    slice_batches,
    sizes_to_offsets,
)
from feedloom.llm.documents import alias_extra_columns, to_working_table
from feedloom.llm.piece_merges import MergeTable
from feedloom.llm.vocabularies import read_vocabulary

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

_SLICE_BYTES = 2 << 20

# Inputs used to detect unsupported model types or normalization rules.
_PROBE_TEXTS = [
    "  Two  spaces,\ta tab\n",
    "Ｗｉｄｅ ﬁ e\u0301 \U000e0041",
    "unbelievably antidisestablishmentarian 2024",
]


def encode_documents(
    docs: DataFrame, model_path: str, *, add_end: bool = True, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, plus the ``decoded`` text if ``round_trip`` is set.

    Null and empty texts produce no tokens other than EOS. Texts are never truncated. Invalid UTF-8 bytes are
    replaced with U+FFFD. Rows are encoded independently, including duplicates, without a shuffle.
    """
    model = PieceModel.load(model_path)
    texts_df = to_working_table(docs).select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("content").alias("text")
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return texts_df.mapInArrow(
        functools.partial(_encode, model, add_end, round_trip), schema
    )


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and token ``ids`` into rows of ``doc_id`` and ``text``.

    Null arrays decode to an empty string and null ids are skipped. Out-of-vocabulary ids map to the unknown token.
    """
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<bigint>")
    df = alias_extra_columns(encoded_df, ["doc_id", "ids"]).select(
        F.col("doc_id").cast("bigint"), ids.alias("ids")
    )
    return df.mapInArrow(
        functools.partial(_decode, PieceModel.load(model_path)),
        "doc_id bigint, text string",
    )


def _encode(
    model: PieceModel, add_end: bool, round_trip: bool, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        ids = model.encode(batch["text"], add_end)
        encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        yield (
            encoded.append_column("decoded", model.decode(ids))
            if round_trip
            else encoded
        )


def _decode(model: PieceModel, batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
        )


@dataclasses.dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary stored as lookup arrays.

    ``character_ids`` is indexed by code point and holds -1 for unknown characters. ``letters`` maps the ids of
    characters found in multi-character pieces to indices into ``adjacent``, which marks pairs adjacent in any piece.
    """

    merges: MergeTable
    character_ids: np.ndarray
    byte_ids: np.ndarray
    letters: np.ndarray
    adjacent: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray
    end_id: int
    unknown_id: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file, raising ``FeedloomError`` if the model is unsupported."""
        sp = SentencePieceProcessor(model_proto=read_vocabulary(path))
        ids = range(sp.get_piece_size())
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        vocab = {
            sp.id_to_piece(id_): id_
            for id_ in ids
            if not any(check(id_) for check in special_checks)
        }
        byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        bigrams = {pair for piece in vocab for pair in itertools.pairwise(piece)}
        mergeable_chars = sorted({char for pair in bigrams for char in pair})
        if (
            not all(map(sp.is_byte, byte_ids))
            or not {SPACE_MARK, *mergeable_chars} <= vocab.keys()
        ):
            raise FeedloomError(f"{path} is not a BPE model with byte fallback")

        code_point_to_id = {
            ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1
        } | {32: vocab[SPACE_MARK]}
        character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        char_indices = np.zeros(len(ids), np.int32)
        char_indices[[vocab[char] for char in mergeable_chars]] = np.arange(
            1, len(mergeable_chars) + 1
        )
        adjacent = np.zeros((len(mergeable_chars) + 1, len(mergeable_chars) + 1), bool)
        for left, right in bigrams:
            adjacent[char_indices[vocab[left]], char_indices[vocab[right]]] = True

        surfaces = {
            id_: piece.replace(SPACE_MARK, " ").encode() for piece, id_ in vocab.items()
        }
        is_word_start = np.array(
            [surfaces.get(id_, b"").startswith(b" ") for id_ in ids]
        )
        surfaces |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        surfaces[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        model = cls(
            MergeTable.of(vocab, np.array([sp.get_score(id_) for id_ in ids])),
            character_ids,
            np.array(byte_ids, np.int32),
            char_indices,
            adjacent,
            pa.array([surfaces.get(id_, b"") for id_ in ids], pa.binary()),
            is_word_start,
            sp.eos_id(),
            sp.unk_id(),
        )
        if model.encode(pa.array(_PROBE_TEXTS), add_end=False).to_pylist() != [
            sp.encode(probe) for probe in _PROBE_TEXTS
        ]:
            raise FeedloomError(f"{path} is not a BPE model that leaves text as it is")
        return model

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Split texts into words at boundaries no piece can span, and apply BPE merges once per distinct word."""
        symbols, offsets = self._symbols(texts)
        char_indices = self.letters[symbols]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent.ravel()[
            char_indices[:-1] * len(self.adjacent) + char_indices[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = binary_array(symbols, word_offsets).dictionary_encode()
        merged = binary_array(
            *self.merges.merge(*flatten_binary(words.dictionary, np.int32))
        )
        ids, id_offsets = flatten_binary(merged.take(words.indices), np.int32)
        offsets = id_offsets[word_offsets.searchsorted(offsets)]
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Concatenate the surface forms of each list's tokens, stripping the leading space added by encoding."""
        ids, id_offsets = id_lists.flatten().to_numpy(), sizes_to_offsets(
            id_lists.value_lengths().to_numpy()
        )
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, piece_offsets = flatten_binary(self.surfaces.take(ids))
        offsets = piece_offsets[id_offsets]
        has_prefix = np.diff(offsets) > 0
        has_prefix[has_prefix] = self.opens_word[
            ids[piece_offsets.searchsorted(offsets[:-1][has_prefix], "right") - 1]
        ]
        texts = binary_array(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - sizes_to_offsets(has_prefix),
        )

        # Byte tokens may not form valid UTF-8, and bytes separated by a control token must be decoded separately.
        control_offsets = piece_offsets[:-1][
            (np.diff(piece_offsets) == 0) & (piece_offsets[:-1] < len(data))
        ]
        try:
            if not (data[control_offsets] >> 6 == 2).any():
                return texts.cast(pa.string())
        except pa.ArrowInvalid:
            pass
        rows = zip(itertools.pairwise(id_offsets), has_prefix)
        return pa.array(
            [
                self._decode_damaged(ids[start:end])[int(skip) :]
                for (start, end), skip in rows
            ],
            pa.string(),
        )

    def _decode_damaged(self, ids: np.ndarray) -> str:
        """Decode one token sequence, replacing each invalid UTF-8 byte with U+FFFD."""
        runs = (
            b"".join(run)
            for _, run in itertools.groupby(self.surfaces.take(ids).to_pylist(), bool)
        )
        return re.sub(
            "[\udc80-\udcff]",
            "\ufffd",
            "".join(run.decode(errors="surrogateescape") for run in runs),
        )

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map characters to token ids, using byte fallback for out-of-vocabulary characters."""
        texts = texts.cast(pa.string())
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = flatten_binary(prefixed_texts)
        byte_to_id = self.byte_ids.copy()
        byte_to_id[:128] = np.where(
            self.character_ids[:128] >= 0, self.character_ids[:128], byte_to_id[:128]
        )
        symbols = byte_to_id[data]

        non_ascii_offsets = np.flatnonzero(data >= 0x80)
        is_lead_byte = data[non_ascii_offsets] >= 0xC0
        code_points = np.frombuffer(
            data[non_ascii_offsets].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_ids = self.character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        symbols[non_ascii_offsets[char_ids >= 0]] = char_ids[char_ids >= 0]
        continuation_offsets = non_ascii_offsets[(char_ids >= 0) & ~is_lead_byte]
        return np.delete(
            symbols, continuation_offsets
        ), offsets - continuation_offsets.searchsorted(offsets)
