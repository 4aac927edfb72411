"""Pack documents into fixed-length token sequences with a configurable mixture of sources.

Documents are tokenized once and placed in one queue per source. Deficit round-robin then fills each sequence
from the heads of the queues. A document split at the end of its queue's turn continues in the next sequence.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import (
    Batches,
    binary_array,
    repeat_indices,
    flatten_binary,
    slice_batches,
    sizes_to_offsets,
)
from feedloom.llm.documents import KEY, key_to_doc_id, to_working_table
from feedloom.llm.queues import interleave, assign_queue_offsets
from feedloom.llm.round_robin import WeightedRoundRobin
from feedloom.llm.token_ids import WordwiseTokenizer
from feedloom.llm.vocabularies import read_vocabulary
from feedloom.scratch import materialize_as_table

SEQUENCE_TOKENS = 2048

# Sources below this fraction of all tokens share one queue, to avoid splitting their documents into tiny pieces.
# That queue interleaves whole documents according to each source's deficit.
MIN_SOURCE_SHARE = 1 / 128

_TEXT_SLICE_BYTES = 6 << 20
_TOKEN_SLICE_BYTES = 4 << 20
_PIECES_SCHEMA = (
    "doc bigint, source string, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    mixture: Mapping[str, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    least_share: float = MIN_SOURCE_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill sequences exactly.

    Each piece has ``doc_id``, ``source``, ``doc_tokens``, ``start`` (within the document), ``length``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian unsigned 32-bit integers). Each
    token belongs to exactly one piece, and only the last sequence can be incomplete.

    ``mixture`` maps sources to their target fraction of each sequence. Unlisted sources split the remainder in
    proportion to size, so by default each sequence matches the corpus distribution. No tokens are repeated or
    dropped: once a source is exhausted, the others take over its share. ``seed`` controls the document shuffle
    within each source, and the result is independent of input partitioning.

    Sources below ``least_share`` of all tokens get one combined share of each sequence, unless listed in
    ``mixture``. Within it, each source tracks its own share as closely as whole documents allow.

    Null or empty text produces only ``end_id``. Long texts span as many sequences as needed. Null sources are
    grouped with the small sources. Duplicate rows are packed separately.
    """
    mixture = dict(mixture or {})
    if (
        min(mixture.values(), default=0) < 0
        or sum(mixture.values()) > 1 + 1e-9
        or least_share <= 0
    ):
        raise ValueError(
            "the parts of a mixture lie between 0 and 1 together, and least_share is positive"
        )
    definition = read_vocabulary(tokenizer_path).decode()
    id_type = np.dtype(
        "<u2"
        if max(WordwiseTokenizer(definition).n_ids, end_id + 1) <= 1 << 16
        else "<u4"
    )
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    tokenize = functools.partial(_tokenize, shared, end_id, id_type)
    texts = to_working_table(docs).select(
        *KEY, F.col("source").cast("string"), F.make_valid_utf8("content").alias("text")
    )
    schema = "doc bigint, variant bigint, source string, n_tokens bigint, ids binary"
    tokens = materialize_as_table(
        texts.mapInArrow(tokenize, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    sources, sizes = _plan_source_queues(tokens, list(mixture), least_share)
    schedule = WeightedRoundRobin.plan(
        sizes, _compute_queue_weights(sources, sizes, mixture), sequence_tokens
    )
    source_pos = F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    queued = tokens.withColumn(
        "queue",
        F.when(source_pos > 0, source_pos - 1).otherwise(len(sources)).cast("int"),
    )
    shares = [size / max(1, sum(sizes[:-1])) for size in [*sizes[:-1], 0]]
    has_dedicated_queue = F.col("queue") < len(sources)
    with_offsets = assign_queue_offsets(
        queued.filter(has_dedicated_queue).drop("row"),
        "queue",
        shares,
        F.col("n_tokens"),
        "position",
        seed,
    )
    if sizes[-1]:
        shared_queue = interleave(
            queued.filter(~has_dedicated_queue),
            "row",
            "source",
            "n_tokens",
            "position",
            seed,
        )
        with_offsets = with_offsets.unionByName(shared_queue.drop("row"))
    pieces = with_offsets.mapInArrow(
        functools.partial(_split_batches_into_pieces, schedule, id_type), _PIECES_SCHEMA
    )
    return pieces.withColumn("doc", key_to_doc_id(F.col("doc"))).withColumnRenamed(
        "doc", "doc_id"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with padded ``ids``, ``n_tokens`` and ``pieces`` metadata."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "source", "ids"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            "n_tokens",
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _tokenize(
    shared: Broadcast, end_id: int, id_type: np.dtype, batches: Batches
) -> Batches:
    # Workers reuse broadcast values across tasks, so storing the tokenizer there preserves its word cache.
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = WordwiseTokenizer(shared.value["definition"])
    for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
        ids, offsets = shared.value["tokenizer"].encode(batch["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        metadata = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )
        yield metadata.append_column("ids", binary_array(ids, offsets))


def _plan_source_queues(
    tokens: DataFrame, mixture_sources: list[str], least_share: float
) -> tuple[list[str], list[int]]:
    """Return the sources that get a dedicated queue and the token count of each queue, with the shared queue last.

    At most ``1 / least_share`` sources qualify in addition to ``mixture_sources``.
    """
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    sizes = (
        tokens.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("size"))
    )
    dedicated = sizes.filter(
        (F.col("size") >= least_share * total) | F.col("source").isin(mixture_sources)
    ).collect()
    dedicated.sort(key=lambda row: (row.size, row.source))
    return [row.source for row in dedicated], [
        *(row.size for row in dedicated),
        total - sum(row.size for row in dedicated),
    ]


def _compute_queue_weights(
    sources: list[str], sizes: list[int], mixture: Mapping[str, float]
) -> list[Fraction]:
    queues = list(zip([*sources, None], sizes))
    remaining_share = Fraction(max(0.0, round(1 - sum(mixture.values()), 9)))
    unlisted_tokens = max(
        1, sum(size for source, size in queues if source not in mixture)
    )
    return [
        (
            Fraction(mixture[source])
            if source in mixture
            else remaining_share * size / unlisted_tokens
        )
        for source, size in queues
    ]


def _split_batches_into_pieces(
    schedule: WeightedRoundRobin, id_type: np.dtype, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "ids", _TOKEN_SLICE_BYTES):
        for queue in pc.unique(batch["queue"]).to_pylist():
            yield _split_queue_documents(
                batch.filter(pc.equal(batch["queue"], queue)), schedule, queue, id_type
            )


def _split_queue_documents(
    docs: pa.RecordBatch, schedule: WeightedRoundRobin, queue: int, id_type: np.dtype
) -> pa.RecordBatch:
    """Split one queue's documents into pieces at its round-robin turn boundaries."""
    position = docs["position"].to_numpy()
    size = docs["n_tokens"].to_numpy()
    first_window = schedule.window_of(queue, position)
    n_windows = schedule.window_of(queue, position + size - 1) - first_window + 1
    doc_idx, step = repeat_indices(np.minimum(n_windows, size))
    window = first_window[doc_idx] + step
    # A queue that averages less than one token per round skips windows, so look up each token's window individually.
    is_sparse = (n_windows > size)[doc_idx]
    window[is_sparse] = schedule.window_of(queue, (position[doc_idx] + step)[is_sparse])

    turn_begin, preceding_begin = schedule.sent_before(queue, window)
    turn_end, preceding_end = schedule.sent_before(queue, window + 1)
    begin = np.maximum(turn_begin, position[doc_idx])
    end = np.minimum(turn_end, (position + size)[doc_idx])
    offset = preceding_end - preceding_begin + begin - turn_begin
    is_valid = (end > begin) & ((step == 0) | (window != np.roll(window, 1)))
    doc_idx = doc_idx[is_valid]
    length = (end - begin)[is_valid]
    return pa.record_batch(
        {
            "doc": docs["doc"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": begin[is_valid] - position[doc_idx],
            "length": length,
            "doc_tokens": size[doc_idx],
            "sequence_id": window[is_valid],
            "offset": offset[is_valid],
            "ids": binary_array(
                flatten_binary(docs["ids"], id_type)[0].astype("<u4"),
                sizes_to_offsets(length),
            ),
        }
    )
