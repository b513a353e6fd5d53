"""Hierarchical multi-length packing of documents into training sequences (Yao et al., 2025).

Each document chunk is routed to the shortest context length that fits it. Each tier is packed
separately, longest first, and its gaps are filled from the shorter tiers. Short documents thus end
up in short sequences, where attention is cheap, and sequences of similar cost share a training step.
"""

import os
import zlib
from collections.abc import Iterator, Sequence
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from punctual.llm.arrays import list_offsets, parent_indices, ranges, split_text_batches
from punctual.llm.frames import sanitize_text, with_exclusive_prefix_sum
from punctual.llm.tokenizing import select_encoder_class
from punctual.operators.planning import repartition_small_input
from punctual.scratch import stage

CONTEXT_LENGTHS = (512, 1024, 2048, 4096)

_CHUNK_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "context", "step_id", "worker")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    context_lengths: Sequence[int] = CONTEXT_LENGTHS,
    workers: int = 8,
    with_ids: bool = False,
    pieces_per_pool: int = 8192,
) -> DataFrame:
    """Return one row per document chunk with its placement in a training sequence.

    Each document is tokenized, terminated with `eos_id`, and split only if it exceeds the maximum
    context length. A chunk has `doc_id`, `start`, `length`, `doc_tokens`, `ids_crc32` (a checksum
    of its ids as little-endian 32-bit integers), and `ids` if `with_ids` is set. It starts at
    `offset` in `sequence_id`, which holds `context` tokens. Only maximum-length sequences can need
    padding. Within a `step_id`, each of the `workers` gets one maximum context length of tokens
    and a roughly equal attention cost.

    Chunks are distributed by hash into independently packed pools of at most `pieces_per_pool`.
    Null or empty text yields only the EOS token. Duplicate rows and rows with null ids are packed
    as separate documents. Columns other than `doc_id` and `text` are ignored.
    """
    context_lengths = sorted(context_lengths)
    chunks = stage(
        chunk_documents(docs, tokenizer_file, eos_id, context_lengths[-1], with_ids),
        "pieces",
    )
    n_pools = max(ceil(chunks.count() / pieces_per_pool), 1)
    shuffle_key = xxhash64("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    indexed = with_exclusive_prefix_sum(
        chunks.withColumn("lot", shuffle_key), ["lot"], lit(1)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("total_before")
        sequence, offset, context, step, worker = pack_chunks(
            pool["length"].to_numpy(), context_lengths, workers
        )
        id_offset = pool["pool"][0].as_py() * pieces_per_pool
        placements = id_offset + sequence, offset, context, id_offset + step, worker
        packed = pool.drop_columns(["lot", "total_before", "pool"])
        for name, values in zip(_PLACEMENT_COLUMNS, placements):
            packed = packed.append_column(name, pa.array(values, pa.int64()))
        return packed

    schema = chunks.withColumns(dict.fromkeys(_PLACEMENT_COLUMNS, col("length"))).schema
    pooled = indexed.withColumn("pool", col("total_before") % n_pools)
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(chunks: DataFrame, pad_id: int) -> DataFrame:
    """Return padded `ids` and `piece_lengths` per sequence. Requires chunks packed `with_ids`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    padding = array_repeat(lit(pad_id), (col("context") - F.sum("length")).cast("int"))
    return chunks.groupBy("sequence_id", "context", "step_id", "worker").agg(
        concat(flatten(sorted_chunks["ids"]), padding).alias("ids"),
        sorted_chunks["length"].alias("piece_lengths"),
    )


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int, with_ids: bool
) -> DataFrame:
    """Tokenize each document and split it into chunks of `max_length` tokens plus any remainder."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_class = select_encoder_class(tokenizer_json)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so a tokenizer thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder_class(tokenizer_json)
        for batch in split_text_batches(batches):
            ids, token_counts = encoder.encode(batch["text"])
            ids, token_counts = (
                np.insert(ids, np.cumsum(token_counts), eos_id),
                token_counts + 1,
            )
            chunk_counts = (token_counts + max_length - 1) // max_length
            doc_idx = parent_indices(chunk_counts)
            starts = ranges(0, chunk_counts) * max_length
            lengths = np.minimum(token_counts[doc_idx] - starts, max_length)
            offsets = list_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])
                ],
                "doc_tokens": token_counts[doc_idx],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets.astype("int32"), ids.astype("int32")
                )
            yield pa.record_batch(columns)

    texts = repartition_small_input(
        docs.select("doc_id", sanitize_text().alias("text"))
    )
    schema = f"doc_id {texts.dtypes[0][1]}, {_CHUNK_SCHEMA}" + (
        ", ids array<int>" if with_ids else ""
    )
    return texts.mapInArrow(tokenize_and_chunk, schema)


def pack_chunks(
    lengths: np.ndarray, context_lengths: Sequence[int], workers: int
) -> np.ndarray:
    """Bin-pack chunks and return a (5, n) array of sequence, offset, context, step and worker."""
    max_context = context_lengths[-1]
    unpacked = _UnpackedChunks(lengths, range(len(lengths)), max_context)
    tiers, leftover_chunks = {}, []
    for shorter_context, context in reversed(
        list(zip([0, *context_lengths], context_lengths))
    ):
        tiers[context] = []
        while unpacked.longest(context) > shorter_context:
            chunks = unpacked.fill(context)
            if context == max_context or lengths[chunks].sum() == context:
                tiers[context].append(chunks)
            else:
                leftover_chunks += chunks
    # Repack chunks from underfilled short sequences into maximum-length ones to reduce padding.
    unpacked = _UnpackedChunks(lengths, leftover_chunks, max_context)
    while unpacked.longest(max_context):
        tiers[max_context].append(unpacked.fill(max_context))

    placements = np.zeros((len(_PLACEMENT_COLUMNS), len(lengths)), np.int64)
    sequence_id = first_step = 0
    for context, sequences in tiers.items():
        sequences_per_step = workers * (max_context // context)
        sequences.sort(key=lambda chunks: -np.square(lengths[chunks]).sum())
        for rank, chunks in enumerate(sequences):
            # Attention cost decreases with rank, so assign in snake order to balance the workers.
            step, rank_in_step = divmod(rank, sequences_per_step)
            round_idx, slot = divmod(rank_in_step, workers)
            worker = workers - 1 - slot if round_idx % 2 else slot
            placements[:, chunks] = [
                [sequence_id],
                [0],
                [context],
                [first_step + step],
                [worker],
            ]
            placements[1, chunks] = list_offsets(lengths[chunks])[:-1]
            sequence_id += 1
        first_step += ceil(len(sequences) / sequences_per_step)
    return placements


class _UnpackedChunks:
    """Chunks not yet assigned to a sequence, indexed by length."""

    def __init__(self, lengths: np.ndarray, chunks: Sequence[int], max_length: int):
        self._counts = np.zeros(max_length + 1, np.int32)
        self._by_length = [[] for _ in self._counts]
        for chunk in chunks:
            self._counts[lengths[chunk]] += 1
            self._by_length[lengths[chunk]].append(chunk)

    def longest(self, limit: int) -> int:
        """Return the largest available chunk length up to `limit`, or 0 if there is none."""
        available_lengths = np.flatnonzero(self._counts[: limit + 1])
        return int(available_lengths[-1]) if len(available_lengths) else 0

    def fill(self, capacity: int) -> list[int]:
        """Pop one sequence's chunks by best fit, preferring one or two that complete it exactly."""
        chunks = []
        while length := self.longest(capacity):
            if chunks and length < capacity:
                length = self._longer_of_pair(capacity) or length
            self._counts[length] -= 1
            chunks.append(self._by_length[length].pop())
            capacity -= length
        return chunks

    def _longer_of_pair(self, capacity: int) -> int:
        """Return the longer of two available lengths that sum to `capacity`, or 0 if none do.

        Prefers the most frequent pair, saving rare lengths to fill other gaps.
        """
        counts = self._counts[: capacity + 1]
        pair_counts = np.minimum(counts, counts[::-1])
        if capacity % 2 == 0:
            pair_counts[capacity // 2] //= 2
        return capacity - int(pair_counts.argmax()) if pair_counts.any() else 0
