"""Remove all long repeated substrings from a corpus using prefix-free parsing.

Most of a corpus-wide suffix array would only confirm that substrings are unique. The parse does
that at a thirtieth of the size, so suffixes are sorted only in the ambiguous cases:

1. Dictionary phrases are counted by fingerprint. A substring containing a unique phrase is unique.
   If a phrase recurs with the same *context* (the bytes of all its substrings), they all repeat.
2. If a phrase recurs in different contexts, as at repeat boundaries, one excerpt per context is
   shuffled to the phrase's bucket, where dictionary and parse suffix arrays find exact matches.
3. A phrase with very many contexts, as at boilerplate boundaries, would skew its bucket. Each of
   its substrings is counted by its own 128-bit fingerprint instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    substring,
)
from xxhash import xxh3_128_digest

from punctual.llm.arrays import (
    slice_by_size,
    list_offsets,
    ranges,
    is_run_start,
    split_text_batches,
)
from punctual.llm.frames import hash_text
from punctual.llm.parcels import PACKED_RECORDS_SCHEMA, unpack_records, pack_records
from punctual.llm.prefix_free import (
    MIN_REPEAT_LENGTH,
    Parse,
    max_trigger_gap,
    find_repeated_strings,
)
from punctual.operators.planning import join_skewed, repartition_small_input

_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_STRING_BATCH_SIZE = 100_000

# Bit flags for the state of a phrase's substrings. If none is set, all of them are unique.
_REPEATED, _TO_SORT, _TO_COUNT = np.uint8([1, 2, 4])

_KEY_DTYPE = np.dtype("V12")
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("phrase", "u8"),
        ("context", "u8"),
        ("key", _KEY_DTYPE),
        ("no", "i4"),
        ("state", "u1"),
    ]
)
_STATE_RUN_DTYPE = np.dtype(
    [("key", _KEY_DTYPE), ("no", "i4"), ("count", "i4"), ("state", "u1")]
)
_SPAN_DTYPE = np.dtype([("key", _KEY_DTYPE), ("start", "i4"), ("end", "i4")])
_STRING_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("key", _KEY_DTYPE), ("start", "i4")]
)


def remove_repeats(
    docs: DataFrame, length: int = 200, max_contexts: int = 2048
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` spans and concatenated `kept` bytes.

    Text is processed as UTF-8 bytes, with null treated as empty. A byte is removed if it is part of
    a substring of `length` bytes that also occurs elsewhere in the input, including in the same
    text or overlapping itself. All occurrences are removed, and a span may split a character.
    `removed` holds the `start` and exclusive `end` of each maximal span. Duplicate rows count as
    repeats, ids may be null, and other columns are ignored. `max_contexts` bounds task memory and
    does not affect the result.
    """
    if length < MIN_REPEAT_LENGTH:
        raise ValueError(f"length must be at least {MIN_REPEAT_LENGTH}")
    text = coalesce(col("text").cast("binary"), lit(b""))
    id_and_text = concat(concat_ws("", "doc_id", lit(":")).cast("binary"), text)
    key = substring(hash_text(id_and_text), 1, _KEY_DTYPE.itemsize)
    texts = docs.select("doc_id", key.alias("key"), text.alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search = _RepeatSearch(
        length, max_contexts, max(n_partitions, n_bytes // _TEXT_BYTES_PER_BUCKET)
    )

    phrase_states = (
        repartition_small_input(texts.drop("doc_id"))
        .mapInArrow(search.list_phrases, PACKED_RECORDS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda packed: search.judge(packed),
            "key binary, no int, count int, state int",
        )
        .groupBy("key")
        .agg(expr("collect_set(struct(no, count, state)) AS verdicts"))
    )
    # Both joins use the same columns of `texts` so that Spark reuses the shuffle.
    spans = (
        join_skewed(texts, phrase_states, ["key"])
        .mapInArrow(search.cut_excerpts, PACKED_RECORDS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda packed: search.match(packed), "key binary, start int, end int"
        )
        .unionByName(_find_duplicate_row_spans(texts, length))
        .groupBy("key")
        .agg(expr("collect_set(struct(start, end)) AS spans"))
    )
    return _remove_spans(
        join_skewed(texts, _merge_overlapping_spans(spans), ["key"], "left")
    )


def _find_duplicate_row_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return a span covering the whole text for each duplicate key.

    The search extracts excerpts from one row per key, so it cannot detect these duplicates itself.
    """
    return (
        texts.groupBy("key", F.length("text").alias("end"))
        .count()
        .filter(f"count > 1 AND end >= {length}")
        .selectExpr("key", "0 AS start", "end")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        "key", "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
    ).selectExpr(
        "key",
        "filter(starts, (start, at) -> at = 0 OR start > get(ends, at - 1)) AS start",
        "filter(ends, (end, at) -> at = size(ends) - 1 OR end < get(starts, at + 1)) AS end",
    )


def _remove_spans(texts: DataFrame) -> DataFrame:
    segments_expr = """zip_with(array(0) || end, start || array(length(bytes)),
        (from, to) -> string(substring(bytes, from + 1, to - from)))"""
    # Bind the text to a lambda variable so it is copied from the row once, not once per span.
    kept_expr = (
        f"transform(array(text), bytes -> binary(array_join({segments_expr}, '')))[0]"
    )
    return texts.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "nvl(arrays_zip(start, end), array()) AS removed",
        f"if(start IS NULL, text, {kept_expr}) AS kept",
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """The four executor-side steps of the repeat search, in execution order."""

    length: int
    max_contexts: int
    buckets: int

    def list_phrases(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one occurrence per phrase and context for counting; classify the rest locally."""
        for batch in split_text_batches(batches):
            parse = Parse.of(batch["text"], self.length)
            key = _extract_keys(batch)[parse.text]
            phrase_idx = np.arange(len(key)) - parse.first_phrases[parse.text]
            context_end = np.minimum(parse.start + self.length, parse.text_end)
            phrase = parse.fingerprints(parse.start, parse.end)
            context = parse.fingerprints(parse.earliest, context_end)
            summary = _OccurrenceSummary(phrase, context)
            # Flag a phrase as skewed before the shuffle if it has many contexts in a single batch.
            is_skewed = (
                summary.per_phrase(summary.leads_context) ** 2 > self.max_contexts
            )
            state = _REPEATED * summary.repeats | _TO_COUNT * (
                is_skewed & summary.leads_context
            )
            to_emit = np.where(is_skewed, summary.leads_phrase, summary.leads_context)
            fields = {
                "phrase": phrase,
                "context": context,
                "key": key,
                "no": phrase_idx,
                "state": state,
            }
            yield pack_records(
                "use",
                _OCCURRENCE_DTYPE,
                phrase[to_emit] % self.buckets,
                **_take_rows(fields, to_emit),
            )

            run_starts = np.flatnonzero(is_run_start(parse.text, state, to_emit))
            run_lengths = np.diff(run_starts, append=len(to_emit))[~to_emit[run_starts]]
            run_starts = run_starts[~to_emit[run_starts]]
            bucket = parse.text[run_starts] % self.buckets
            yield pack_records(
                "verdict",
                _STATE_RUN_DTYPE,
                bucket,
                count=run_lengths,
                **_take_rows(fields, run_starts),
            )

    def judge(self, packed: pa.Table) -> pa.Table:
        """Return the `state` of each run of `count` phrases from index `no`, omitting unique ones."""
        occurrences = unpack_records(packed, "use", _OCCURRENCE_DTYPE)
        summary = _OccurrenceSummary(occurrences["phrase"], occurrences["context"])
        is_repeated = summary.repeats | (occurrences["state"] & _REPEATED > 0)
        n_contexts = summary.per_phrase(summary.leads_context)
        is_skewed = summary.per_phrase(occurrences["state"] & _TO_COUNT) > 0
        is_ambiguous = (n_contexts > 1) & (summary.per_phrase(~is_repeated) > 0)
        action = np.where(
            is_skewed | (n_contexts > self.max_contexts),
            _TO_COUNT,
            _TO_SORT * is_ambiguous,
        )
        state = _REPEATED * is_repeated | action * summary.leads_context
        occurrences = occurrences[state > 0]
        state_runs = unpack_records(packed, "verdict", _STATE_RUN_DTYPE)
        return _to_arrow_table(
            np.concatenate([occurrences["key"], state_runs["key"]]),
            no=np.concatenate([occurrences["no"], state_runs["no"]]),
            count=np.concatenate(
                [np.ones_like(occurrences["no"]), state_runs["count"]]
            ),
            state=np.concatenate([state[state > 0], state_runs["state"]]),
        )

    def cut_excerpts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Convert phrase states into spans to remove, excerpts to sort and substrings to count."""
        for batch in split_text_batches(batches):
            batch = batch.take(np.unique(_extract_keys(batch), return_index=True)[1])
            parse = Parse.of(batch["text"], self.length)
            keys = _extract_keys(batch)
            state = _decode_phrase_states(parse, batch["verdicts"])

            # A substring that extends to the end of a unique phrase is also unique.
            stop = np.where(state == 0, parse.end - 1, parse.text_end)
            latest = np.minimum(
                parse.start, np.minimum.accumulate(stop[::-1])[::-1] - self.length
            )
            state[latest < parse.earliest] = 0

            is_repeated = state & _REPEATED > 0
            spans = (
                parse.text[is_repeated],
                parse.earliest[is_repeated],
                latest[is_repeated],
            )
            yield self._wrap_spans(parse, keys, *spans)
            to_sort = np.flatnonzero(state & _TO_SORT)
            to_count = np.flatnonzero(state & _TO_COUNT)
            yield self._wrap_excerpts(parse, keys, to_sort, latest[to_sort])
            n_strings = latest[to_count] - parse.earliest[to_count] + 1
            for chunk in slice_by_size(n_strings, 4 * _STRING_BATCH_SIZE):
                yield from self._wrap_strings(
                    parse, keys, to_count[chunk], n_strings[chunk]
                )

    def match(self, packed: pa.Table) -> pa.Table:
        """Return one bucket's precomputed and newly found spans to remove. Spans may overlap."""
        known_spans = unpack_records(packed, "span", _SPAN_DTYPE)
        strings = unpack_records(packed, "string", _STRING_DTYPE)
        strings = strings[_OccurrenceSummary(strings["high"], strings["low"]).repeats]
        spans = [
            (known_spans["key"], known_spans["start"], known_spans["end"]),
            (strings["key"], strings["start"], strings["start"] + self.length),
            *self._sort_suffixes(unpack_records(packed, "excerpt", self._excerpt)),
        ]
        keys, starts, ends = map(np.concatenate, zip(*spans))
        return _to_arrow_table(keys, start=starts, end=ends)

    def _sort_suffixes(self, excerpts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the keys, starts and ends of repeats in `excerpts`, in batches of whole phrases."""
        order = np.argsort(excerpts["phrase"])
        phrase_offsets = np.append(
            np.flatnonzero(is_run_start(excerpts["phrase"][order])), len(order)
        )
        string_offsets = list_offsets(
            (excerpts["most_lead"] - excerpts["least_lead"] + 1)[order]
        )
        for chunk in slice_by_size(
            np.diff(string_offsets[phrase_offsets]), _STRING_BATCH_SIZE
        ):
            batch = excerpts[
                order[phrase_offsets[chunk.start] : phrase_offsets[chunk.stop]]
            ]
            lead_bounds = batch["least_lead"], batch["most_lead"]
            row, lead = find_repeated_strings(batch["bytes"], *lead_bounds, self.length)
            starts = (batch["start"][row] - lead)[::-1]
            row, starts, ends = _merge_sorted_spans(
                row[::-1], starts, starts + self.length
            )
            yield batch["key"][row], starts, ends

    @property
    def _excerpt(self) -> np.dtype:
        location_fields = [("phrase", "u8"), ("key", _KEY_DTYPE), ("start", "i4")]
        width = max_trigger_gap(self.length) + self.length
        return np.dtype(
            [
                *location_fields,
                ("least_lead", "i4"),
                ("most_lead", "i4"),
                ("bytes", "u1", width),
            ]
        )

    def _wrap_spans(
        self,
        parse: Parse,
        keys: np.ndarray,
        text_idx: np.ndarray,
        earliest: np.ndarray,
        latest: np.ndarray,
    ) -> pa.RecordBatch:
        text_idx, start, end = _merge_sorted_spans(
            text_idx, earliest, latest + self.length
        )
        text_start = parse.text_bounds[text_idx]
        fields = {
            "key": keys[text_idx],
            "start": start - text_start,
            "end": end - text_start,
        }
        return pack_records("span", _SPAN_DTYPE, text_idx % self.buckets, **fields)

    def _wrap_excerpts(
        self, parse: Parse, keys: np.ndarray, phrase_idx: np.ndarray, latest: np.ndarray
    ) -> pa.RecordBatch:
        text_idx = parse.text[phrase_idx]
        start = parse.start[phrase_idx]
        phrase = parse.fingerprints(start, parse.end[phrase_idx])
        return pack_records(
            "excerpt",
            self._excerpt,
            phrase % self.buckets,
            phrase=phrase,
            key=keys[text_idx],
            start=start - parse.text_bounds[text_idx],
            least_lead=start - latest,
            most_lead=start - parse.earliest[phrase_idx],
            bytes=parse.surroundings(phrase_idx, latest, self.length),
        )

    def _wrap_strings(
        self,
        parse: Parse,
        keys: np.ndarray,
        phrase_idx: np.ndarray,
        n_strings: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        text_idx = np.repeat(parse.text[phrase_idx], n_strings)
        start = ranges(parse.earliest[phrase_idx], n_strings)
        digests = b"".join(
            map(xxh3_128_digest, parse.substrings(start, start + self.length))
        )
        high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        summary = _OccurrenceSummary(high, low)
        is_repeated = summary.repeats
        to_emit = summary.leads_context
        yield self._wrap_spans(
            parse, keys, text_idx[is_repeated], start[is_repeated], start[is_repeated]
        )
        text_start = parse.text_bounds[text_idx]
        fields = {
            "high": high,
            "low": low,
            "key": keys[text_idx],
            "start": start - text_start,
        }
        yield pack_records(
            "string",
            _STRING_DTYPE,
            high[to_emit] % self.buckets,
            **_take_rows(fields, to_emit),
        )


class _OccurrenceSummary:
    """Flags repeated (phrase, context) pairs and the first occurrence of each phrase and pair."""

    def __init__(self, phrase: np.ndarray, context: np.ndarray):
        order = np.lexsort((context, phrase))
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        is_new_phrase = is_run_start(phrase[order])
        is_new_context = is_new_phrase | is_run_start(context[order])
        self.leads_phrase = is_new_phrase[rank]
        self.leads_context = is_new_context[rank]
        self.repeats = ~(is_new_context & np.roll(is_new_context, -1))[rank]
        self._phrase_no = np.cumsum(is_new_phrase)[rank]

    def per_phrase(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by phrase and return the phrase total for each occurrence."""
        return np.bincount(self._phrase_no, values)[self._phrase_no]


def _decode_phrase_states(parse: Parse, state_runs: pa.ListArray) -> np.ndarray:
    """Expand each text's run-length encoded states into one state per phrase."""
    run_starts, run_lengths, flags = (
        field.to_numpy() for field in state_runs.flatten().flatten()
    )
    first_phrase = (
        parse.first_phrases[pc.list_parent_indices(state_runs).to_numpy()] + run_starts
    )
    state = np.zeros(len(parse.text), np.uint8)
    np.bitwise_or.at(
        state,
        ranges(first_phrase, run_lengths),
        np.repeat(flags.astype(np.uint8), run_lengths),
    )
    return state


def _merge_sorted_spans(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans. Starts and ends must be ascending within each text."""
    is_span_start = is_run_start(text_idx)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return (
        text_idx[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )


def _extract_keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["key"].to_pylist()), _KEY_DTYPE)


def _take_rows(
    fields: dict[str, np.ndarray], rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[rows] for name, values in fields.items()}


def _to_arrow_table(keys: np.ndarray, **int_columns: np.ndarray) -> pa.Table:
    buffers = [None, pa.py_buffer(keys.tobytes())]
    key_array = pa.Array.from_buffers(
        pa.binary(_KEY_DTYPE.itemsize), len(keys), buffers
    )
    columns = {name: values.astype(np.int32) for name, values in int_columns.items()}
    return pa.table({"key": key_array.cast("binary"), **columns})
