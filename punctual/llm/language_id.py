"""Language identification with word-to-n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
backs off to its character n-grams, using the largest n with at least one match. A feature unseen in
a language gets a floor frequency, lower than any observed for that feature level.

A small model is shipped to the executors in full. For a large model, only the most frequent
features are shipped; the other words and n-grams stay in a DataFrame and are looked up with joins.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    element_at,
    explode,
    expr,
    lit,
    ln,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    size,
    try_element_at,
    when,
    xxhash64,
)

from punctual.llm.arrays import (
    SLICE_BYTES,
    code_points,
    dictionary_encode_lists,
    list_offsets,
    parent_indices,
    ranges,
    splitmix64,
    split_words,
    is_run_start,
    slice_texts_by_bytes,
    split_text_batches,
)
from punctual.llm.frames import stash_columns, hash_text, restore_columns, sanitize_text
from punctual.operators.planning import exprs, join_skewed, repartition_small_input
from punctual.scratch import stage

UNDETERMINED = "und"

# N-gram lengths in backoff order. Level 0 is the whole word.
_FEATURE_LEVELS = (0, 5, 4, 3, 2, 1)
# Matches the seed of Spark's xxhash64, so words hash identically in Python and Spark.
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class LanguageModel:
    """Sparse language ID model stored as parallel arrays of feature hash, language index and gain.

    A gain is a feature's log frequency relative to the floor. If `table` is set, the arrays hold
    only the most frequent features, and `table` holds the `level` and per-language `gains` of
    every other `feature`.
    """

    languages: list[str]
    features: np.ndarray
    language_nos: np.ndarray
    gains: np.ndarray
    table: DataFrame | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability among the known languages."""
        if self.table is not None:
            raise ValueError("a model with a table needs identify_language")
        tokenized = _TokenizedTexts(texts)
        n_words = tokenized.sum_by_text(np.ones(len(tokenized.words)))
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            # Words are not independent, so divide the logits by the square root of the word count.
            logits = np.stack(
                [
                    tokenized.sum_by_text(gains)
                    for gains in self._word_gains(tokenized.words)
                ]
            )
            logits = logits[:, n_words > 0] / np.sqrt(n_words[n_words > 0])
            best_idx[n_words > 0] = logits.argmax(axis=0)
            score[n_words > 0] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )

    def weigh_common_words(self, texts: pa.Array) -> pa.StructArray:
        """Score each text against the in-memory vocabulary.

        Returns `n_words`, the summed `gains` of matched words, and all unmatched tokens as `rare`.
        """
        tokenized = _TokenizedTexts(texts)
        n_words = tokenized.sum_by_text(np.ones(len(tokenized.words))).astype(np.int64)
        sums = [
            tokenized.sum_by_text(gains)
            for gains in self._word_gains(tokenized.words, levels=[0])
        ]
        gains = _to_list_array(np.stack(sums).astype(np.float64))
        rare = tokenized.list_by_text(
            self._index[0].get_indexer(_hash_features(tokenized.words, 0)[0]) < 0
        )
        return pa.StructArray.from_arrays(
            [n_words, gains, rare], ["n_words", "gains", "rare"]
        )

    def back_off(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score each `word` occurrence with null `gains` using the in-memory n-grams.

        An occurrence gets the mean `gains` of its `hits` at the first `level` with a match. It is
        flagged `open` if the table may have more matches at that level or an earlier one, in which
        case a lookup row is also emitted for each missing `feature`.
        """

        def build_batch(
            tokens, level, hits, needs_lookup, gains=None, feature=None
        ) -> pa.RecordBatch:
            n_rows = len(tokens)
            columns = {
                "text_no": tokens["text_no"],
                "use_no": pc.if_else(
                    np.full(n_rows, needs_lookup), tokens["use_no"], None
                ),
                "level": np.full(n_rows, level, np.int32),
                "hits": np.full(n_rows, hits, np.int64),
                "open": np.full(n_rows, needs_lookup),
                "gains": (
                    pa.nulls(n_rows, pa.list_(pa.float32())) if gains is None else gains
                ),
                "feature": pa.nulls(n_rows, pa.int64()) if feature is None else feature,
            }
            return pa.record_batch(columns)

        for batch in batches:
            known = batch.drop_null()
            unscored = batch.filter(batch["gains"].is_null())
            yield build_batch(
                known, 0, 1, False, known["gains"].cast(pa.list_(pa.float32()))
            )
            needs_lookup = np.zeros(len(unscored), bool)
            for level in _FEATURE_LEVELS[1:]:
                hashes, word_idx = _hash_features(unscored["word"], level)
                in_memory = self._index[0].get_indexer(hashes) >= 0
                needs_lookup[word_idx[~in_memory]] = True
                lookups = unscored.select(["text_no", "use_no"]).take(
                    word_idx[~in_memory]
                )
                yield build_batch(lookups, level, 1, True, feature=hashes[~in_memory])
                hits = np.bincount(word_idx[in_memory], minlength=len(unscored))
                scored = unscored.filter(hits > 0)
                unscored = unscored.filter(hits == 0)
                gains = _to_list_array(self._word_gains(scored["word"], [level]))
                yield build_batch(
                    scored, level, hits[hits > 0], needs_lookup[hits > 0], gains
                )
                needs_lookup = needs_lookup[hits == 0]

    def _word_gains(
        self, words: pa.Array, levels: Sequence[int] = _FEATURE_LEVELS
    ) -> np.ndarray:
        feature_index, row_offsets, row_counts = self._index
        gains = np.zeros((len(self.languages), len(words)), np.float32)
        unscored = np.arange(len(words))
        for level in levels:
            hashes, word_idx = _hash_features(words.take(unscored), level)
            positions = feature_index.get_indexer(hashes)
            word_idx = word_idx[positions >= 0]
            positions = positions[positions >= 0]
            hits = np.bincount(word_idx, minlength=len(unscored))
            rows = ranges(row_offsets[positions], row_counts[positions])
            word_idx = np.repeat(word_idx, row_counts[positions])
            flat_idx = (
                self.language_nos[rows].astype(np.int64) * len(words)
                + unscored[word_idx]
            )
            np.add.at(
                gains.reshape(-1),
                flat_idx,
                (self.gains[rows] / hits[word_idx]).astype(np.float32),
            )
            unscored = unscored[hits == 0]
        return gains

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        row_offsets = np.flatnonzero(is_run_start(self.features))
        row_counts = np.diff(row_offsets, append=len(self.features))
        return pd.Index(self.features[row_offsets]), row_offsets, row_counts


class _TokenizedTexts:
    """The distinct `words` in a batch of texts, mapped to their occurrences in each text."""

    def __init__(self, texts: pa.Array):
        chunks, self._uses, chunks_per_text = split_words(texts)
        self.words, self._word_nos, words_per_chunk = _extract_words(chunks)
        self._chunk_of_word = parent_indices(words_per_chunk)
        self._text_of_use = parent_indices(chunks_per_text)
        self._n_chunks = len(chunks)
        self._n_texts = len(texts)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        chunk_sums = np.bincount(
            self._chunk_of_word, word_values[self._word_nos], self._n_chunks
        )
        return np.bincount(self._text_of_use, chunk_sums[self._uses], self._n_texts)

    def list_by_text(self, word_mask: np.ndarray) -> pa.ListArray:
        """Return all occurrences of the words selected by `word_mask`, grouped by text."""
        selected = word_mask[self._word_nos]
        chunk_counts = np.bincount(
            self._chunk_of_word[selected], minlength=self._n_chunks
        )
        positions = ranges(
            list_offsets(chunk_counts)[self._uses], chunk_counts[self._uses]
        )
        offsets = list_offsets(self.sum_by_text(word_mask).astype(np.int64))
        return pa.ListArray.from_arrays(
            offsets, self.words.take(self._word_nos[selected][positions])
        )


def train_language_model(
    labelled_docs: DataFrame, max_features: int = 1_200_000
) -> LanguageModel:
    """Train a model from the word and n-gram counts of every `text` with a non-null `lang`.

    No features are pruned. `max_features` only limits how many are shipped to the executors (about
    16 bytes each) and does not affect results beyond rounding.
    """
    texts = labelled_docs.where(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    counts = stage(
        repartition_small_input(texts)
        .mapInArrow(_count_words, "lang string, word string, uses long")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(_count_features, "lang string, level int, feature long, uses long")
        .repartition("feature")
        .groupBy("feature", "level", "lang")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("feature", "level")
        .agg(
            *exprs(
                "sum(uses) uses",
                "map_from_entries(collect_list(struct(lang, uses))) counts",
            )
        ),
        "features",
    )
    lang_counts = explode("counts").alias("lang", "count")
    totals = (
        counts.select("level", lang_counts)
        .groupBy("lang", "level")
        .agg(*exprs("sum(count) AS total", "min(count) AS least", "count(*) AS size"))
        .collect()
    )
    languages = sorted({row.lang for row in totals})
    if not languages:
        return LanguageModel(
            [], *(np.zeros(0, dtype) for dtype in (np.int64, np.int32, np.float32))
        )
    gain_fn = _build_gain_function(totals, languages)
    table = None
    if sum(row.size for row in totals) > max_features:
        is_frequent = F.col("uses") > _find_broadcast_count_cutoff(counts, max_features)
        gain_cols = (
            gain_fn(lang, try_element_at("counts", lang))
            for lang in map(lit, languages)
        )
        gains = array(*(coalesce(col, expr("0F")) for col in gain_cols))
        table = counts.where(~is_frequent).select(
            "level", "feature", gains.alias("gains")
        )
        counts = counts.where(is_frequent)
    rows = counts.select("feature", "level", lang_counts)
    collected = rows.select(
        "feature", "lang", gain_fn(rows["lang"], rows["count"]).alias("gain")
    ).toArrow()
    collected = collected.sort_by([("feature", "ascending"), ("lang", "ascending")])
    lang_idx = pc.index_in(
        collected["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    features = collected["feature"].to_numpy()
    gains = collected["gain"].to_numpy()
    return LanguageModel(languages, features, lang_idx, gains, table)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1), based only on each row's full `text`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first.
    """
    if model.table is not None:
        stashed = stash_columns(docs, text_id=hash_text(sanitize_text()))
        predictions = join_skewed(stashed, _predict_by_joins(docs, model), ["text_id"])
        return restore_columns(predictions, docs, "lang_pred", "score")

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [model.predict(texts[span]) for span in slice_texts_by_bytes(texts)]
            )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its output.
    predictions = stash_columns(
        repartition_small_input(docs),
        guess=predict.asNondeterministic()(sanitize_text()),
    )
    return restore_columns(
        predictions.select("*", "guess.*"), docs, "lang_pred", "score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose predicted language is known and scores at least `min_score`, unmodified."""
    predictions = identify_language(stash_columns(docs, text="text"), model)
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return restore_columns(predictions.where(is_accepted), docs)


def _build_gain_function(
    totals: list[Row], languages: list[str]
) -> Callable[[Column, Column], Column]:
    """Build a function mapping (language, count) to log frequency relative to the `level` floor."""
    sums = np.ones((len(languages), len(_FEATURE_LEVELS)))
    floors = np.ones(len(_FEATURE_LEVELS))
    for row in totals:
        sums[languages.index(row.lang), row.level] = row.total
        floors[row.level] = min(floors[row.level], row.least / row.total / 2)
    level_totals = array(*(lit(lang_sums) for lang_sums in sums.tolist()))
    totals_by_lang = map_from_arrays(lit(languages), level_totals)
    level = F.col("level")
    floor = lit(floors.tolist())[level]
    return lambda lang, count: ln(count / totals_by_lang[lang][level] / floor).cast(
        "float"
    )


def _find_broadcast_count_cutoff(counts: DataFrame, max_rows: int) -> int:
    """Return the count above which features fit in `max_rows` (feature, language) rows."""
    histogram = counts.groupBy("uses").agg(F.sum(size("counts")))
    # Safe to collect: n total occurrences produce at most sqrt(2n) distinct counts.
    for count, n_rows in sorted(histogram.collect(), reverse=True):
        max_rows -= n_rows
        if max_rows < 0:
            return count
    return 0


def _predict_by_joins(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `text_id`, `lang_pred` and `score` per distinct text by joining to `model.table`."""
    in_memory_model = replace(model, table=None)

    @arrow_udf("n_words long, gains array<double>, rare array<string>")
    def score_common_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                in_memory_model.weigh_common_words(texts[span])
                for span in slice_texts_by_bytes(texts)
            ]
            yield pa.concat_arrays(results)

    scored = repartition_small_input(docs).select(
        hash_text(sanitize_text()),
        score_common_words.asNondeterministic()(sanitize_text()),
    )
    # Key rare words by a numeric text ID, which is much cheaper to shuffle than the digest.
    row_id = monotonically_increasing_id().alias("text_no")
    texts = stage(
        scored.toDF("text_id", "read").select(row_id, "text_id", "read.*"), "weighed"
    )
    rare_gains = _score_rare_words(
        texts.selectExpr("text_no", "explode(rare) AS word"), model
    )
    total_gains = (
        texts.join(rare_gains.withColumnRenamed("gains", "more"), "text_no", "left")
        .withColumn("gains", expr("nvl(zip_with(gains, more, (a, b) -> a + b), gains)"))
        .withColumn("best", array_max("gains"))
    )
    best_lang = element_at(
        lit(model.languages), expr("int(array_position(gains, best))")
    )
    softmax_denom = "aggregate(gains, 0D, (odds, gain) -> odds + exp((gain - best) / sqrt(n_words)))"
    return total_gains.select(
        "text_id",
        when(F.col("n_words") > 0, best_lang)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        expr(f"if(n_words > 0, 1 / {softmax_denom}, 0D) AS score"),
    ).dropDuplicates(["text_id"])


def _score_rare_words(rare_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum `gains` per `text_no` for `word` occurrences missing from the in-memory vocabulary."""
    words = model.table.where("level = 0")
    ngrams = model.table.where("level > 0")
    joined = rare_words.join(words, xxhash64("word") == F.col("feature"), "left")
    joined = joined.selectExpr(
        "text_no", "monotonically_increasing_id() AS use_no", "word", "gains"
    )
    schema = "text_no long, use_no long, level int, hits long, open boolean, gains array<float>"
    partial_gains = stage(
        joined.mapInArrow(
            replace(model, table=None).back_off, f"{schema}, feature long"
        ),
        "words",
    )
    ngram_matches = partial_gains.drop("gains").join(ngrams, ["feature", "level"])
    resolved = (
        partial_gains.where("open AND feature IS NULL")
        .unionByName(ngram_matches)
        .groupBy("text_no", "use_no", "level")
        .agg(
            _aggregate_per_language("sum(double(gains[{}]) * hits) / sum(hits)", model)
        )
        .groupBy("text_no", "use_no")
        .agg(max_by("gains", "level").alias("gains"))
    )
    word_gains = (
        partial_gains.where("NOT open")
        .select("text_no", "gains")
        .union(resolved.drop("use_no"))
    )
    return word_gains.groupBy("text_no").agg(
        _aggregate_per_language("sum(gains[{}])", model)
    )


def _aggregate_per_language(sql_template: str, model: LanguageModel) -> Column:
    return array(*exprs(*map(sql_template.format, range(len(model.languages))))).alias(
        "gains"
    )


def _to_list_array(gains_by_lang: np.ndarray) -> pa.ListArray:
    n_languages, n_rows = gains_by_lang.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1) * n_languages, gains_by_lang.T.ravel()
    )


def _extract_words(chunks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Extract and dictionary-encode lowercase words (runs of letters and their combining marks)."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunks), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    return dictionary_encode_lists(pc.split_pattern(normalized, " "))


def _hash_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words (level 0) or n-grams of space-padded words. Return (hashes, word indices)."""
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    if not len(words):
        return np.zeros(0, np.int64), parent_indices(padded_lengths)
    if level == 0:
        encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = (xxhash.xxh64_intdigest(word, _SPARK_HASH_SEED) for word in encoded)
        return np.fromiter(hashes, np.uint64).view(np.int64), np.arange(len(words))
    char_codes = code_points(f" {'  '.join(words.to_pylist())} ").astype(np.uint64)
    # Skip the padding for unigrams: a lone space would assign a language even to an unseen script.
    skip_padding = int(level == 1)
    ngram_counts = np.maximum(padded_lengths - level + 1 - 2 * skip_padding, 0)
    starts = ranges(list_offsets(padded_lengths)[:-1] + skip_padding, ngram_counts)
    hashes = np.full(len(starts), level, np.uint64)
    for offset in range(level):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + char_codes[offset:][starts]
    return hashes.view(np.int64), parent_indices(ngram_counts)


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for lang in batch["lang"].unique():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for lang, texts in _group_by_language(batch):
            chunks, chunk_idx, _ = split_words(texts["text"])
            words, word_idx, words_per_chunk = _extract_words(chunks)
            chunk_counts = np.repeat(
                np.bincount(chunk_idx, minlength=len(chunks)), words_per_chunk
            )
            counts = np.bincount(word_idx, chunk_counts, len(words)).astype(np.int64)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(words)), "word": words, "uses": counts}
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches so that more n-grams are pre-aggregated before the shuffle."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= SLICE_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        for lang, words in _group_by_language(batch):
            for level in _FEATURE_LEVELS:
                hashes, word_idx = _hash_features(words["word"], level)
                feature_idx, features = pd.factorize(hashes)
                counts = np.bincount(
                    feature_idx, words["uses"].to_numpy()[word_idx]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(features)),
                        "level": np.full(len(features), level, np.int32),
                        "feature": features,
                        "uses": counts,
                    }
                )
