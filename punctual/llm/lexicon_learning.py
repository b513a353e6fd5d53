"""Learn a toxicity lexicon from labelled documents.

Spark counts words and word prefixes by label and selects the most discriminative as candidates. A
sparse logistic regression on their matches then fits the weights, most of which are zero.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, log, xxhash64

from punctual.llm.arrays import (
    list_offsets,
    parent_indices,
    split_words,
    slice_texts_by_bytes,
    split_text_batches,
)
from punctual.llm.folding import fold_texts, build_folding_table
from punctual.llm.frames import join_lookup_table, sanitize_text
from punctual.llm.shingles import Shingles
from punctual.llm.toxicity import (
    Lexicon,
    TermMatcher,
    flatten_matches,
    sigmoid,
    normalized_term_frequency,
)
from punctual.operators.planning import exprs, repartition_small_input
from punctual.scratch import stage

_STEM_LENGTHS = range(3, 8)
_LENGTH_POWERS = (0.25, 0.5, 1.0)
# Minimum toxic document count and toxic-to-clean frequency ratio for a candidate term.
_LEAST_TEXTS, _LEAST_RATIO = 2, 4
# L1 penalty on new terms' weights, and L2 penalty on each weight's distance from its initial value.
_LASSO, _RIDGE = 0.15, 0.002
_SWEEPS = 40
_NEW_TERMS_PER_SWEEP = 50
_LONGEST_STEP = 2.0


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = 50_000,
    max_terms: int = 4000,
) -> Lexicon:
    """Extend and reweight `base_lexicon` using `labels`, which has `doc_id` and `toxic` (0 or 1).

    Trains on at most `max_examples` labelled documents, sampled by ID hash, and adds at most
    `max_terms` terms. Null IDs and labels are ignored, and an ID with conflicting labels is treated
    as toxic. Duplicate texts count as one example. Returns `base_lexicon` if either class is empty.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    n_toxic, n_clean = examples.agg(
        *exprs("count_if(toxic)", "count_if(NOT toxic)")
    ).first()
    if not (n_toxic and n_clean):
        return base_lexicon
    terms = list(
        dict.fromkeys(
            [
                *base_lexicon.weights,
                *_select_candidate_terms(examples, n_toxic, n_clean, max_terms),
            ]
        )
    )
    matcher = TermMatcher(terms, base_lexicon.exceptions)

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            matched = matcher.match(batch["text"])
            yield matched.append_column("toxic", batch["toxic"]).append_column(
                "lot", batch["lot"]
            )

    schema = (
        "n_words long, terms array<int>, matches array<int>, toxic boolean, lot long"
    )
    matched = examples.mapInArrow(match_terms, schema).toArrow().sort_by("lot")
    initial_weights = np.array([base_lexicon.weights.get(term, 0.0) for term in terms])
    fits = (
        _fit_elastic_net(matched, initial_weights, base_lexicon.bias, power) + (power,)
        for power in _LENGTH_POWERS
    )
    _, weights, bias, power = min(fits, key=lambda fit: fit[0])
    learned_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return replace(base_lexicon, weights=learned_weights, bias=bias, length_power=power)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) > 0 AS toxic"))
        .withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    labelled = join_lookup_table(texts, stage(sampled_labels, "labels"), "doc_id")

    # Near-duplicates usually share their minimum shingle hash. Deduplicate on it, or all of their
    # words would look discriminative.
    @arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingle_batches = (
            Shingles.of(texts[span], width=5) for span in slice_texts_by_bytes(texts)
        )
        min_hashes = [
            shingles.hashes[list_offsets(shingles.sizes)[:-1]]
            for shingles in shingle_batches
        ]
        return pa.array(np.concatenate(min_hashes).view(np.int64))

    examples = labelled.groupBy("lot", "toxic").agg(F.max("text").alias("text"))
    examples = stage(examples.withColumn("family", compute_minhash("text")), "examples")
    deduped_keys = (
        examples.groupBy("family", "toxic").agg(F.min("lot").alias("lot")).select("lot")
    )
    return join_lookup_table(
        repartition_small_input(examples), stage(deduped_keys, "families"), "lot"
    )


def _select_candidate_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    folding_table = build_folding_table()

    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, token_ids, n_words = split_words(
                pa.array(fold_texts(batch["text"], folding_table))
            )
            word_idx, text_idx = _distinct_pairs(token_ids, parent_indices(n_words))
            is_toxic = np.asarray(batch["toxic"])
            for forms in _iter_words_and_prefixes(words):
                terms = forms.dictionary_encode(null_encoding="encode")
                term_idx, term_text_idx = _distinct_pairs(
                    terms.indices.to_numpy()[word_idx], text_idx
                )
                doc_freq = np.bincount(term_idx)
                toxic_freq = np.bincount(
                    term_idx[is_toxic[term_text_idx]], minlength=len(doc_freq)
                )
                counts = {
                    "term": terms.dictionary,
                    "toxic": toxic_freq,
                    "clean": doc_freq - toxic_freq,
                }
                yield pa.record_batch(counts).drop_null()

    ratio = col("toxic") / n_toxic / ((col("clean") + 0.5) / n_clean)
    candidates = (
        examples.mapInArrow(count_docs_per_term, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(*exprs("sum(toxic) AS toxic", "sum(clean) AS clean"))
        .where((col("toxic") >= _LEAST_TEXTS) & (ratio >= _LEAST_RATIO))
        .orderBy(desc(col("toxic") * log(ratio)), "term")
    )
    toxic_counts = {row.term: row.toxic for row in candidates.take(max_terms)}
    # A stem that matches no more toxic texts than a longer term could only add false positives.
    redundant_stems = {
        stem
        for term, count in toxic_counts.items()
        for stem in (f"{term.rstrip('*')[:length]}*" for length in _STEM_LENGTHS)
        if stem != term and toxic_counts.get(stem) == count
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pd.unique(left.astype(np.int64) * 2**32 + right), 2**32)


def _iter_words_and_prefixes(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefixes at each stem length (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _fit_elastic_net(
    matched: pa.Table, initial_weights: np.ndarray, initial_bias: float, power: float
) -> tuple[float, np.ndarray, float]:
    """Fit a non-negative elastic net by coordinate descent and return (loss, weights, bias)."""
    labels = np.asarray(matched["toxic"], float)
    text_idx, term_idx, matches, n_words = flatten_matches(matched)
    order = np.argsort(term_idx, kind="stable")
    text_idx = text_idx[order]
    term_idx = term_idx[order]
    tf = normalized_term_frequency(matches, n_words, power)[order]
    offsets = list_offsets(np.bincount(term_idx, minlength=len(initial_weights)))
    l1_penalty = np.where(initial_weights > 0, 0, _LASSO)

    def newton_step(
        gradient: float, probs: np.ndarray, values: np.ndarray | float
    ) -> float:
        hessian = np.sum(probs * (1 - probs) * np.square(values)) + _RIDGE
        return float(np.clip(-gradient / hessian, -_LONGEST_STEP, _LONGEST_STEP))

    weights = initial_weights.copy()
    bias = initial_bias
    log_odds = bias + np.bincount(text_idx, weights[term_idx] * tf, len(labels))
    for _ in range(_SWEEPS):
        gradients = (
            np.bincount(
                term_idx,
                (sigmoid(log_odds) - labels)[text_idx] * tf,
                len(initial_weights),
            )
            + l1_penalty
        )
        new_terms = np.argsort(np.where(weights > 0, 0, gradients), kind="stable")[
            :_NEW_TERMS_PER_SWEEP
        ]
        for j in [*np.flatnonzero(weights), *new_terms]:
            term_rows = slice(offsets[j], offsets[j + 1])
            probs = sigmoid(log_odds[text_idx[term_rows]])
            penalty_gradient = l1_penalty[j] + _RIDGE * (
                weights[j] - initial_weights[j]
            )
            gradient = (probs - labels[text_idx[term_rows]]) @ tf[
                term_rows
            ] + penalty_gradient
            step = max(newton_step(gradient, probs, tf[term_rows]), -weights[j])
            weights[j] += step
            log_odds[text_idx[term_rows]] += step * tf[term_rows]
        probs = sigmoid(log_odds)
        step = newton_step(
            np.sum(probs - labels) + _RIDGE * (bias - initial_bias), probs, 1.0
        )
        bias, log_odds = bias + step, log_odds + step
    loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
    return (
        loss
        + l1_penalty @ weights
        + _RIDGE / 2 * np.sum(np.square(weights - initial_weights)),
        weights,
        bias,
    )
