"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalised text."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from punctual.llm.arrays import slice_texts_by_bytes
from punctual.llm.folding import fold_texts, build_folding_table
from punctual.llm.frames import stash_columns, restore_columns, sanitize_text
from punctual.operators.planning import repartition_small_input

# Seed lexicon of common English insults and threats. A trailing * matches any suffix.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "loser*",
    "moron*",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
)
# Allowlist of harmless phrases containing a word that is an insult or is often learned as one.
EXCEPTIONS = (
    "clown fish",
    "idiot proof",
    "loser bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
)
INSULT_WEIGHT = 8.0
_SHORT_TEXT_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Logistic model: log odds are `bias` plus each term's weighted `normalized_term_frequency`."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -3.0
    length_power: float = 0.5


def normalized_term_frequency(
    match_counts: np.ndarray, n_words: np.ndarray, length_power: float
) -> np.ndarray:
    """Return the sublinear (square root) term frequency, normalised by text length."""
    return np.sqrt(match_counts) / (1 + n_words / _SHORT_TEXT_WORDS) ** length_power


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class TermMatcher:
    """Matches whole words, phrases and word prefixes, skipping those inside an exception phrase."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._table = build_folding_table()
        self._n_terms = len(terms)
        entries = [*terms, *exceptions]
        normalized = fold_texts(pa.array(entries, pa.string()), self._table)
        self._patterns = [
            pattern.rstrip() if entry.endswith("*") else pattern
            for entry, pattern in zip(entries, normalized)
        ]

    def match(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each text's `n_words`, matched term indices (`terms`) and counts (`matches`)."""
        normalized = fold_texts(texts, self._table)
        term_counts = [Counter(self._terms_in(text)) for text in normalized]
        list_type = pa.list_(pa.int32())
        return pa.record_batch(
            {
                "n_words": pa.array(
                    [text.count(" ") - 1 for text in normalized], pa.int64()
                ),
                "terms": pa.array([list(counts) for counts in term_counts], list_type),
                "matches": pa.array(
                    [list(counts.values()) for counts in term_counts], list_type
                ),
            }
        )

    def _terms_in(self, text: str) -> list[int]:
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        terms, exception_start = [], len(text)
        # Scan backwards, exceptions first on ties, so each is seen before the terms it contains.
        for end, (pattern_idx, length) in sorted(matches, reverse=True):
            if pattern_idx >= self._n_terms:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                terms.append(pattern_idx)
        return terms

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for pattern_idx, pattern in enumerate(self._patterns):
            if pattern.strip():
                automaton.add_word(pattern, (pattern_idx, len(pattern)))
        automaton.make_automaton()
        return automaton


def flatten_matches(match_results: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Return the text index, term index, match count and word count of each (text, term) pair."""
    text_idx = pc.list_parent_indices(match_results["terms"]).to_numpy()
    term_idx, match_counts = (
        pc.list_flatten(match_results[name]).to_numpy() for name in ("terms", "matches")
    )
    return (
        text_idx,
        term_idx,
        match_counts,
        match_results["n_words"].to_numpy()[text_idx],
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and the matched `terms`.

    Only `text` is read. Null or empty texts, and texts with no matches, get the baseline score.
    """
    vocabulary = list(lexicon.weights)
    weights = np.array(list(lexicon.weights.values()), float)
    matcher = TermMatcher(vocabulary, lexicon.exceptions)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        match_results = matcher.match(texts)
        text_idx, term_idx, match_counts, n_words = flatten_matches(match_results)
        contributions = weights[term_idx] * normalized_term_frequency(
            match_counts, n_words, lexicon.length_power
        )
        scores = sigmoid(
            lexicon.bias + np.bincount(text_idx, contributions, len(texts))
        )
        matched_terms = [
            sorted(vocabulary[i] for i in indices)
            for indices in match_results["terms"].to_pylist()
        ]
        columns = [pa.array(scores), pa.array(matched_terms, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["score", "terms"])

    @arrow_udf("score double, terms array<string>")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [score_batch(texts[chunk]) for chunk in slice_texts_by_bytes(texts)]
            )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on score.
    scored = stash_columns(
        repartition_small_input(docs),
        verdict=toxicity_udf.asNondeterministic()(sanitize_text()),
    )
    return restore_columns(scored.select("*", "verdict.*"), docs, "score", "terms")
