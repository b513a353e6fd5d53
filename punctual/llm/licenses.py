"""Detect license notices with an exact set-similarity join, using only built-in Spark functions.

Texts are split into overlapping blocks. Blocks and templates are represented as sets of word-bigram
tokens. The join finds every block that meets the containment threshold for a template, using the
prefix, length and positional filters of PPJoin (Xiao, Wang, Lin and Yu, 2008).
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

from punctual.llm.frames import stash_columns, hash_text, restore_columns, sanitize_text
from punctual.llm.license_notices import NOTICES, LICENSE_PHRASES
from punctual.operators.planning import broadcast_limit, exprs, join_skewed
from punctual.scratch import stage

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Upper bound on the bytes that one template character adds to any derived table.
_INDEX_BYTES_PER_CHARACTER = 64
# Bucket templates by word count (up to 32, 256, 2,048, ...). Templates in a bucket share blocks.
_SIZE_BUCKET_SQL = "greatest(length(bin(n_words - 1)), 5) div 3"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add `n_words`, `mentions` and `notices`. Word offsets are 0-based and ASCII case is ignored.

    `mentions` holds the `word` offset and `label` of every occurrence of one of the lowercase
    `phrases`. `notices` has one element per block and (label, text) template where the fraction of
    template tokens found in the block is at least `threshold`: the block's starting `word`, the
    `label`, and that fraction as `containment`. Blocks are twice as long as the longest template in
    the size bucket and overlap by half. Every notice therefore fits in a single block regardless of
    line wrapping, and a short declaration cannot be matched from widely separated words.

    Null text is treated as empty and has no mentions or notices. Only `text` is read, so identical
    texts get identical results. Templates with fewer than two words never match.
    """
    texts = stash_columns(
        docs, text=sanitize_text(), text_id=hash_text(sanitize_text())
    )
    notices = (
        find_contained_templates(texts.select("text_id", "text"), templates, threshold)
        .groupBy("text_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(word, label, containment))) AS notices"
            )
        )
    )
    with_mentions = texts.withColumns(
        {
            "n_words": regexp_count("text", lit(_WORD_PATTERN)).cast("long"),
            "mentions": _find_mentions(col("text"), phrases),
        }
    )
    joined = join_skewed(with_mentions.drop("text"), notices, ["text_id"], "left")
    joined = joined.withColumn("notices", coalesce("notices", array()))
    return restore_columns(joined, docs, "n_words", "mentions", "notices")


def find_contained_templates(
    texts: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return `text_id`, `label`, `word` and `containment` for each matching block and template."""
    spark = texts.sparkSession
    index_bytes = _INDEX_BYTES_PER_CHARACTER * sum(
        len(label + text) for label, text in templates
    )
    can_broadcast = index_bytes <= broadcast_limit(spark)

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast(df) if can_broadcast else df

    template_tokens = _tokenize_templates(spark, templates)
    strides = template_tokens.select("token", "stride").distinct()

    # Tokens absent from all templates cannot add to an overlap, so drop them before any shuffle.
    text_tokens = _explode_tokens(texts, "text_id").join(
        maybe_broadcast(template_tokens), "token", "left_semi"
    )
    first_block_sql = "greatest((word + 1) div stride - 1, 0)"
    explode_blocks_sql = (
        f"explode(sequence({first_block_sql}, word div stride)) AS block"
    )
    text_tokens = stage(text_tokens, "tokens")
    frequencies = stage(
        text_tokens.groupBy("token").agg(count("*").alias("uses")), "frequencies"
    )

    sorted_tokens_sql = (
        "sort_array(collect_set(struct(nvl(uses, 0) AS uses, token))).token"
    )
    template_sets = stage(
        template_tokens.join(maybe_broadcast(frequencies), "token", "left")
        .groupBy("template_id", "label", "stride")
        .agg(expr(f"{sorted_tokens_sql} AS wanted"))
        .withColumn(
            "needed", greatest(ceil(size("wanted") * threshold - 1e-9), lit(1))
        ),
        "templates",
    )
    blocks = (
        text_tokens.join(maybe_broadcast(frequencies), "token")
        .join(maybe_broadcast(strides), "token")
        .selectExpr("text_id", "token", "uses", "stride", explode_blocks_sql)
        .groupBy("text_id", "stride", "block")
        .agg(expr(f"{sorted_tokens_sql} AS held"))
    )

    # Prefix filter: a block with none of a template's rarest tokens cannot reach the threshold.
    prefixes = template_sets.selectExpr(
        "template_id",
        "stride",
        "needed",
        "explode(slice(wanted, 1, int(size(wanted) - needed + 1))) AS token",
    )
    # A block needs enough tokens both in total and from the first shared token onward.
    length_filter = "size(held) >= needed"
    positional_filter = "size(held) - position >= needed"
    return (
        blocks.select("*", posexplode("held").alias("position", "token"))
        .join(maybe_broadcast(prefixes), ["token", "stride"])
        .filter(f"{length_filter} AND {positional_filter}")
        .join(maybe_broadcast(template_sets.drop("needed", "stride")), "template_id")
        .withColumn("shared", array_intersect("wanted", "held"))
        .filter("size(shared) >= needed AND get(shared, 0) = token")
        .select(
            "text_id",
            "label",
            *exprs(
                "block * stride AS word", "size(shared) / size(wanted) AS containment"
            ),
        )
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, _UPPER, _UPPER.lower()), lit(_WORD_PATTERN), 0
    )


def _explode_tokens(texts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per bigram `token`, with the offset of its first `word`."""
    return (
        texts.select(*keep_cols, _extract_words(col("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("word", "first"))
        .selectExpr(
            *keep_cols, "word", "concat(first, ' ', get(words, word + 1)) AS token"
        )
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    table = pa.table(
        {
            "template_id": pa.array(range(len(templates)), "int32"),
            "label": pa.array([label for label, _ in templates], "string"),
            "text": pa.array([text for _, text in templates], "string"),
        }
    )
    with_stride = (
        spark.createDataFrame(table)
        .withColumn("n_words", regexp_count("text", lit(_WORD_PATTERN)))
        .withColumn(
            "stride", F.max("n_words").over(Window.partitionBy(expr(_SIZE_BUCKET_SQL)))
        )
    )
    tokens = _explode_tokens(with_stride, "template_id", "label", "stride").filter(
        "token IS NOT NULL"
    )
    return stage(tokens, "template-tokens")


def _find_mentions(text: Column, phrases: Mapping[str, str]) -> Column:
    def match_phrase_at(words: Column, word: Column, pos: Column) -> Column:
        label = lit(None).cast("string")
        for phrase, phrase_label in phrases.items():
            parts = phrase.split()
            is_match = (word == parts[0]) & (
                F.slice(words, pos + 1, len(parts)) == lit(parts)
            )
            label = when(is_match, phrase_label).otherwise(label)
        return struct(pos.cast("long").alias("word"), label.alias("label"))

    def match_phrases(words: Column) -> Column:
        candidates = transform(
            words, lambda word, pos: match_phrase_at(words, word, pos)
        )
        return F.filter(candidates, lambda candidate: candidate.label.isNotNull())

    # Few texts contain any phrase's last word, so prefilter by regex before scanning word by word.
    last_words_pattern = "|".join(
        sorted({rf"\Q{phrase.split()[-1]}\E" for phrase in phrases})
    )
    mentions = transform(array(_extract_words(text)), match_phrases)[0]
    return when(text.rlike(f"(?i){last_words_pattern}"), mentions).otherwise(array())
