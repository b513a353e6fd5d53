"""Incremental secret scanning with Spark built-ins and a ledger of content-addressed blobs.

File and crawl histories are mostly duplicate texts, and rules rarely change. The ledger records
which rule versions have scanned each distinct text and their findings, so later runs only process
new texts and new or edited rules. It stores offsets, never the secrets themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    get,
    inline,
    lit,
    nvl,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from punctual.llm.frames import (
    stash_columns,
    hash_text,
    join_lookup_table,
    restore_columns,
    sanitize_text,
)
from punctual.llm.secret_rules import RULES, SecretRule
from punctual.operators.planning import join_skewed
from punctual.scratch import new_scratch_path, stage
from punctual.sources.filesystem import Folder

_LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>,"
    " findings array<struct<start: long, end: long, rule_version: string>>"
)


class BlobLedger:
    """An append-only Parquet table at `path`, with one entry per scanned blob per run.

    Each entry stores its rule versions and their findings in a single row, so failed or concurrent
    runs can only cause redundant work. Duplicate findings are counted once.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rules = list(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        if not self._folder.exists():
            return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder.path)

    def scan(self, docs: DataFrame) -> None:
        """Scan each (`text`, rule) pair that is not yet in the ledger and append the results."""
        blobs = docs.select(
            hash_text(sanitize_text()).alias("blob_id"), sanitize_text().alias("text")
        )
        scanned_blobs = (
            self.entries()
            .groupBy("blob_id")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        pending_versions = array_except(self._versions(), coalesce("seen", array()))
        rule_matches = (
            when(
                array_contains("rule_versions", rule.version)
                & col("text").rlike(rule.pattern),
                _find_rule_matches(col("text"), rule),
            ).otherwise(array())
            for rule in self._rules
        )
        (
            blobs.dropDuplicates(["blob_id"])
            .join(scanned_blobs, "blob_id", "left")
            .withColumn("rule_versions", pending_versions)
            .filter(size("rule_versions") > 0)
            .select("blob_id", "rule_versions", concat(*rule_matches).alias("findings"))
            .write.mode("append")
            .parquet(self._folder.path)
        )

    def findings(self) -> DataFrame:
        """Return the `blob_id`, `start`, `end` and `rule_version` of the current rules' findings."""
        all_findings = self.entries().select("blob_id", inline("findings"))
        return all_findings.filter(
            array_contains(self._versions(), col("rule_version"))
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Add a `secrets` column with the current rules' recorded findings for each row's `text`."""
        sorted_findings = sort_array(
            collect_set(
                struct(
                    "start",
                    array_position(self._versions(), col("rule_version")).alias(
                        "rule_no"
                    ),
                    "end",
                )
            )
        )
        kinds = lit([rule.kind for rule in self._rules])
        secrets = transform(
            sorted_findings,
            lambda finding: struct(
                element_at(kinds, finding.rule_no.cast("int")).alias("kind"),
                finding.start.alias("start"),
                finding.end.alias("end"),
            ),
        )
        secrets_by_blob = (
            self.findings().groupBy("blob_id").agg(secrets.alias("secrets"))
        )
        keyed_docs = stash_columns(docs, blob_id=hash_text(sanitize_text()))
        keyed_docs = join_skewed(keyed_docs, secrets_by_blob, ["blob_id"], "left")
        keyed_docs = keyed_docs.withColumn("secrets", coalesce("secrets", array()))
        return restore_columns(keyed_docs, docs, "secrets")

    def _versions(self) -> Column:
        return lit([rule.version for rule in self._rules])


def find_secrets(
    docs: DataFrame, ledger_path: str | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and `end` of each match, sorted by start and then rule.

    Offsets are zero-based code points, with `end` exclusive. Columns other than `text`, such as a
    path and revision, may identify a row and may contain nulls or duplicates. Null text is treated
    as empty and has no secrets. If `ledger_path` is omitted, a new ledger is created in the
    session's shared scratch directory.
    """
    return _scan_into_ledger(docs, ledger_path, rules).report(docs)


def drop_documents_with_secrets(
    docs: DataFrame, ledger_path: str | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return the rows that contain no secrets, unchanged.

    The whole document is dropped because the text around a credential often reveals what it is for.
    """
    flagged_blobs = (
        _scan_into_ledger(docs, ledger_path, rules)
        .findings()
        .select("blob_id")
        .distinct()
    )
    keyed_docs = stash_columns(docs, blob_id=hash_text(sanitize_text()))
    return restore_columns(
        join_lookup_table(
            keyed_docs, stage(flagged_blobs, "leaks"), "blob_id", "left_anti"
        ),
        docs,
    )


def _scan_into_ledger(
    docs: DataFrame, ledger_path: str | None, rules: Sequence[SecretRule]
) -> BlobLedger:
    spark = docs.sparkSession
    ledger = BlobLedger(spark, ledger_path or new_scratch_path(spark, "ledger"), rules)
    ledger.scan(docs)
    return ledger


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    """Locate matches by summing match and gap lengths, since Spark does not return their offsets."""
    pattern = lit(rule.pattern)
    lengths = transform(
        regexp_extract_all(text, pattern, 0), lambda match: F.length(match)
    )
    gaps = split(text, rule.pattern)
    ends = _prefix_sums(
        zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length)
    )
    matches = arrays_zip(
        ends.alias("end"),
        lengths.alias("length"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    return transform(
        F.filter(matches, lambda match: F.length(match.value) >= rule.min_length),
        lambda match: struct(
            (match.end - match.length).cast("long").alias("start"),
            match.end.cast("long").alias("end"),
            lit(rule.version).alias("rule_version"),
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling.

    Appending to an array would take quadratic time on texts with many matches, such as key dumps.
    """

    def add_shifted(sums: Column, stride: Column) -> Column:
        next_sums = transform(sums, lambda x, i: x + nvl(get(sums, i - stride), lit(0)))
        return when(stride < size(sums), next_sums).otherwise(sums)

    return aggregate(lit([2**power for power in range(31)]), values, add_shifted)
