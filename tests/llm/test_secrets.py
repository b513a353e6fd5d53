"""All credentials here are fake test values and grant no access."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

from punctual.llm.queries import secret_scan
from punctual.llm.secret_rules import GENERIC_RULES, RULES, SecretRule
from punctual.llm.secrets import BlobLedger, drop_documents_with_secrets, find_secrets
from tests.llm.support import (
    documents,
    make_documents,
    generate_text,
    count_tuples,
    with_edge_case_rows,
)
from tests.support import read_rows

TEXTS_WITH_SECRETS = [
    "😀 é PassWord = 'made-up.1' and api_key:short",
    "token: token: abcdefgh",
    f"AKIA{'X' * 16} AKIA{'X' * 15} {'0' * 24} {'f' * 23}",
    f"secret={'ab12' * 8}",
    "-----BEGIN RSA " + "PRIVATE KEY-----\nAAAA\n-----END",
    f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9} ghp_{'x' * 36} xoxb-{'1' * 10}",
    f"AIza{'x' * 35} sk_live_{'x' * 24} db://nobody:nothing@example.invalid",
]


def find_secrets_by_regex(text: str | None, rules=RULES) -> tuple:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def collect_secrets(df) -> Counter:
    return Counter((row.doc_id, tuple(map(tuple, row.secrets))) for row in df.collect())


def test_spans_match_regex_reference_in_code_points(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "=",
        ": ",
        '"',
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCDEFGH",
        " ",
        "😀",
        "ſecret",
    ]
    random_texts = ["".join(rng.choices(parts, k=40)) for _ in range(200)]
    key_dump = "\n".join(f"é{number:032x}" for number in range(20_000))
    rows = with_edge_case_rows(
        make_documents([*TEXTS_WITH_SECRETS, *random_texts, key_dump])
    )
    assert {
        kind for text in TEXTS_WITH_SECRETS for kind, *_ in find_secrets_by_regex(text)
    } == {rule.kind for rule in RULES}
    assert collect_secrets(find_secrets(documents(spark, rows))) == Counter(
        (row["doc_id"], find_secrets_by_regex(row["text"])) for row in rows
    )


def test_incremental_scan_processes_only_new_texts_and_changed_rules(spark, tmp_path):
    pin_rule = SecretRule("pin", "[0-9]{4}")
    word_rule = SecretRule("word", "hunter")
    longer_pin_rule = replace(pin_rule, pattern="[0-9]{6}")
    initial_df = documents(
        spark, make_documents(["1234 hunter", "1234 hunter", "clean"])
    )
    updated_df = documents(spark, make_documents(["1234 hunter", "clean", "123456"]))

    def scan_and_count_pairs(docs_df, rules) -> int:
        ledger = BlobLedger(spark, tmp_path / "ledger", rules)
        ledger.scan(docs_df)
        return ledger.entries().selectExpr("explode(rule_versions)").count()

    assert scan_and_count_pairs(initial_df, [pin_rule, word_rule]) == 4
    assert scan_and_count_pairs(updated_df, [pin_rule, word_rule]) == 4 + 2
    assert scan_and_count_pairs(updated_df, [longer_pin_rule, word_rule]) == 4 + 2 + 3
    assert collect_secrets(
        find_secrets(updated_df, tmp_path / "ledger", [longer_pin_rule, word_rule])
    ) == Counter([(0, (("word", 5, 11),)), (1, ()), (2, (("pin", 0, 6),))])
    assert scan_and_count_pairs(initial_df, [longer_pin_rule, word_rule]) == 4 + 2 + 3


def test_rows_without_secrets_are_unchanged(spark):
    docs_df = documents(
        spark,
        with_edge_case_rows(
            make_documents(
                [generate_text(9, 0), generate_text(9, 1), *TEXTS_WITH_SECRETS]
            )
        ),
    )
    assert Counter(drop_documents_with_secrets(docs_df).collect()) == Counter(
        row for row in docs_df.collect() if not find_secrets_by_regex(row.text)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_secret_scan_query_matches_regex_reference_on_sample(spark, sample):
    expected = Counter()
    for row in read_rows(sample, "documents"):
        spans = find_secrets_by_regex(row["text"], GENERIC_RULES)
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = kind_counts["assign"], kind_counts["access"], kind_counts["hex"]
        expected[
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ] += 1
    assert count_tuples(secret_scan(spark, sample), "*") == expected
