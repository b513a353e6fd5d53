import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from punctual.llm.license_notices import NOTICES, LICENSE_PHRASES
from punctual.llm.licenses import find_licenses
from punctual.llm.queries import license_scan
from punctual.operators.planning import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    documents,
    make_documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import read_rows


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_mentions(words: list[str]) -> tuple:
    return tuple(
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    )


def expected_notices(words: list[str], threshold: float) -> tuple:
    tokenized = [(label, tokenize_words(text)) for label, text in NOTICES]
    strides = [
        max(len(tokens) for _, tokens in tokenized if len(tokens) <= limit)
        for limit in (32, 256, 2048)
    ]
    templates = [
        (
            label,
            set(pairwise(tokens)),
            min(stride for stride in strides if stride >= len(tokens)),
        )
        for label, tokens in tokenized
    ]
    candidates = (
        (
            start,
            label,
            len(bigrams.intersection(pairwise(words[start : start + 2 * stride])))
            / len(bigrams),
        )
        for label, bigrams, stride in templates
        for start in range(0, len(words), stride)
    )
    return tuple(
        sorted(candidate for candidate in candidates if candidate[2] >= threshold)
    )


@pytest.mark.parametrize(("threshold", "broadcast_limit"), [(0.8, 2**27), (0.5, 0)])
def test_detection_matches_brute_force(spark, settings, threshold, broadcast_limit):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rng = random.Random(0)

    def corrupt_notice(notice: str) -> str:
        """Corrupt random words for the test and format the notice like a source code comment."""
        return "\n# ".join(
            word if rng.random() > 0.08 else "zzz" for word in notice.split()
        )

    texts = [
        "MIT LICENSE; mit-license, ÉMIT License mit licenses MİT license General\nPublic_License",
        f"{generate_text(40_000, 1)} Apache License",
        *(
            f"{generate_text(n, n)} {corrupt_notice(text)} {generate_text(5, n)}"
            for _, text in NOTICES
            for n in range(0, 70, 9)
        ),
    ]
    rows = with_edge_case_rows(make_documents(texts))
    results = find_licenses(documents(spark, rows), threshold=threshold).collect()
    tokenized = ((row["doc_id"], tokenize_words(row["text"])) for row in rows)
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.mentions)),
            tuple(map(tuple, row.notices)),
        )
        for row in results
    ) == Counter(
        (
            doc_id,
            len(words),
            expected_mentions(words),
            expected_notices(words, threshold),
        )
        for doc_id, words in tokenized
    )
    assert {row.word for row in results} == {"mine"}


def test_detects_license_with_reworded_opening(spark):
    # Synthetic test input: the MIT license with its opening deliberately reworded.
    reworded = """
        Anyone may work with this code, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
        WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
        AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
    """
    docs = documents(
        spark,
        make_documents(f"{generate_text(n, n)} {reworded}" for n in range(0, 450, 50)),
    )
    results = find_licenses(docs).collect()
    assert [{notice.label for notice in row.notices} for row in results] == [
        {"mit"}
    ] * 9


def test_does_not_match_notice_across_distant_words(spark):
    text = f"General Public License, version 3 {generate_text(100, 0)} version 2"
    (row,) = find_licenses(documents(spark, make_documents([text]))).collect()
    assert {notice.label for notice in row.notices} == {"gpl-3.0"}


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(documents(spark, [])).collect() == []


def test_query_summarizes_licenses_in_sample(spark, sample):
    results = {row.doc_id: row for row in license_scan(spark, sample).collect()}
    for document in read_rows(sample, "documents"):
        words, row = tokenize_words(document["text"]), results.pop(document["doc_id"])
        mentions = dict(expected_mentions(words))
        labels = {
            *mentions.values(),
            *(label for _, label, _ in expected_notices(words, 0.8)),
        }
        assert (row.n_words, row.n_base) == (len(words), len(mentions))
        assert (row.first_word, row.last_word) == (
            min(mentions, default=None),
            max(mentions, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(mentions.values())))
        assert row.labels == ",".join(sorted(labels))
        assert 0.8 <= row.score <= 1 if labels else row.score == 0
    assert not results
