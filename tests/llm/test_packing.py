import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from punctual.llm.packing import (
    CONTEXT_LENGTHS,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from punctual.llm.queries import sequence_packing, get_tokenizer_path
from punctual.llm.tokenizing import TextEncoder, WordEncoder, select_encoder_class
from tests.llm.support import (
    documents,
    make_documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import read_rows


def assert_valid_packing(chunks: list, rows: list[dict]) -> float:
    """Assert that each token is packed exactly once with no gaps; return the padding fraction."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for row in rows:
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for start in range(0, len(token_ids), 4096):
            chunk_tokens = token_ids[start : start + 4096]
            expected[
                row["doc_id"],
                start,
                len(chunk_tokens),
                zlib.crc32(chunk_tokens),
                len(token_ids),
            ] += 1
    assert Counter(tuple(chunk[:5]) for chunk in chunks) == expected

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, num_tokens = accumulate(
            (chunk.length for chunk in sequence), initial=0
        )
        assert [chunk.offset for chunk in sequence] == offsets
        assert (
            num_tokens == sequence[0].context
            or num_tokens < sequence[0].context == 4096
        )
    return 1 - sum(chunk.length for chunk in chunks) / sum(
        sequence[0].context for sequence in sequences.values()
    )


def test_tokens_are_packed_exactly_once_and_round_trip(spark):
    texts = [
        *(generate_text(n * 7 % 300, n) for n in range(300)),
        generate_text(9000, 0),
        "a " * 4095,
        "a " * 4096,
    ]
    rows = with_edge_case_rows(make_documents(texts))
    packed = pack_documents(
        documents(spark, rows),
        get_tokenizer_path(),
        2,
        with_ids=True,
        pieces_per_pool=120,
    )
    chunks = packed.collect()
    assert assert_valid_packing(chunks, rows) < 0.1
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, pad_id=0).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[chunk.offset : chunk.offset + chunk.length] == chunk.ids
        assert zlib.crc32(np.array(chunk.ids, "<u4")) == chunk.ids_crc32
        assert len(sequence.ids) == sequence.context


def test_uses_all_context_lengths_and_balances_steps_across_workers():
    lengths = np.random.default_rng(0).lognormal(5, 1.2, 8000).clip(1, 4096).astype(int)
    _, _, context, step, worker = pack_chunks(lengths, CONTEXT_LENGTHS, workers=4)
    assert set(context) == set(CONTEXT_LENGTHS) and (lengths <= context).all()
    assert (lengths[context == 4096] <= 512).any()
    assert len(set(zip(step, context))) == len(set(step))
    attention_costs = np.zeros((step.max() + 1, 4))
    np.add.at(attention_costs, (step, worker), lengths**2)
    full_step_costs = attention_costs[attention_costs.min(axis=1) > 0]
    assert full_step_costs.max(axis=1).sum() < 1.05 * full_step_costs.mean(axis=1).sum()


@pytest.fixture(scope="module")
def encoders() -> list[TextEncoder]:
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    assert select_encoder_class(tokenizer_json) is WordEncoder
    return [WordEncoder(tokenizer_json), TextEncoder(tokenizer_json)]


TEXT_FRAGMENTS = [
    "It",
    "'s",
    "Ärger",
    "ß",
    "ÿ",
    "í",
    "à",
    "é",
    "́",
    "ΟΣ",
    "<|endoftext|>",
    *".,  \n\x1c\x859",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    word_encoded, text_encoded = (
        [array.tolist() for array in encoder.encode(pa.array(texts))]
        for encoder in encoders
    )
    assert word_encoded == text_encoded


def test_other_tokenizers_fall_back_to_text_encoder():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    assert select_encoder_class(tokenizer_json) is TextEncoder


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 2).collect() == []


def test_query_packs_sample_with_little_padding(spark, sample):
    assert (
        assert_valid_packing(
            sequence_packing(spark, sample).collect(), read_rows(sample, "documents")
        )
        < 0.01
    )
