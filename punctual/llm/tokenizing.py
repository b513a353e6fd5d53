"""Executor-side encoding of full texts to token ids from a `tokenizers` JSON definition."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from punctual.llm.arrays import list_offsets, split_words

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_LINE = 256
_ENCODE_BATCH_SIZE = 64

# Pipeline of the public lowercase BPE with end-of-word suffixes. Whitespace never affects its ids.
_WORD_BPE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_BPE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_END_OF_WORD_SUFFIX = "</w>"
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_DIGITS_AND_PUNCTUATION = string.digits + string.punctuation
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[[:digit:][:punct:]]*$"


class TextEncoder:
    """Encodes text with any tokenizer, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the token count of each text."""
        return _unpack_token_ids(self._packed(texts))

    def _packed(self, texts: pa.Array) -> pa.Array:
        packed = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed += [
                np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        return pa.array(packed, pa.large_binary())


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster by encoding each distinct word once.

    Words of Latin letters only need lowercasing before the BPE merges. Trailing digits and
    punctuation, and all other words, go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._ends_word[token_id] = token.endswith(_END_OF_WORD_SUFFIX)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, words_per_text = split_words(texts)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        letters = pc.ascii_rtrim(words, _DIGITS_AND_PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        stems = pc.if_else(is_plain, pc.utf8_lower(letters), "").dictionary_encode()
        remainders = pc.if_else(is_plain, suffixes, words).dictionary_encode()
        packed = pc.binary_join_element_wise(
            self._merged(stems.dictionary.to_pylist()).take(stems.indices),
            self._packed(remainders.dictionary).take(remainders.indices),
            pa.scalar(b"", pa.large_binary()),
        )
        ids, ids_per_word = _unpack_token_ids(packed.take(word_indices))
        return ids, np.diff(list_offsets(ids_per_word)[list_offsets(words_per_text)])

    def _merged(self, stems: list[str]) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        self._known[""] = b""
        uncached = [stem for stem in stems if stem not in self._known]
        lines = (
            " ".join(uncached[i : i + _WORDS_PER_LINE])
            for i in range(0, len(uncached), _WORDS_PER_LINE)
        )
        encodings = (self._merger.encode_batch_fast([line])[0] for line in lines)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), _TOKEN_ID_DTYPE
        )
        ends = (
            (np.flatnonzero(self._ends_word[ids]) + 1) * _TOKEN_ID_DTYPE.itemsize
        ).tolist()
        data = ids.tobytes()
        self._known.update(
            zip(
                uncached,
                (data[start:end] for start, end in zip([0, *ends], ends)),
                strict=True,
            )
        )
        return pa.array([self._known[stem] for stem in stems], pa.large_binary())


def select_encoder_class(tokenizer_json: str) -> type[TextEncoder]:
    """Return the fastest encoder class that exactly reproduces the tokenizer's ids."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    is_word_bpe = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_BPE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_BPE_SPLITTERS
        and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not model.get("dropout")
        and all(token.startswith("<") and " " not in token for token in added_tokens)
    )
    return WordEncoder if is_word_bpe else TextEncoder


def _unpack_token_ids(packed: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    counts = pc.binary_length(packed).to_numpy() // _TOKEN_ID_DTYPE.itemsize
    return (
        np.frombuffer(packed.buffers()[2] or b"", _TOKEN_ID_DTYPE, counts.sum()),
        counts,
    )
