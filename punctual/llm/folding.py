"""Normalise leetspeak and homoglyphs, so that `1d10t` and `ídіоt` both fold to `idiot`."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punctual.llm.arrays import code_points, list_offsets

# Maps each Latin letter to the digits, symbols and Cyrillic, Greek and Latin letters substituted
# for it. Since 1 and I are used for both i and l, those two fold to the same letter.
_HOMOGLYPHS = {
    "a": "4@аαɑ",
    "b": "8вьβ",
    "c": "сϲ¢",
    "d": "ԁđ",
    "e": "3еε€",
    "g": "9ɡ",
    "h": "нһΗ",
    "i": "l1іιıłӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "0оοø",
    "p": "рρ",
    "r": "г",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ",
}
_DROPPED, _SPACE = 0, ord(" ")
# Only the first two Unicode planes contain characters that resemble Latin letters.
_FOLDING_TABLE_SIZE = 0x20000


def build_folding_table() -> np.ndarray:
    """Build a lookup from each code point to a normalised letter or digit, a space or `_DROPPED`."""
    homoglyph_map = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_character(character: str) -> int:
        decomposed = unicodedata.normalize(
            "NFKD", homoglyph_map.get(character, character)
        )
        base_chars = [
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        ]
        if not base_chars:
            return _DROPPED
        base_char = base_chars[0] if len(base_chars) == 1 else character
        lowercase = homoglyph_map.get(base_char, base_char).lower()[0]
        folded = homoglyph_map.get(lowercase, lowercase)
        return ord(folded) if folded.isalnum() else _SPACE

    return np.array(
        [fold_character(chr(code)) for code in range(_FOLDING_TABLE_SIZE)], np.uint32
    )


def fold_texts(texts: pa.Array, folding_table: np.ndarray) -> list[str]:
    """Return each text as normalised words, with a single space before, between and after them."""
    texts = pc.replace_substring_regex(texts, r"\b!\b", "i")
    # Standalone numbers and the @ in a user mention are not leetspeak.
    texts = pc.replace_substring_regex(texts, r"\b\d+\b|\B@", " ")
    offsets = list_offsets(pc.utf8_length(texts).to_numpy() + 2)
    codes = folding_table.take(
        code_points(f" {'  '.join(texts.to_pylist())} "), mode="clip"
    )

    def drop_masked(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return codes[~mask], offsets - np.searchsorted(np.flatnonzero(mask), offsets)

    codes, offsets = drop_masked(codes == _DROPPED)
    is_space = codes == _SPACE
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[offsets[:-1]] = False
    codes, offsets = drop_masked(is_repeated_space)
    folded = str(codes, "utf-32-le")
    return [
        folded[start:end] for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
