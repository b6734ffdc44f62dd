"""Texts as arrays of letters, for character n-grams."""

from __future__ import annotations

from functools import cache

import numpy as np

SPACE = 32


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


def letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased words, one space before, between and after them.

    Empty for a text without letters.
    """
    codes = np.frombuffer(f"{text or ''} ".lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _is_letter()[codes]
    if not letter.any():
        return codes[:0]
    ends_word = np.concatenate([[False], letter[:-1]])
    return np.concatenate([[SPACE], np.where(letter, codes, SPACE)[letter | ends_word]]).astype(np.uint32)
