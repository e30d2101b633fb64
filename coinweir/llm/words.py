"""Vectorized tokenization and hashing. ``bounds`` always holds the start and end offsets of each text's items."""

import unicodedata
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# There are no letters or digits at or above this code point.
_MAX_TABLE_CODE_POINT = 0x34000
# Truncating words to this length is an effective stemmer for most alphabetic languages (McNamee et al., 2009).
_STEM_LENGTH = 5


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, stored as indices into ``distinct``."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


class Characters(NamedTuple):
    """Code points of a batch of texts, with a newline after each text."""

    codes: np.ndarray
    bounds: np.ndarray


class Tokens(NamedTuple):
    """Token hashes, stem hashes and character spans. A token is a lowercased run of letters, marks and digits."""

    hashes: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def bounds_after_removal(is_removed: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Recompute ``bounds`` after dropping the items flagged by ``is_removed``."""
    return bounds - np.searchsorted(np.flatnonzero(is_removed), bounds)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    bounds = parts.offsets.to_numpy()
    is_word = pc.binary_length(flat).to_numpy() > 0
    words = flat.filter(is_word).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        bounds_after_removal(~is_word, bounds),
    )


def get_text_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each text's values along the first axis, returning zero for texts with no values."""
    is_nonempty = np.diff(bounds) > 0
    sums = np.zeros(
        (len(is_nonempty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lag_within_text(values: np.ndarray, bounds: np.ndarray, fill_value) -> np.ndarray:
    """Lag values by one position within each text, using ``fill_value`` for the first item."""
    shifted = np.roll(values, 1)
    shifted[bounds[:-1][np.diff(bounds) > 0]] = fill_value
    return shifted


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, order: int
) -> list[np.ndarray]:
    """Hash the n-gram ending at each word for n from 1 to ``order``, padding at the start of each text."""
    ngrams = [hashes]
    for length in range(1, order):
        ngrams.append(mix64(lag_within_text(ngrams[-1], bounds, length)) + hashes)
    return ngrams


def build_character_table(func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a lookup table of ``func(char)`` for every code point that can occur in :class:`Characters`."""
    return np.fromiter(map(func, map(chr, range(_MAX_TABLE_CODE_POINT + 1))), dtype)


@cache
def _case_fold_table() -> np.ndarray:
    return build_character_table(
        lambda char: ord(char.lower()[0]) * (unicodedata.category(char)[0] in "LMN"),
        np.uint32,
    )


def split_characters(texts: pa.Array) -> Characters:
    """Decode texts into a single array of code points."""
    code_points = np.frombuffer(
        "\n".join([*to_python_strings(texts), ""]).encode("utf-32-le"), "<u4"
    )
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy() + 1)])
    return Characters(np.minimum(code_points, _MAX_TABLE_CODE_POINT), bounds)


def find_tokens(characters: Characters) -> Tokens:
    """Extract and hash tokens and their stems, ignoring case and adjacent punctuation."""
    case_folded = _case_fold_table()[characters.codes]
    is_token_char = case_folded > 0
    edges = np.flatnonzero(np.diff(is_token_char, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    token_chars = case_folded[is_token_char].astype(np.uint64)
    token_offsets = np.cumsum(ends - starts) - (ends - starts)
    positions = (
        np.arange(len(token_chars)) - np.repeat(token_offsets, ends - starts)
    ).view(np.uint64)
    prefix_sums = np.concatenate(
        [[np.uint64(0)], np.cumsum(mix64(token_chars | (positions << 21)))]
    )
    hashes = prefix_sums[token_offsets + ends - starts] - prefix_sums[token_offsets]
    # Invert the bits so that a stem never collides with a whole word of the same spelling.
    stems = ~(
        prefix_sums[token_offsets + np.minimum(ends - starts, _STEM_LENGTH)]
        - prefix_sums[token_offsets]
    )
    return Tokens(
        hashes, stems, starts, ends, np.searchsorted(starts, characters.bounds)
    )
