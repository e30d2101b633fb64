"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from coinweir.llm.tasks import (
    SLICE_BYTES,
    as_lists,
    flatten_lists,
    map_arrays,
    map_texts,
    iter_slices,
)
from coinweir.llm.words import bounds_after_removal, split_words, to_python_strings

_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_NO_SYMBOL = -1

# Configuration of tokenizers with an end-of-word suffix: lowercase, drop whitespace and match words with this pattern.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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
# Printable Latin characters are already NFC-normalized and have the same category in every Unicode version in use.
# Excludes "<", which starts special tokens, and the dotted capital I, which lowercases to two characters.
_LATIN_PATTERN = r"^[!-;=-~\x{a1}-\x{12f}\x{131}-\x{24f}]+$"


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise a code point from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


def _require_supported(definition: dict) -> None:
    model = definition["model"]
    options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    for token in definition["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    is_byte_level = '"ByteLevel"' in json.dumps(definition["pre_tokenizer"])
    decoder = definition["decoder"] or {"type": "ByteLevel"}
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or decoder["type"] != "ByteLevel"
        or any(options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _concat_binary_runs(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate each run of byte strings delimited by ``bounds``, without copying the data."""
    _, offsets, data = parts.buffers()
    run_offsets = np.frombuffer(offsets, np.int32, len(parts) + 1)[bounds]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(run_offsets), data]
    )


class _WordCache(dict):
    """A bounded cache that memoizes a function's results for short words."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        self._compute = compute

    def __missing__(self, word: bytes) -> bytes:
        value = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _CACHED_WORDS:
                # Frequent words tend to be cached early, so evict the newest entries.
                for _ in range(_CACHED_WORDS // 8):
                    self.popitem()
            self[word] = value
        return value


class _Codec:
    """A per-worker BPE encoder and decoder. Token IDs are stored internally as packed 32-bit integers."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._special).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

        # The extra empty entry at the end ensures that the _NO_SYMBOL sentinel never merges.
        self._ranks = [{} for _ in range(len(self._spellings) + 1)]
        self._products = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
            self._products.append(vocabulary[left + right])

        alphabet = _build_byte_alphabet()
        self._bytes_of = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._inner_symbols = [vocabulary[char] for char in alphabet]
        self._last_symbols = [vocabulary[char + suffix] for char in alphabet]
        self._restores_bytes = definition["decoder"] is not None

        longest_first = sorted(self._special, key=len, reverse=True)
        self._split_at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        text_config = definition | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._text_rules = Tokenizer.from_str(json.dumps(text_config))
        self._drops_white_space = (
            (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and definition["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch("<[!-~]*", token) for token in self._special)
        )
        self._known_words = _WordCache(self._merge)

    def _to_bytes(self, token_text: str) -> bytes:
        return token_text.translate(self._bytes_of).encode("latin-1", "replace")

    def _merge(self, word: bytes) -> bytes:
        """Apply BPE merges to one word in O(n log n), lowest rank first, breaking ties from the left.

        Symbols are stored in a doubly linked list, and a heap tracks the rank and position of each
        mergeable pair. The heap uses lazy deletion: entries invalidated by a merge are skipped when
        popped, because the pair now at their position has a different rank.
        """
        ranks = self._ranks
        merged_ids = self._products
        inner_symbols = self._inner_symbols
        size = len(word)
        symbols = [inner_symbols[byte] for byte in word]
        symbols[-1:] = self._last_symbols[word[-1]], _NO_SYMBOL
        prev_index = [*range(-1, size)]
        next_index = [*range(1, size + 2)]
        heap = [
            rank * size + i
            for i in range(size - 1)
            if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), size)
            right = next_index[i]
            if ranks[symbols[i]].get(symbols[right]) != rank:
                continue
            symbols[i] = merged = merged_ids[rank]
            symbols[right] = _NO_SYMBOL
            left, right = prev_index[i], next_index[right]
            next_index[i], prev_index[right] = right, i
            if (rank := ranks[symbols[left]].get(merged)) is not None:
                heappush(heap, rank * size + left)
            if (rank := ranks[merged].get(symbols[right])) is not None:
                heappush(heap, rank * size + i)
        return array(
            "i", [symbol for symbol in symbols if symbol != _NO_SYMBOL]
        ).tobytes()

    def _encode_text(self, text: str) -> bytes:
        """Encode arbitrary text using the configured normalizer and pre-tokenizer, with their Unicode tables."""
        normalizer = self._text_rules.normalizer
        pre_tokenizer = self._text_rules.pre_tokenizer
        packed = []
        for part in self._split_at_special(text):
            if part in self._special:
                packed.append(array("i", [self._special[part]]).tobytes())
            elif part:
                words = pre_tokenizer.pre_tokenize_str(
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                packed += [self._known_words[self._to_bytes(word)] for word, _ in words]
        return b"".join(packed)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self._encode_text, to_python_strings(texts))), pa.binary()
        )

    def _encode_spans(self, spans: pa.Array) -> pa.Array:
        """Encode whitespace-delimited spans, with vectorized lowercasing and splitting for Latin text."""
        is_latin = pc.match_substring_regex(spans, _LATIN_PATTERN)
        lowercased = pc.utf8_lower(pc.if_else(is_latin, spans, ""))
        needs_split = pc.invert(pc.utf8_is_alpha(lowercased))
        delimited = pc.replace_substring_regex(
            lowercased.filter(needs_split), _WORD_PATTERN, r"\0 "
        )
        words, indices, bounds = split_words(
            pc.replace_with_mask(lowercased, needs_split, delimited)
        )
        merged = pa.array(
            list(
                map(
                    self._known_words.__getitem__,
                    to_python_strings(words.cast(pa.binary())),
                )
            ),
            pa.binary(),
        )
        needs_fallback = pc.invert(is_latin)
        fallback_ids = self._encode_each(spans.filter(needs_fallback))
        return pc.replace_with_mask(
            _concat_binary_runs(merged.take(indices), bounds),
            needs_fallback,
            fallback_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._drops_white_space:
            spans, indices, bounds = split_words(texts)
            packed = _concat_binary_runs(
                self._encode_spans(spans).take(indices), bounds
            )
        else:
            packed = self._encode_each(texts)
        _, offsets, data = packed.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(packed) + 1) // 4
        return as_lists(np.frombuffer(data, np.int32, bounds[-1]), bounds)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, bounds = flatten_lists(id_lists)
        is_in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(is_in_range, ids, None))
        bounds = bounds_after_removal(
            tokens.is_null().to_numpy(zero_copy_only=False), bounds
        )
        joined = pc.binary_join(
            as_lists(tokens.drop_null(), bounds), "" if self._restores_bytes else " "
        )
        if not self._restores_bytes:
            return joined
        return pa.array(
            [
                self._to_bytes(text).decode(errors="replace")
                for text in to_python_strings(joined)
            ],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> _Codec:
    return _Codec(json.loads(definition))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder) / name


class BytePairTokenizer:
    """Column functions for BPE encoding and decoding that match the ``tokenizers`` library and need no shuffle.

    The tokenizer file is read once and broadcast, so executors don't need a local copy. Each worker keeps
    a bounded cache of encoded words. No special tokens are added, and no truncation or padding is applied.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        definition = Path(path).read_text(encoding="utf-8")
        _require_supported(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text of any length as token IDs, recognising special tokens. Null or empty text yields no IDs."""
        definition = self._definition
        return map_texts(
            lambda texts: _load_codec(definition.value).encode(texts),
            "array<int>",
            text,
        )

    def round_trip(self, text: Column | str = "text") -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, showing where tokenization is lossy."""
        definition = self._definition

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            codec = _load_codec(definition.value)
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, skipping null and unknown IDs. A null array yields an empty string.

        With a byte-level decoder, tokens are concatenated, mapped back to bytes and decoded as UTF-8.
        Without a decoder, the raw token strings are joined with spaces.
        """
        definition = self._definition

        def decode_batch(id_lists: pa.ListArray) -> pa.Array:
            codec = _load_codec(definition.value)
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            return pa.concat_arrays(
                [
                    codec.decode(id_lists[chunk])
                    for chunk in iter_slices(sizes, SLICE_BYTES // 8)
                ]
            )

        return map_arrays(decode_batch, "string", ids)
