import json
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinweir.llm import bpe, queries
from coinweir.llm.bpe import BytePairTokenizer, resolve_tokenizer_path
from tests.builders import make_df
from tests.compare import to_multiset, collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, stored

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def codec(name: str) -> bpe._Codec:
    return bpe._Codec(json.loads(resolve_tokenizer_path(name).read_text()))


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        enc.ids
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module", params=[WORD_ENDS, BYTE_LEVEL])
def both(request) -> tuple[bpe._Codec, Tokenizer]:
    return codec(request.param), load_reference_tokenizer(request.param)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(name))
    reference = load_reference_tokenizer(name)
    rows = make_edge_case_rows()
    encoded_df = make_df(spark, DOCS_SCHEMA, rows).select(
        tokenizer.encode().alias("ids")
    )
    expected = reference_token_ids(reference, [text for _, text in rows])
    assert collect_tuples(encoded_df.select("ids", tokenizer.decode("ids"))) == [
        (ids, reference.decode(ids, skip_special_tokens=False)) for ids in expected
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.text("aAst' \n<|>1éİ.")
        | st.text(st.characters(max_codepoint=0x320)),
        max_size=8,
    )
)
def test_encode_matches_reference_on_arbitrary_text(both, texts):
    bpe_codec, reference = both
    assert bpe_codec.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(reference, texts)


def test_fast_path_matches_reference_on_latin_characters():
    texts = [
        f"{char} a{char}B {char}{char}'s 1{char}!" for char in map(chr, range(0x260))
    ]
    assert codec(WORD_ENDS).encode(pa.array(texts)).to_pylist() == reference_token_ids(
        load_reference_tokenizer(WORD_ENDS), texts
    )


def test_byte_level_round_trip_is_lossless():
    texts = pa.array([text or "" for _, text in make_edge_case_rows()])
    bpe_codec = codec(BYTE_LEVEL)
    assert bpe_codec.decode(bpe_codec.encode(texts)) == texts


def test_encodes_very_long_word_without_truncation(both):
    bpe_codec, reference = both
    texts = ["thethat" * 43_000]
    assert bpe_codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        reference, texts
    )


def test_word_cache_is_bounded_and_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_WORDS", 16)
    bpe_codec = codec(WORD_ENDS)
    texts = [" ".join(f"Word{chr(97 + n % 26) * (n % 7)}," for n in range(500))] * 2
    for _ in range(2):
        assert bpe_codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            load_reference_tokenizer(WORD_ENDS), texts
        )
    assert len(bpe_codec._known_words) <= 16


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = make_df(
        spark, "ids array<int>", [([0, None, -1, 10**6, 1],), (None,), ([],)]
    )
    assert collect_tuples(
        ids_df.select(
            BytePairTokenizer(spark, resolve_tokenizer_path(WORD_ENDS)).decode("ids")
        )
    ) == [
        ('! "',),
        ("",),
        ("",),
    ]


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(resolve_tokenizer_path(WORD_ENDS).read_text())
    config["model"] |= {"dropout": 0.1, "vocab": {}, "merges": []}
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        BytePairTokenizer(spark, tmp_path / "random.json")


def test_corpus_round_trip_digests_match_reference(spark, data_dir):
    reference, (doc_ids, texts) = load_reference_tokenizer(WORD_ENDS), zip(
        *stored(data_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(reference, texts))
    ]
    assert to_multiset(queries.token_round_trip(spark, data_dir)) == to_multiset(
        expected
    )
