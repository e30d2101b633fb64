import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from coinweir.llm import language, queries
from coinweir.llm.bpe import resolve_tokenizer_path
from coinweir.llm.language import LanguageIdentifier
from coinweir.llm.lattice import Lattice, PieceTrie, read_pieces
from tests.builders import make_df
from tests.compare import collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, prose, stored, make_vocabulary

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"

# Synthetic languages. The first two share an alphabet and differ only in letter order.
WORDS_BY_LANGUAGE = {
    "open": make_vocabulary("ta ne ri so mu"),
    "shut": make_vocabulary("atn ens irm ost umr"),
    "cyrl": make_vocabulary("да не ри со му"),
}


@pytest.fixture(scope="module")
def pieces() -> list[bytes]:
    return read_pieces(resolve_tokenizer_path(queries.LANGUAGE_VOCABULARY))


@pytest.fixture(scope="module")
def identifier(spark, pieces) -> LanguageIdentifier:
    rng = random.Random(1)
    rows = [
        (None, prose(rng, 60, words[:200]), lang)
        for lang, words in WORDS_BY_LANGUAGE.items()
        for _ in range(30)
    ]
    rows += [(1, None, "open"), (2, "", "shut"), (3, "zzz", None)]
    return LanguageIdentifier.fit(
        make_df(spark, LABELLED_DOCS_SCHEMA, rows), pieces, examples_per_language=20
    )


def identify_languages(
    spark, identifier: LanguageIdentifier, *texts: str | None
) -> list[tuple]:
    return collect_tuples(
        identifier.identify(make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))).select(
            "lang_pred", "score"
        )
    )


def iter_segmentations(word: bytes, piece_ids: dict[bytes, int]) -> Iterator[list[int]]:
    if not word:
        yield []
    for length in range(1, len(word) + 1):
        if word[:length] in piece_ids:
            yield from (
                [piece_ids[word[:length]], *rest]
                for rest in iter_segmentations(word[length:], piece_ids)
            )


def test_lattice_matches_brute_force_segmentation(pieces):
    words = ["a", "there", "aaaaaaaa", "größe", "漢字", "мир", "x\x00y", "information"]
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    probs = np.random.default_rng(1).dirichlet(np.ones(len(pieces)) / 3)
    likelihoods, piece_counts = [], Counter()
    for word in words:
        paths = [
            (path, probs[path].prod())
            for path in iter_segmentations(f" {word}".encode(), piece_ids)
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            for piece in path:
                piece_counts[piece] += prob / likelihoods[-1]

    lattice = Lattice(PieceTrie(pieces), pa.array(words))
    edge_log_probs = np.log(probs)[lattice.pieces]

    assert lattice.log_likelihoods(np.column_stack([edge_log_probs, edge_log_probs]))[
        :, 1
    ] == pytest.approx(np.log(likelihoods))
    expected_counts = [piece_counts[piece_id] for piece_id in range(len(pieces))]
    assert np.bincount(
        lattice.pieces, lattice.usage(edge_log_probs), len(pieces)
    ) == pytest.approx(expected_counts)


def test_very_long_word_does_not_underflow():
    trie = PieceTrie([bytes([byte]) for byte in range(256)])
    lattice = Lattice(trie, pa.array(["z" * 19_999]))
    assert lattice.log_likelihoods(np.full(len(lattice.pieces), -7.0)) == pytest.approx(
        [-140_000]
    )


def test_piece_probabilities_sum_to_one_per_language(identifier):
    assert identifier.languages == sorted(WORDS_BY_LANGUAGE)
    assert np.exp(identifier.log_chances.value.astype(float)).sum(
        axis=0
    ) == pytest.approx(1, abs=1e-4)


def test_identifies_unseen_documents_using_full_text(spark, identifier):
    rng = random.Random(2)
    texts = [prose(rng, 8, words[200:]).upper() for words in WORDS_BY_LANGUAGE.values()]
    mixed_text = (
        prose(rng, 20_000, WORDS_BY_LANGUAGE["open"])
        + " "
        + prose(rng, 60_000, WORDS_BY_LANGUAGE["shut"])
    )
    predictions = identify_languages(spark, identifier, *texts, mixed_text)
    assert [lang for lang, _ in predictions] == [*WORDS_BY_LANGUAGE, "shut"]
    assert all(0.99 < score <= 1 for _, score in predictions)


def test_predicts_majority_language_for_mixed_script_text(spark, identifier):
    rng = random.Random(3)
    mixed_text = f"{prose(rng, 30, WORDS_BY_LANGUAGE['open'])} {prose(rng, 20, WORDS_BY_LANGUAGE['cyrl'])}"
    assert identify_languages(spark, identifier, mixed_text)[0][0] == "open"


def test_save_and_load_preserve_predictions(spark, identifier, pieces, tmp_path):
    identifier.save(str(tmp_path / "languages"))
    loaded = LanguageIdentifier.load(spark, str(tmp_path / "languages"), pieces)
    assert identify_languages(spark, loaded, "t", "да", None) == identify_languages(
        spark, identifier, "t", "да", None
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    assert (
        identify_languages(spark, identifier, None, "", " \n", "12 ½ Ⅷ -- 👩 \u0301")
        == [("und", 0.0)] * 4
    )
    for lang, score in identify_languages(
        spark, identifier, "漢", "12x34", "ʰ", "\U00020000"
    ):
        assert lang in WORDS_BY_LANGUAGE and 1 / 3 <= score <= 1


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(
    spark, pieces
):
    tied_model = LanguageIdentifier.fit(
        make_df(spark, LABELLED_DOCS_SCHEMA, [(1, "same", "b"), (2, "same", "a")]),
        pieces,
        iterations=1,
    )
    ((lang, score),) = identify_languages(spark, tied_model, "same")
    assert lang == "a" and math.isclose(score, 0.5)
    untrained_model = LanguageIdentifier.fit(
        make_df(spark, LABELLED_DOCS_SCHEMA, [(1, "text", None)]), pieces
    )
    assert identify_languages(spark, untrained_model, "text") == [("und", 0.0)]


def test_fit_rejects_too_many_distinct_languages(spark, pieces):
    docs_df = spark.range(language.MAX_LANGUAGES + 1).selectExpr(
        "id AS doc_id", "'x' AS text", "string(id) AS lang"
    )
    with pytest.raises(ValueError, match="distinct values"):
        LanguageIdentifier.fit(docs_df, pieces)


def test_held_out_accuracy_on_corpus(spark, data_dir):
    true_labels = dict(stored(data_dir, "documents", "doc_id", "lang"))
    held_out = collect_tuples(
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    assert (
        np.mean([true_labels[doc_id] == predicted for doc_id, predicted in held_out])
        >= 0.98
    )
