import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coinweir.llm import queries, simhash
from tests.builders import make_df
from tests.compare import to_multiset
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, prose, write_corpus


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits))) for bits in zip(*bit_strings)
        ),
        2,
    )


def reference_components(fingerprint_rows: list[tuple], radius: int) -> list[tuple]:
    """Return each (id, fingerprint) with the smallest id in its connected component."""
    unvisited, component_ids = {value for _, value in fingerprint_rows}, {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbours
            members += neighbours
        component = set(members)
        ids = [
            doc_id
            for doc_id, value in fingerprint_rows
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(ids, default=None))
    return [(doc_id, value, component_ids[value]) for doc_id, value in fingerprint_rows]


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate clusters and chains of signed 64-bit values by flipping one to four bits of earlier values."""
    rng = random.Random(3)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(values, np.uint64).view(np.int64).tolist()


def make_near_duplicates(rng: random.Random, count: int) -> list[str]:
    words = prose(rng, 1500).split()
    return [
        " ".join([*words[:index], "altered", *words[index + 1 :]])
        for index in rng.sample(range(1500), count)
    ]


def test_groups_match_brute_force_reference(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        *make_near_duplicates(rng, 25),
        *make_near_duplicates(rng, 4),
        *(prose(rng, 50) for _ in range(20)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows], 2
    )
    assert len({value for _, value, group_id in expected if group_id == 0}) > 3

    groups_df = queries.near_duplicates(spark, write_corpus(tmp_path, documents=rows))

    assert to_multiset(groups_df) == to_multiset(
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected]
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "cell_size"),
    [(2, 16, 10**6), (2, 4, 20), (3, 8, 50), (0, 8, 50)],
)
def test_finds_edges_across_tile_and_cell_boundaries(
    spark, as_if_large, monkeypatch, radius, tile_size, cell_size
):
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, shingle_words: F.col(text).cast("bigint")
    )
    fingerprint_rows = list(enumerate(make_clustered_fingerprints(600)))
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(doc_id, str(value)) for doc_id, value in fingerprint_rows]
    )
    groups_df = simhash.find_near_duplicate_groups(
        docs_df, radius=radius, tile_size=tile_size, cell_size=cell_size
    )
    assert to_multiset(groups_df) == to_multiset(
        reference_components(fingerprint_rows, radius)
    )


def test_tiles_are_bounded_and_paired_only_within_popcount_radius(spark):
    distinct_df = make_df(
        spark,
        "fingerprint bigint",
        [(value,) for value in set(make_clustered_fingerprints(2000))],
    )
    pairs = simhash.find_candidate_tile_pairs(
        distinct_df, radius=2, tile_size=50
    ).collect()

    def get_popcounts(tile: list[int]) -> set[int]:
        return {(value % 2**64).bit_count() for value in tile}

    assert {
        max(get_popcounts(pair.theirs)) - min(get_popcounts(pair.ours))
        for pair in pairs
    } == {0, 1, 2}
    assert max(len(pair.ours) for pair in pairs) < 100
    assert (
        max(
            Counter(
                frozenset([min(pair.ours), min(pair.theirs)]) for pair in pairs
            ).values()
        )
        == 1
    )


def test_clique_yields_one_edge_per_member_not_per_pair():
    clique = np.array([1 << bit for bit in range(60)])
    members, roots = simhash.compare_tiles(clique[:30], clique[30:], radius=2)
    assert (members.tolist(), set(roots)) == (clique[1:].tolist(), {1})


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rng = random.Random(5)
    text_a, text_b = prose(rng, 60), prose(rng, 60)
    rows = [
        (3, text_a, "a"),
        (2, text_a.upper(), "b"),
        (2, text_a.upper(), "b"),
        (2, text_b, None),
        (None, text_b, "c"),
    ]
    docs_df = make_df(
        spark,
        f"{DOCS_SCHEMA}, component_id string",
        [*rows, (8, None, ""), (9, " ", "")],
    )
    assert to_multiset(simhash.drop_near_duplicates(docs_df)) == to_multiset(
        [rows[1], rows[3], (8, None, "")]
    )
