import math
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinweir.llm import packing, queries
from coinweir.llm.bpe import resolve_tokenizer_path
from tests.builders import make_df
from tests.compare import to_multiset, collect_tuples
from tests.llm.corpus import make_edge_case_rows, stored, write_corpus


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted sequence lengths from naive best-fit decreasing, scanning every sequence for each item."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (
                seq_length
                for seq_length in seq_lengths
                if seq_length + length <= capacity
            ),
            default=None,
        )
        if best_fit is None:
            seq_lengths.append(length)
        else:
            seq_lengths[seq_lengths.index(best_fit)] += length
    return sorted(seq_lengths)


def validate_and_measure_sequences(placements) -> list[int]:
    """Assert (sequence, offset, length) placements have no gaps or overlaps and return sorted sequence lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return sorted(end_offsets.values())


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.data(), st.sampled_from([1, 2, 7, 8, 9, 100]))
def test_tree_based_best_fit_matches_linear_scan(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    sequence_ids, offsets = packing.best_fit_decreasing(
        np.array(lengths, np.int64), capacity
    )
    assert validate_and_measure_sequences(
        zip(sequence_ids, offsets, lengths)
    ) == reference_sequence_lengths(lengths, capacity)


def test_splits_only_documents_exceeding_capacity(spark):
    rows = [(1, [7, 8, 9]), (2, [6, 7, 8, 9]), (3, []), (4, None), (5, [2] * 7)]
    pieces_df = packing.explode_pieces(
        make_df(spark, "doc_id int, ids array<int>", rows), capacity=4, end_id=1
    )
    assert sorted(collect_tuples(pieces_df)) == [
        (1, 0, 0, 4, [7, 8, 9, 1]),
        (2, 0, 0, 4, [6, 7, 8, 9]),
        (2, 1, 4, 1, [1]),
        (3, 0, 0, 1, [1]),
        (4, 0, 0, 1, [1]),
        (5, 0, 0, 4, [2, 2, 2, 2]),
        (5, 1, 4, 4, [2, 2, 2, 1]),
    ]


def test_assemble_sequences_preserves_piece_order(spark):
    tokenized_df = make_df(
        spark,
        "doc_id int, ids array<int>",
        [(1, [2]), (2, [3] * 5), (3, [4] * 3), (None, [5] * 2)],
    )
    packed_df = packing.pack_pieces(
        packing.explode_pieces(tokenized_df, 8, end_id=1), 8
    )
    assert sorted(
        collect_tuples(packing.assemble_sequences(packed_df).drop("sequence_id"))
    ) == [
        ([3, 3, 3, 3, 3, 1, 2, 1], [0, 6]),
        ([4, 4, 4, 1, 5, 5, 1], [0, 4]),
    ]


def test_sharded_packing_is_close_to_global_packing_on_skewed_data(spark, as_if_large):
    lengths = np.random.default_rng(1).integers(1, 60, 4000).tolist()
    rows = [*enumerate(lengths), *[(None, 33)] * 2000]
    packed_df = packing.pack_pieces(
        make_df(spark, "doc_id int, length bigint", rows), 128, pieces_per_shard=1000
    )
    assert to_multiset(packed_df.select("doc_id", "length")) == to_multiset(rows)
    seq_lengths = validate_and_measure_sequences(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    )
    assert seq_lengths[-1] <= 128
    assert len(seq_lengths) <= 1.01 * len(
        reference_sequence_lengths([length for _, length in rows], 128)
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="length from 1 to 8"):
        packing.pack_pieces(make_df(spark, "length bigint", [(length,)]), 8).collect()


def test_corpus_packing_is_lossless_and_near_optimal(spark, data_dir, tmp_path):
    rows = stored(data_dir, "documents", "doc_id", "text") + make_edge_case_rows()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER)))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_idx, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )

    packed_rows = collect_tuples(
        queries.packed_pieces(spark, write_corpus(tmp_path, documents=rows))
    )

    assert to_multiset([row[:5] for row in packed_rows]) == to_multiset(expected)
    seq_lengths = validate_and_measure_sequences(
        (sequence_id, offset, length)
        for _, _, _, length, _, sequence_id, offset in packed_rows
    )
    assert seq_lengths[-1] <= 4096
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths) / 4096) + 1
