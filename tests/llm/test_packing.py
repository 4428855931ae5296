import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfcast.llm.arrays import split_segments
from shelfcast.llm.best_fit import best_fit_decreasing
from shelfcast.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from shelfcast.llm.tokenizing import BatchEncoder
from tests.llm.corpora import make_documents, edge_case_documents, generate_text

FRAGMENTS = [
    *"ab1.'é😀—¡あ  \n\t\x00\x1f\x85  　",
    "'s",
    " 'll",
    " the",
    "<|endoftext|>",
]


def _tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _load_reference_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = _tokenizer_path(request.param)
    return BatchEncoder(
        Path(path).read_text(encoding="utf-8")
    ), _load_reference_tokenizer(path)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=300).map("".join),
        max_size=5,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    batch_encoder, reference = encoders
    array = pa.array(["skipped ", *texts], pa.string())
    actual = [
        ids
        for encoded in batch_encoder.encode([array[1:3], array[3:]])
        for ids in split_segments(*encoded)
    ]
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def _pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


def _get_packed_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=150)
        )
    )
)
def test_histogram_packing_matches_sequential_packing(case):
    capacity, lengths = case
    placements = [
        (
            step.first_bin + item // step.per_bin,
            step.first_offset + item % step.per_bin * step.length,
            step.length,
        )
        for step in best_fit_decreasing(Counter(lengths), capacity)
        for item in range(step.end_rank - step.first_rank)
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert _get_packed_lengths(placements) == _pack_sequentially(lengths, capacity)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    assert (
        len(
            best_fit_decreasing(
                {length: rng.randint(1, 10**10) for length in range(1, 1025)}, 1024
            )
        )
        < 2048**1.5
    )


def test_splitting_packing_and_assembly_preserve_tokens(spark):
    rng = random.Random(1)
    tokenizer = _load_reference_tokenizer(_tokenizer_path())
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 300)), "a") for doc_id in range(150)
    ]
    rows += [
        (200, " the" * 255, "a"),
        (201, " the" * 256, "a"),
        *[(202, "hot", "a")] * 100,
        *edge_case_documents(),
    ]
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)):
            start = max(end - 256, 0)
            expected[
                doc_id,
                piece,
                start,
                end - start,
                np.array(ids[start:end], "<u4").tobytes(),
            ] += 1

    pieces = tokenize_pieces(
        make_documents(spark, rows), _tokenizer_path(), capacity=256, end_id=2
    )
    packed_df = pack_pieces(
        pieces.withColumns({"rank": lit("own"), "offset": lit("stale")}), capacity=256
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == expected
    assert {row.rank for row in packed_rows} == {"own"}
    placements = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert _get_packed_lengths(placements) == _pack_sequentially(
        [row.length for row in packed_rows], 256
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_placement_with_null_doc_ids_depends_on_seed_not_partitioning(spark):
    columns = [
        "bigint(NULL) AS doc_id",
        "0 AS piece",
        "id % 3 + 1 AS length",
        "binary(string(id)) AS ids",
    ]
    pieces = spark.range(200).selectExpr(
        *columns, "map('unhashable', id) AS `odd.name`"
    )
    runs = [(pieces, 0), (pieces.repartition(5), 0), (pieces, 1)]
    baseline, repartitioned, reseeded = (
        set(pack_pieces(df, 8, seed).drop("odd.name").collect()) for df, seed in runs
    )
    assert len(baseline) == 200
    assert baseline == repartitioned != reseeded


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_pieces(make_documents(spark, []), _tokenizer_path(), 8, 2), 8
        ).collect()
        == []
    )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, 8)], "doc_id long, piece int, length long"
            ),
            8,
        )
