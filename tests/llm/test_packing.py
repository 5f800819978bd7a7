import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import tokens
from riskloom.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    default_tokenizer,
    pack_documents,
)
from riskloom.llm.tokens import TOKEN, Encoder
from tests.llm.corpus import bag, edge_case_rows, generate_text, table

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85  ᠎   　aé'sß1.😀\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)

    @given(
        st.lists(
            st.lists(
                st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=2), max_size=25
            ).map("".join),
            min_size=1,
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    assert_same_token_ids()


@pytest.mark.parametrize("limit", ["_REMEMBERED_WORDS", "_REMEMBERED_BYTES"])
def test_encoder_matches_tokenizer_when_word_cache_is_full(monkeypatch, limit):
    monkeypatch.setattr(tokens, limit, 150)
    tokenizer_json = Path(default_tokenizer()).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    for text in [generate_text(100, seed) for seed in (1, 1, 2, 3, 4, 5, 1)] + [""]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert 0 < len(encoder._words) <= 150


@given(st.lists(st.integers(1, 12), max_size=60))
@settings(deadline=None)
def test_each_placement_minimises_the_sum_of_squares(sizes):
    def compute_placement_cost(counts, level, size):
        counts = Counter(dict(enumerate(counts))) + Counter([level + size])
        counts[level] -= 1
        return sum(counts[fill_level] ** 2 for fill_level in range(1, 12))

    packer, sequences = SumOfSquaresPacker(12), []
    for doc_id, size in enumerate(sizes):
        counts = packer.open_at_level.tolist()
        min_cost = min(
            compute_placement_cost(counts, level, size)
            for level in range(13 - size)
            if level == 0 or counts[level]
        )
        sequences += packer.add(Piece(doc_id, size, 0, np.zeros(size)))
        assert (packer.open_at_level**2).sum() == min_cost
    sequences += packer.finish()
    num_full, remainder = divmod(sum(sizes), 12)
    assert [sum(len(piece.ids) for piece in seq) for seq in sequences] == [
        12
    ] * num_full + [remainder] * (remainder > 0)


def test_packs_each_token_once_with_at_most_one_partial_sequence_per_lane(spark):
    rows = [
        (doc_id, generate_text(5 + doc_id * 7 % 900, doc_id)) for doc_id in range(400)
    ] + edge_case_rows()
    packed_df = pack_documents(table(spark, rows), lane_documents=150)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    sequences = defaultdict(bytes)
    for piece in pieces:
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]) // 4,
            len(piece.ids) // 4,
        )
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 4 * 2048
    assert sum(len(ids) < 4 * 2048 for ids in sequences.values()) <= 3
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )

    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenized_docs = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in rows
    ]
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, TOKEN).tolist(), piece.start)
    )


def test_packing_splits_few_documents_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, generate_text(1 + doc_id % 19, doc_id)) for doc_id in range(3000)]
    single_partition, multi_partition = (
        bag(pack_documents(table(spark, rows, n), sequence_length=128)) for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert single_partition.total() < 1.05 * len(rows)
