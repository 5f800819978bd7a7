import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import (
    SubstringHashes,
    rank_rows,
    split_words,
    slice_text_batches,
)
from tests.llm.corpus import words_of

texts = st.lists(st.text(" \t\n\rab é😀\x00", max_size=12), max_size=8)


@given(texts, st.integers(0, 3))
@settings(deadline=None)
def test_split_words_matches_regex_on_sliced_arrays(values, offset):
    words = split_words(pa.array(values, pa.string())[offset:])
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [words_of(text) for text in values[offset:]]


@given(texts, st.integers(1, 30))
@settings(deadline=None)
def test_slice_text_batches_preserves_rows_and_respects_size_limit(values, max_bytes):
    batch = pa.record_batch([pa.array(values, pa.string())], ["text"])
    slices = [
        chunk["text"].to_pylist() for chunk in slice_text_batches([batch], max_bytes)
    ]
    assert sum(slices, []) == values
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in slices
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2**31 - 2, 2**31 - 1])] * 4), max_size=30
    )
)
@settings(deadline=None)
def test_rank_rows_is_exact_for_rows_wider_than_64_bits(rows):
    distinct_indices, group_ids = rank_rows(
        list(np.array(rows, np.int64).reshape(-1, 4).T)
    )
    assert [rows[index] for index in distinct_indices] == sorted(set(rows))
    assert [rows[distinct_indices[group_id]] for group_id in group_ids] == rows


def test_substring_hash_is_position_independent():
    hashes = SubstringHashes(np.frombuffer(b"abc\0abc\0", np.uint8)).of(
        np.array([0, 4, 4, 1]), np.array([3, 7, 8, 4])
    )
    assert hashes[0] == hashes[1]
    assert len(set(hashes)) == 3
