"""Test the array helpers against pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tricktally.llm import arrays

TEXTS = st.lists(st.none() | st.text("ab é\n\x00", max_size=12), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_spans_and_hashes_match_python_split(texts):
    data, offsets = arrays.to_utf8_buffers(
        arrays.filled(pa.array(["skipped", *texts], pa.string()))[1:]
    )
    starts, ends, counts = arrays.find_word_spans(
        arrays.IS_NON_WHITESPACE[data], offsets
    )
    expected = [(text or "").encode().split() for text in texts]
    actual = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    assert actual == [word for words in expected for word in words]
    assert counts.tolist() == [len(words) for words in expected]

    hashes = arrays.hash_spans(data, starts, ends)
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))
    assert arrays.distinct_per_run(hashes, counts)[1].tolist() == [
        len(set(words)) for words in expected
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20)), st.integers(0, 15))
def test_batch_slices_cover_input_within_size_limit(sizes, limit):
    batches = [
        sizes[batch_slice]
        for batch_slice in arrays.iter_batch_slices(np.array(sizes, np.int64), limit)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(len(batch) == 1 or sum(batch) <= limit for batch in batches)


def test_indices_are_grouped_by_position_within_run():
    assert [
        indices.tolist()
        for indices in arrays.iter_indices_by_position(np.array([2, 0, 3]))
    ] == [[0, 2], [1, 3], [4]]
