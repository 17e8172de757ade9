import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillwatch.llm import simhash, words


@given(st.text("aB1é -.\n", max_size=80), st.integers(1, 30))
def test_blocks_change_nothing(text, size):
    whole, print_ = words.split_words(text), simhash.fingerprint(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "BLOCK_BYTES", size)
        patch.setattr(simhash, "BLOCK_BYTES", size)
        cut = words.split_words(text)
        for one, other in ((whole.starts, cut.starts), (whole.ends, cut.ends), (whole.hashes, cut.hashes),
                           (whole.beginnings(2), cut.beginnings(2)), (whole.shingles(2), cut.shingles(2))):
            assert np.array_equal(one, other)
        assert simhash.fingerprint(text) == print_


@pytest.mark.parametrize("work", [lambda t: words.split_words(t).beginnings(4), simhash.fingerprint])
def test_long_texts_need_little_memory(work):
    text = "some words of a very long text " * 1_000_000
    tracemalloc.start()
    work(text)
    assert tracemalloc.get_traced_memory()[1] < 500_000_000
    tracemalloc.stop()
