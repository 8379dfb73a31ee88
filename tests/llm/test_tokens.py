"""Token files, packing and byte-level BPE against the tokenizer libraries."""

import os
import tempfile
from zlib import crc32

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import packing, simple8b


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.just(0), st.integers(0, 1), st.integers(0, 70_000), st.integers(0, 2**60 - 1)), max_size=3000))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    assert (simple8b.decode(*simple8b.encode(values), len(values)) == values).all()


def test_simple8b_packs_four_ids_of_fifteen_bits():
    words, _ = simple8b.encode(np.full(4096, 20_000))
    assert len(words) == 1024


def test_sum_of_squares_picks_the_least_sum():
    lengths = np.random.default_rng(3).integers(1, 21, 400)
    bins, offsets, room = packing.sum_of_squares(lengths, 20)
    left, counts = {}, np.zeros(21, int)
    for length, b, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist()):
        options = {}
        for gap in [g for g in range(length, 20) if counts[g]] + [20]:
            after = counts.copy()
            after[gap] -= gap < 20
            after[gap - length] += gap > length
            options[gap] = int((after**2).sum())
        gap = left.get(b, 20)
        assert offset == 20 - gap and options[gap] == min(options.values())
        counts[gap] -= gap < 20
        left[b] = gap - length
        counts[left[b]] += left[b] > 0
    assert [left[b] for b in range(len(room))] == room.tolist()
