"""Suffix arrays against sorting all suffixes."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.suffixes import common_prefixes, suffix_array


def check(letters):
    text = np.array([x + 1 for x in letters] + [0])
    plain = text.tolist()
    expected = sorted(range(len(plain)), key=lambda i: plain[i:])
    order = suffix_array(text)
    assert order.tolist() == expected

    def common(i, j):
        n = 0
        while max(i, j) + n < len(plain) and plain[i + n] == plain[j + n]:
            n += 1
        return n

    assert common_prefixes(text, order, len(plain)).tolist() == [0] + [common(i, j) for i, j in zip(expected, expected[1:])]


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.lists(st.integers(0, 1), max_size=60), st.lists(st.integers(0, 30), max_size=60)))
def test_equals_sorted_suffixes(letters):
    check(letters)


def test_repetitive_and_long_texts():
    rng = np.random.default_rng(1)
    piece = rng.integers(0, 4, 150).tolist()
    for letters in ([], [3], [2] * 200, [1, 2] * 100, piece * 5, piece + [9] + piece, list(range(100)), list(range(100))[::-1]):
        check(letters)
