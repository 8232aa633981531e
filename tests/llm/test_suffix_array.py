"""Suffix arrays and common prefixes against plain sorting."""

from __future__ import annotations

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fleetlake.llm.suffix_array import common_prefixes, suffix_array


@settings(max_examples=400, deadline=None)
@given(st.binary(max_size=60) | st.text("ab", max_size=80).map(str.encode) | st.text("abc", max_size=12).map(lambda s: s.encode() * 9))
@example(b"\xff\x00" * 40)
def test_order_and_prefixes(data):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    shared = common_prefixes(text, order)
    for a, b in zip(order, order[1:]):
        n = 0
        while max(a, b) + n < len(data) and data[a + n] == data[b + n]:
            n += 1
        assert shared[b] == n
