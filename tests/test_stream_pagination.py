"""Kept pages reported from a stream equal the batch cutoff, each reported once."""

import os
import random

import pytest
from slabflow.streaming import pagination as streams


def test_pages_are_followed_up_to_a_gap():
    for counts, want in [((3, 3, 2, 2), [1, 2, 3]), ((2, 3, 3), [1, 2]), ((3, 0, 3), [1]), ((0, 3), []), ((4,) * 5, [1, 2, 3, 4, 5])]:
        order = list(enumerate(counts, 1))
        random.Random(1).shuffle(order)
        page, n_items, waiting, kept, stopped = 0, 0, {}, [], False
        for number, count in order:
            waiting[number] = count
            new, stopped = ([], True) if stopped else streams.follow(page, n_items, waiting)
            kept += new
            page, n_items = kept[-1] if kept else (0, 0)
        assert [number for number, _ in kept] == want
