"""Resampling against plain Python over the same texts, all made up for these tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from slabflow.llm import resampling

TEXTS = ["One two  THREE", "", None, "é-É ß_x", "\n", "a" * 5000 + " b", "x", "漢字。かな 1st", "end", "a b " * 30_000]


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_features_of_every_text(longest):
    got = {k: [] for k in range(len(TEXTS))}
    sizes = {}
    for first, rows, words, row, bucket in resampling.feature_buckets(pa.array(TEXTS), longest, 1 << 32):
        sizes |= {first + k: n for k, n in enumerate(words.tolist())}
        for r, b in zip(row.tolist(), bucket.tolist()):
            got[first + r].append(b)
    for k, text in enumerate(TEXTS):
        words, runs = features(text, longest)
        assert sizes[k] == len(words) and Counter(got[k]) == Counter(zlib.crc32(f.encode()) for f in runs)


def test_draw_equals_plain_python(spark):
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{w}" for w in rng.zipf(1.5, int(n)) % 400) for n in rng.integers(0, 80, 300)] + TEXTS
    rows = [(int(k) * 3 - 50, t, "x", "x") for k, t in enumerate(texts)]
    target = [(None, " ".join(f"w{w}" for w in range(k, k + 30)), "x", "x") for k in range(10)] + [(None, None, None, None)]
    schema = "doc_id BIGINT, text STRING, score STRING, id STRING"
    got = {r["doc_id"]: tuple(r)[1:] for r in resampling.resample(spark.createDataFrame(rows, schema), spark.createDataFrame(target, schema), percent=20, buckets=100).collect()}
    count = lambda table: Counter(zlib.crc32(f.encode()) % 100 for r in table for f in features(r[1], 1)[1])
    s, t = count(rows), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
    want, chosen = {}, []
    for doc, text, *_ in rows:
        words, runs = features(text, 1)
        weight = sum(gain[zlib.crc32(f.encode()) % 100] for f in runs)
        draw = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        want[doc] = (len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296))))
        chosen += [(-want[doc][2], doc)] * (len(words) >= 20)
    rank = {doc: k + 1 for k, (_, doc) in enumerate(sorted(chosen)[:20 * len(chosen) // 100])}
    assert got == {doc: (*own, rank.get(doc)) for doc, own in want.items()} and len(rank) > 20


def test_odd_tables(spark):
    schema = "doc_id BIGINT, text STRING"
    rows = spark.createDataFrame([(None, "a " * 30), (1, "b " * 30), (1, "b " * 30), (2, None)], schema)
    got = resampling.resample(rows, rows.where("false"), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
    assert resampling.resample(rows.where("false"), rows).count() == 0
