import math
import random
from collections import Counter, defaultdict

import pytest

from slabflow.llm import quality


def grams(text: str) -> list[bytes]:
    body = bytes(32 if 9 <= b <= 13 else b for b in text.encode())
    return [body[k:k + 4] for k in range(len(body) - 3)]


def brute_force(trusted: list[str], text: str) -> float | None:
    """Perplexity by the interpolated modified Kneser-Ney formulas, with dictionaries."""
    counts = {4: Counter(g for t in trusted for g in grams(t))}
    for order in (3, 2, 1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])
    discounts, followers = {}, {}
    for order, held in counts.items():
        n = {k: sum(c == k for c in held.values()) for k in (1, 2, 3, 4)}
        discounts[order] = [k / 2 if not (n[1] and n[2] and n[3]) else
                            max(0.0, k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]) for k in (1, 2, 3)]
        followers[order] = defaultdict(list)
        for gram, c in held.items():
            followers[order][gram[:-1]].append(c)

    def probability(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        order, shorter = len(gram), probability(gram[1:])
        after = followers[order].get(gram[:-1])
        if not after:
            return shorter
        cut = lambda c: discounts[order][min(c, 3) - 1]
        own = counts[order].get(gram, 0)
        return ((own - cut(own) if own else 0) + sum(map(cut, after)) * shorter) / sum(after)

    found = [math.log(probability(g)) for g in grams(text)]
    return math.exp(-sum(found) / len(found)) if found else None


@pytest.mark.parametrize("small", [False, True])
def test_perplexity_equals_the_formulas(spark, monkeypatch, small):
    if small:  # many blocks and slices
        monkeypatch.setattr(quality, "BLOCK_BYTES", 300)
    pick = random.Random(5)
    words = ["stone", "slab", "grün", "de", "la", "granite", "\t", "x", "ärger", "marble\nwhite"]
    rows = [(k, pick.choice(["en", "fr", None]), " ".join(pick.choices(words, k=pick.randint(1, 30)))) for k in range(60)]
    rows += [(60, "en", None), (61, "en", ""), (62, "fr", "abc"), (63, "xx", "no trusted text"), (64, "en", "slab " * 2000),
             (7, "en", "an id twice"), (7, "en", "an id twice"), (None, "en", "no id")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, lang STRING, text STRING")
    trusted = {k for k in range(40)}
    got = quality.perplexities(docs, docs.where("doc_id < 40")).collect()
    known = defaultdict(list)
    for key, lang, text in rows:
        if key in trusted:
            known[lang or ""].append(text or "")
    want = sorted((key, lang or "", brute_force(known[lang or ""], text or "")) for key, lang, text in rows if key is not None)
    order = lambda r: (r[0], r[1], r[2] or 0)
    got, want = sorted(((r[0], r[1], r[2]) for r in got), key=order), sorted(want, key=order)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert [r[2] for r in got] == [p if p is None else pytest.approx(p, rel=1e-9) for _, _, p in want]
