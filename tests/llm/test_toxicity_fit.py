import tracemalloc

import numpy as np

from slabflow.llm.toxicity import fit_logistic


def test_fit_finds_the_optimum_and_holds_little_besides_its_entries():
    rng = np.random.default_rng(3)
    rows, width = 4000, 400
    held = rng.random((rows, width)) < 0.6
    scales, truth = rng.normal(size=width), rng.normal(size=width) / 8
    dense = held * scales
    labels = (rng.random(rows) < 1 / (1 + np.exp(-dense @ truth))).astype(float)
    columns = np.nonzero(held)[1].astype(np.uint16)
    tracemalloc.start()
    weights, bias = fit_logistic(held.sum(axis=1), columns, scales, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    error = 1 / (1 + np.exp(-(dense @ weights + bias))) - labels
    assert np.abs(error @ dense / rows + 1e-3 * weights).max() < 1e-4 and abs(error.mean()) < 1e-4
    assert peak < 20 * len(columns)
