"""Join keys of shingle sets: similar sets share one, others seldom do."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.similar import band_starts, dealing, part_keys


def keys(hashes: np.ndarray, percent: int = 80) -> np.ndarray:
    own = int(np.searchsorted(band_starts(percent), len(hashes), side="right")) - 1
    return np.concatenate([part_keys(hashes, band, *dealing(band, percent)) for band in (own - 1, own)])


def test_a_few_common_phrases_do_not_make_large_sets_candidates():
    draw = np.random.default_rng(4)
    common = draw.integers(0, 1 << 63, 40).astype(np.uint64)
    sets = [np.unique(np.append(common, draw.integers(0, 1 << 63, 960).astype(np.uint64))) for _ in range(60)]
    _, times = np.unique(np.concatenate([keys(own) for own in sets]), return_counts=True)
    assert (times > 1).sum() <= 3


@pytest.mark.parametrize("size", [20, 60, 150, 300, 700, 3000])
def test_sets_at_the_threshold_share_a_key(size):
    draw = np.random.default_rng(size)
    shared = -(-160 * size // 180)
    for _ in range(100):
        pool = draw.integers(0, 1 << 63, 2 * size).astype(np.uint64)
        a, b = np.unique(pool[:size]), np.unique(np.append(pool[:shared], pool[size:2 * size - shared]))
        assert len(np.intersect1d(keys(a), keys(b)))
