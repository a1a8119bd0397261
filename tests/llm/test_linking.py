"""Keys that bring similar sets together: similar ones always share one, others hardly ever."""

import numpy as np

from playmart.llm import linking


def _pairs(rnd, count, both, own):
    """Pairs of sets with ``both`` hashes in common and ``own`` of each one's own."""
    found = []
    for _ in range(count):
        h = rnd.integers(0, 2**64, both + 2 * own, dtype=np.uint64)
        found += [np.sort(h[:both + own]), np.sort(np.concatenate([h[:both], h[both + own:]]))]
    return found


def _meet(sets):
    keys = linking._keys(sets, linking.key_count(80))
    return (keys[::2] == keys[1::2]).any(axis=1)


def test_similar_sets_share_a_key():
    rnd = np.random.default_rng(3)
    assert _meet(_pairs(rnd, 300, both=80, own=10)).all()


def test_sets_with_a_common_passage_stay_apart():
    rnd = np.random.default_rng(4)
    assert _meet(_pairs(rnd, 300, both=60, own=100)).mean() < 0.02


def test_equal_and_tiny_sets_have_keys():
    one = np.array([5 << 40], np.uint64)
    assert _meet([one, one]).all()
    assert linking.key_count(100) == 1
