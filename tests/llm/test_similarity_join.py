"""Components of similar texts against a comparison of all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from lumbung.llm import similarity_join


def changed(words, count, chosen):
    words = list(words)
    for place in chosen.sample(range(len(words)), count):
        words[place] = f"new{chosen.randrange(10**9)}"
    return words


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_ids(texts):
    """The least id that links lead to, by comparing all pairs."""
    sets, least = {key: shingle_set(text) for key, text in texts.items()}, {key: key for key in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((least[a], least[b]))
                least = {key: low if part == high else part for key, part in least.items()}
    return least


@pytest.mark.parametrize("cells", [similarity_join.BLOCK_CELLS, 1 << 11])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, cells):
    monkeypatch.setattr(similarity_join, "BLOCK_CELLS", cells)
    monkeypatch.setattr(similarity_join, "BLOCK_ROWS", 16)
    chosen, texts = random.Random(4), {}
    for group in range(3):
        base = [f"word{chosen.randrange(400)}" for _ in range(120)]
        for copy in range(60):  # most are too unlike each other, but chains of similar ones occur
            texts[100 * group + copy] = " ".join(changed(base, chosen.choice((1, 3, 4, 5, 6)), chosen))
        step = base
        for copy in range(60, 75):
            step = changed(step, 3, chosen)
            texts[100 * group + copy] = " ".join(step)
    texts |= {900: texts[0].upper(), 901: None, 902: " ", 903: "two words", 904: "Two  words"}
    found = similarity_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3))
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
    assert rows == {key: (len(shingle_set(texts[key])), low) for key, low in least_ids(texts).items()}


def test_overlaps_count_shared_values():
    numbers = np.random.default_rng(3)
    left, right = ([np.unique(numbers.integers(0, 9000, size)).astype(np.uint64) for size in sizes] for sizes in ((0, 5000, 40), (7000, 1, 300, 0)))
    assert similarity_join.overlaps(left, right).tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert not similarity_join.overlaps([], right).size


def test_links_join_each_pair_of_components_once():
    linked = np.ones((4, 4), dtype=bool)
    assert len(similarity_join.joining_links(linked, np.arange(4), np.arange(4))) == 3
    assert similarity_join.joining_links(linked, np.zeros(4, int), np.zeros(4, int)) == []
