import re

import numpy as np
import pyarrow as pa
import pytest

from sensorflow.llm import shingle_join
from sensorflow.llm.count_tree import CountTree, least_overlap
from sensorflow.llm.shingle_join import similar_documents
from sensorflow.llm.text_arrays import text_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def plain_groups(rows, percent=90):
    """Compare every document with every other."""
    sets = [plain_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted((d, len(sets[i]), least[group[i]] if sets[i] else d) for i, (d, _) in enumerate(rows))


def changed(words, dice, changes):
    words = list(words)
    for at in dice.integers(0, len(words), changes):
        words[at] = f"new{dice.integers(10**9)}"
    return " ".join(words)


def made_up_documents(dice):
    """Texts of many lengths, each with copies changed a little around the limit, and one with very many copies."""
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n ", "one", "One", "one two", "one two three", "one two three", "word " * 30_000, "é中 ß x y " * 4]
    for size in [3, 5, 9, 11, 12, 14, 20, 33, 60, 100, 150, 300, 900]:
        for _ in range(3):
            words = dice.choice(vocabulary, size)
            texts += [" ".join(words)] + [changed(words, dice, max(1, size * share // 300)) for share in (1, 3, 4, 5, 6, 8)]
            texts += [" ".join(words[: size * 19 // 20]), " ".join([*words, "more", "words"])]
    words = dice.choice(vocabulary, 100)
    return texts + [changed(words, dice, 1) for _ in range(80)] + [" ".join(words)]


@pytest.mark.parametrize("few", [True, False])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, few):
    if not few:
        monkeypatch.setattr(shingle_join, "MOST_BROADCAST", 0)
    texts = made_up_documents(np.random.default_rng(9 + few))
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)]
    rows += [rows[20], (5000, rows[21][1])]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, n long, key string").repartition(4)
    found = sorted(tuple(row) for row in similar_documents(docs).collect())
    assert found == plain_groups(rows)


def test_altered_copies_without_their_original(spark):
    """Each pair lies close to the limit, so some are linked only through others."""
    dice = np.random.default_rng(3)
    words = dice.choice([f"w{i}" for i in range(500)], 125)
    rows = [(i, changed(words, dice, 1)) for i in range(60)] + [(100 + i, changed(words, dice, 2)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(row) for row in similar_documents(docs).collect()) == plain_groups(rows)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_have_a_key_in_common(percent):
    """Random sets of all small sizes, with as many differences as the limit allows."""
    dice = np.random.default_rng(10)
    for size in [*range(5, 60), 200, 1000]:
        for _ in range(20):
            a = dice.integers(0, 2**63, size).astype(np.uint64)
            b = a[: max(1, -(-size * percent // 100))] if dice.random() < 0.5 else a.copy()
            if len(b) == size:
                swaps = max(k for k in range(size) if 100 * (size - k) >= percent * (size + k))
                b[dice.permutation(size)[:swaps]] = dice.integers(0, 2**63, swaps).astype(np.uint64)
            if set(a.tolist()) == set(b.tolist()):
                continue
            keys, owners = shingle_join._part_keys(np.r_[a, b], np.array([0, len(a), len(a) + len(b)]), percent)
            assert set(keys[owners == 0].tolist()) & set(keys[owners == 1].tolist()), (size, len(b))


def test_tree_finds_all_that_the_bound_allows():
    dice = np.random.default_rng(11)
    points = dice.poisson(np.repeat(dice.integers(1, 9, 5), 60)[:, None], (300, 32)).astype(np.int32)
    sizes = points.sum(axis=1)
    tree = CountTree(points, sizes, 70)
    for row in range(0, 300, 7):
        bound = np.minimum(points, points[row]).sum(axis=1)
        assert sorted(tree.search(row).tolist()) == np.flatnonzero(bound >= least_overlap(sizes, sizes[row], 70)).tolist()


def test_sets_of_a_chunk():
    texts = ["a b c d a b c", None, "A", "a b", "x  y\tz"]
    (_, _, data, offsets), = text_chunks(pa.array(texts))
    _, bounds = shingle_join.shingle_sets(data, offsets, 3)
    assert np.diff(bounds).tolist() == [len(plain_set(text)) for text in texts]


def test_no_documents(no_docs):
    assert similar_documents(no_docs).count() == 0
