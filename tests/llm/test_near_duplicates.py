import random

import numpy as np
import xxhash

from sensorflow.llm.components import connected_components
from sensorflow.llm.simhash import links_within, near_links, simhash, simhash_groups, thresholds


def plain_simhash(text, width=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints, reach):
    """Brute force: the smallest index in reach of each fingerprint."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= reach:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_groups_of_odd_texts_match_brute_force(odd_docs):
    rows = {r.doc_id: r for r in simhash_groups(odd_docs).collect()}
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    prints = [plain_simhash(texts[i]) for i in range(len(texts))]
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == groups_of(prints, 4)


def test_empty_table(no_docs):
    assert simhash_groups(no_docs).count() == 0


def test_close_fingerprints_are_connected(spark):
    dice = random.Random(5)
    prints = [dice.getrandbits(64) for _ in range(40)]
    for start in prints[:15]:  # chains and dense clouds around some of them
        for _ in range(30):
            for bit in dice.sample(range(64), dice.randint(1, 5)):
                start ^= 1 << bit
            prints.append(start)
    prints = sorted(set(prints))
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = near_links(spark.createDataFrame(signed, "print long"), 4)
    roots = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    names = [roots.get(p, p) for (p,) in signed]
    expected = groups_of(prints, 4)
    assert len(set(zip(names, expected, strict=True))) == len(set(names)) == len(set(expected))


def test_large_group_gives_one_link_per_member():
    base = np.uint64(0x0123456789ABCDEF)
    cloud = np.unique(np.array([base ^ (np.uint64(1) << np.uint64(i)) ^ (np.uint64(1) << np.uint64(j)) for i in range(64) for j in range(i)]))
    a, b = links_within(np.zeros(len(cloud), np.int64), cloud, 4)
    assert len(a) == len(cloud) - 1
    assert (np.bitwise_count(a ^ b) <= 4).all()


def test_thresholds_add_up():
    groups = [list(range(21)), list(range(21, 42)), list(range(42, 64))]
    assert sum(thresholds(groups, np.full(64, 0.5), 10**6, 4)) == 4 - 3 + 1


def test_components_of_chain_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {199: 199, 200: 199}


def test_fingerprint_ignores_case_and_white_space():
    assert simhash("A  b\tC d e") == simhash("a b c D e") == plain_simhash("a b c d e")
