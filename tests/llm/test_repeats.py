import random

import numpy as np
import pytest

from sensorflow.llm import repeats
from sensorflow.llm.repeats import remove_repeats


def plain_removal(docs, length):
    """Brute force over every window: what is left of each text, removed bytes and removed runs."""
    first, result = {}, {}
    for key, text in sorted(docs):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        windows = [raw[i : i + length] for i in range(len(raw) - length + 1)]
        for i, window in enumerate(windows):
            if first.get(window, key) < key:
                gone[i : i + length] = b"\1" * length
        for window in windows:
            first.setdefault(window, key)
        kept = bytes(byte for byte, cut in zip(raw, gone, strict=True) if not cut)
        result[key] = (len(raw), gone.count(1), sum(map(bool, bytes(gone).split(b"\0"))), kept)
    return result


def check(docs, length=50):
    rows = remove_repeats(docs, length=length).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert got == plain_removal([(r.doc_id, r.text) for r in docs.collect()], length)


def test_odd_texts(odd_docs):
    check(odd_docs.where("length(text) < 10000 or text is null"))


@pytest.mark.parametrize("common", [0, 10**9])
def test_shared_passages_of_all_lengths(spark, monkeypatch, common):
    """With every repeated string taken as very common, and with none."""
    monkeypatch.setattr(repeats, "LEAST_COMMON", common)
    monkeypatch.setattr(repeats, "_FLUSH_ROWS", 400)
    dice = random.Random(3)
    prose = lambda n: "".join(dice.choice("abcdeé \n") for _ in range(n))
    passages = [prose(n) for n in (30, 49, 50, 51, 80, 400)] + ["ab" * 60, "x" * 200]
    docs = []
    for key in range(60):
        parts = [prose(dice.randint(0, 90)) if dice.random() < 0.5 else dice.choice(passages) for _ in range(6)]
        docs.append((key * 7 % 61, "".join(parts)))
    docs += [(100, docs[3][1]), (101, docs[3][1])]
    check(spark.createDataFrame(docs, "doc_id long, text string").repartition(4))
    check(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), length=20)


def test_picked_strings_spread_evenly_over_buckets():
    data = np.random.default_rng(5).integers(0, 256, 200_000).astype(np.uint8)
    names = repeats.picked_positions(data, np.array([0, len(data)]), 50, repeats.SEED_BYTES)[0]
    counts = np.bincount(repeats._buckets(names, 50).astype(np.int64), minlength=50)
    assert counts.max() < 1.5 * counts.mean() and counts.min() > 0.5 * counts.mean()


def test_carried_columns_and_whole_characters(spark):
    shared = "é" * 40
    docs = spark.createDataFrame([(1, shared, "a"), (2, "x" + shared[:26] + "y", "b"), (None, None, None)], "doc_id long, text string, kept_by string")
    rows = {r.doc_id: r for r in remove_repeats(docs, carry=["kept_by"], as_text=True).collect()}
    assert rows[2].kept == "xy" and rows[2].kept_by == "b" and rows[1].kept == shared
    assert rows[None].n_bytes == 0


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).count() == 0
