import collections
import math
import re

import numpy as np

from sensorflow.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top):
    """Score every document for every item."""
    held = [(doc_id, collections.Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holders = collections.Counter(term for _, c in held for term in c)
    rows = []
    for item_id, text in set(items):
        scores = []
        for doc_id, counts in held:
            score = 0
            for term in terms(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    length = 75 + 25 * sum(counts.values()) * n_docs // total
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, i + 1, None if null else d, -s) for i, (s, null, d) in enumerate(sorted(scores)[:top])]
    return sorted(rows, key=repr)


def ranked(docs, items, **options):
    found = ranking.search_documents(docs, items, **options)
    return sorted((tuple(row) for row in found.select("item_id", "rank", "doc_id", "score").collect()), key=repr)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    """Made-up texts over a small vocabulary, with copies, ties, null ids, null texts and a very long one."""
    monkeypatch.setattr(ranking, "CHUNK_DOCS", 40)
    dice = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)] + ["É", "中文", "Don", "T"]
    draw = lambda size: " ".join(dice.choice(words, size, p=None)) if size else ""
    texts = [draw(int(n)) for n in dice.integers(0, 60, 400)]
    rows = [*enumerate(texts), (500, texts[3]), (501, texts[3]), (501, texts[3]), (None, texts[3]), (502, None), (503, draw(30_000))]
    items = [(i, draw(8)) for i in range(30)] + [(1, "w1 W1 w2"), (1, "w1 W1 w2"), (2, None), (3, ""), (4, "?!"), (None, "w5"), (5, texts[3])]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, rank string, query int").repartition(5)
    asked = spark.createDataFrame([(*item, 0) for item in items], "item_id long, text string, score int")
    expected = plain_ranking(rows, [item for item in items if item[1]], 7)
    assert ranked(docs, asked, top=7) == expected
    assert ranked(docs, asked, top=7, query_bytes=300) == expected  # several blocks of items


def test_empty_tables_and_text_ids(spark, no_docs):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert ranked(no_docs, items) == []
    docs = spark.createDataFrame([("b", "a"), ("a", "A"), ("c", "x")], "doc_id string, text string")
    assert ranked(docs, items.limit(0)) == []
    assert [row[:3] for row in ranked(docs, items)] == [(1, 1, "a"), (1, 2, "b")]
