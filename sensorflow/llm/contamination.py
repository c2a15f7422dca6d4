"""Find training documents that contain benchmark items.

The items form a small BM25 inverted index; every passage of every document is
a query.  Items lie in blocks, and a block whose maxima cannot reach the
threshold for a passage is skipped (block-max WAND).  What is retrieved is
verified on word order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.text_arrays import (
    ALPHANUMERIC,
    span_hashes,
    text_chunks,
    text_of,
    window_hashes,
    word_spans,
)
from sensorflow.session import prepare

SHINGLE = 5
_K1, _B = 1.2, 0.75  # the usual BM25 constants


def _words(text: str | None) -> np.ndarray:
    """Hashes of the words of one text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), ALPHANUMERIC)
    return span_hashes(data, starts, ends)


def _shingles(words: np.ndarray) -> np.ndarray:
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _expand(keys: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key its postings: the key's row and the posting's number."""
    counts = start[keys + 1] - start[keys]
    row = np.repeat(np.arange(len(keys)), counts)
    return row, np.arange(len(row)) + (start[keys] - np.cumsum(counts) + counts)[row]


class ItemIndex:
    """BM25 weights of the items' words, each item's summing to one, with maxima per block of items."""

    def __init__(self, items: list[tuple], block: int = 8) -> None:
        items = [(key, _words(question), _words(answer)) for key, question, answer in items]
        items = [item for item in items if len(item[1]) or len(item[2])]
        self.keys = [key for key, _, _ in items]
        self.parts = [(question, answer) for _, question, answer in items]
        bags = [np.unique(np.concatenate(parts), return_counts=True) for parts in self.parts]
        self.terms, df = np.unique(np.concatenate([b[0] for b in bags] or [np.zeros(0, np.uint64)]), return_counts=True)
        sizes = np.array([counts.sum() for _, counts in bags], dtype=float)
        self.longest = int(sizes.max(initial=1))
        rarity = np.log(1 + (len(items) - df + 0.5) / (df + 0.5))
        self.blocks = -(-len(items) // block)
        self.block = block
        # Words in over a tenth of the items are credited in full to every passage.
        self.common = df > max(1, 0.1 * len(items))
        self.credit = np.zeros(self.blocks)
        postings: list[tuple[int, int, float]] = []
        cells: dict[tuple[int, int], float] = {}
        for i, (words, counts) in enumerate(bags):
            at = np.searchsorted(self.terms, words)
            scale = _K1 * (1 - _B + _B * sizes[i] / sizes.mean())
            weight = rarity[at] * counts * (_K1 + 1) / (counts + scale)
            weight /= weight.sum()
            postings.extend(zip(at.tolist(), [i] * len(at), weight.tolist(), strict=True))
            self.credit[i // block] = max(self.credit[i // block], weight[self.common[at]].sum())
            for term, w in zip(at[~self.common[at]].tolist(), weight[~self.common[at]].tolist(), strict=True):
                cells[term, i // block] = max(cells.get((term, i // block), 0.0), w)
        order = sorted(cells)
        self.post_block = np.array([b for _, b in order], dtype=np.int64)
        self.post_max = np.array([cells[cell] for cell in order])
        self.post_start = np.searchsorted(np.array([t for t, _ in order], dtype=np.int64), np.arange(len(self.terms) + 1))
        postings.sort()
        self.item_of = np.array([i for _, i, _ in postings], dtype=np.int64)
        self.weight_of = np.array([w for _, _, w in postings])
        self.item_start = np.searchsorted(np.array([t for t, _, _ in postings], dtype=np.int64), np.arange(len(self.terms) + 1))
        self._hash_table()

    def _hash_table(self) -> None:
        """Slots by the low bits of a word's hash, for one lookup per corpus word in most cases."""
        self.mask = np.uint64((1 << max(12, int(len(self.terms) * 16).bit_length())) - 1)
        self.slot = np.full(int(self.mask) + 1, -1, np.int64)
        low = (self.terms & self.mask).astype(np.int64)
        self.slot[low] = np.arange(len(self.terms))
        self.crowded = np.zeros(int(self.mask) + 1, dtype=bool)
        self.crowded[low[self.slot[low] != np.arange(len(self.terms))]] = True

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """The term number of each word, or -1."""
        low = (words & self.mask).astype(np.int64)
        found = self.slot[low]
        found[(found >= 0) & (self.terms[found] != words)] = -1
        crowded = np.flatnonzero(self.crowded[low])
        at = np.minimum(np.searchsorted(self.terms, words[crowded]), len(self.terms) - 1)
        found[crowded] = np.where(self.terms[at] == words[crowded], at, -1)
        return found

    def bounds(self, terms: np.ndarray, cell: np.ndarray, cells: int) -> np.ndarray:
        """Per cell of words and block, the most that any item of the block can score from them."""
        rare = np.flatnonzero(~self.common[terms])
        row, post = _expand(terms[rare], self.post_start)
        place = cell[rare][row] * self.blocks + self.post_block[post]
        return np.bincount(place, self.post_max[post], minlength=cells * self.blocks).reshape(cells, self.blocks)

    def scores(self, terms: np.ndarray, passage: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """The share of weight found of each item, for the wanted pairs of passage and block.

        ``pairs[passage, block]`` numbers the wanted pairs and is -1 elsewhere.
        Each word of a passage counts once.
        """
        distinct = np.unique(passage * len(self.terms) + terms)
        row, post = _expand(distinct % len(self.terms), self.item_start)
        item = self.item_of[post]
        pair = pairs[(distinct // len(self.terms))[row], item // self.block]
        met = pair >= 0
        place = pair[met] * self.block + item[met] % self.block
        total = np.bincount(place, self.weight_of[post][met], minlength=(int(pairs.max()) + 1) * self.block)
        return np.minimum(total.reshape(-1, self.block), 1.0)

    def overlap(self, item: int, passage: np.ndarray) -> tuple[float, float | None]:
        """Shares of the question's and of the answer's shingles that the passage holds."""
        shares: list[float | None] = []
        for words in self.parts[item]:
            if not len(words):
                shares.append(None)
                continue
            held = window_hashes(passage, min(SHINGLE, len(words)))
            shares.append(float(np.isin(_shingles(words), held).mean()))
        return shares[0] if shares[0] is not None else 1.0, shares[1]


def _search(index: ItemIndex, data: np.ndarray, offsets: np.ndarray, threshold: float, overlap: float) -> Iterator[tuple]:
    """``(text, item, score, question share, answer share, first word)`` for every verified match of a chunk."""
    starts, ends, begins = word_spans(data, offsets, ALPHANUMERIC)
    if not len(starts):
        return
    words, owner = span_hashes(data, starts, ends), text_of(begins)
    span = index.longest
    per_text = -(-np.diff(begins) // span)  # cells of as many words as the longest item; a passage is two cells
    first_cell = np.cumsum(per_text) - per_text
    cell = first_cell[owner] + (np.arange(len(words)) - begins[owner]) // span
    cells = int(per_text.sum())
    terms = index.lookup(words)
    known = np.flatnonzero(terms >= 0)
    terms, cell = terms[known], cell[known]
    bounds = index.bounds(terms, cell, cells)
    cell_text = np.repeat(np.arange(len(per_text)), per_text)
    goes_on = np.r_[cell_text[1:] == cell_text[:-1], False]
    bounds[:-1] += np.where(goes_on[:-1, None], bounds[1:], 0)
    at, block = np.nonzero(bounds + index.credit >= threshold)
    if not len(at):
        return
    pairs = np.full(bounds.shape, -1, np.int64)
    pairs[at, block] = np.arange(len(at))
    wanted = (pairs >= 0).any(axis=1)
    here = wanted[cell]
    before = (cell > 0) & wanted[cell - 1] & goes_on[cell - 1]
    scores = index.scores(np.r_[terms[here], terms[before]], np.r_[cell[here], cell[before] - 1], pairs)
    for pair, nth in zip(*np.nonzero(scores >= threshold), strict=True):
        text, item = int(cell_text[at[pair]]), int(block[pair]) * index.block + int(nth)
        begin = begins[text] + (at[pair] - first_cell[text]) * span
        question, answer = index.overlap(item, words[begin : min(begin + 2 * span, begins[text + 1])])
        if question >= overlap and (answer is None or answer >= overlap):
            yield text, item, float(scores[pair, nth]), question, answer, int(begin - begins[text])


def contaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    threshold: float = 0.6,
    overlap: float = 0.8,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per document and benchmark item that it contains.

    A passage is retrieved for an item if the words they share carry at least
    ``threshold`` of the item's BM25 weight, and counts if it also holds at
    least ``overlap`` of the question's five-word shingles and, where there is
    an answer, of the answer's.  Punctuation and case, in any script, do not
    matter.  Returns ``id_col``, ``item_col``, ``score``,
    ``question_overlap``, ``answer_overlap`` and ``passage_word`` (where the best passage begins).

    The index goes to every task.  Items beyond ``index_bytes`` of text are
    searched in several passes, each with an index within that bound and with
    its own word statistics.

    Null or empty texts and items match nothing.  Rows that repeat an id are
    one document.  Other columns are ignored; an empty table on either side
    gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    wanted = items.select(
        F.col(item_col).alias("item"),
        F.lower(question_col).alias("question"),
        (F.lower(answer_col) if answer_col else F.lit(None).cast("string")).alias("answer"),
    )
    size = wanted.agg(F.sum(F.length(F.concat_ws("", "question", "answer")))).first()[0] or 0
    passes = 1 + size // index_bytes
    kinds = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, score double, question double, answer double, word long"

    def search(part: DataFrame) -> DataFrame:
        rows = sorted(map(tuple, part.distinct().collect()), key=repr)  # within index_bytes
        index = spark.sparkContext.broadcast(ItemIndex(rows))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in batches:
                if not known.keys:
                    continue
                for first, _, data, offsets in text_chunks(batch.column(1)):
                    found = list(_search(known, data, offsets, threshold, overlap))
                    if not found:
                        continue
                    text, item, *rest = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array([first + t for t in text])),
                            pa.array([known.keys[i] for i in item], item_type),
                            *(pa.array(c, pa.float64()) for c in rest[:3]),
                            pa.array(rest[3], pa.int64()),
                        ],
                        ["id", "item", "score", "question", "answer", "word"],
                    )

        return docs.select(F.col(id_col), F.lower(text_col)).mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(items.schema[item_col].dataType)
    slices = [wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.union, map(search, slices))
    best = F.max(F.struct("question", "answer", "score", (-F.col("word")).alias("before")))
    return found.groupBy("id", "item").agg(best.alias("best")).select(
        F.col("id").alias(id_col),
        F.col("item").alias(item_col),
        "best.score",
        F.col("best.question").alias("question_overlap"),
        F.col("best.answer").alias("answer_overlap"),
        (-F.col("best.before")).alias("passage_word"),
    )
