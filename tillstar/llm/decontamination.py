"""Find documents that contain benchmark items, word for word or with a few edits.

Texts are compared as sequences of words. A random walk over a sequence (Chakraborty,
Goldenberg and Koucky's embedding) repeats or passes each word by a hash of it, so that
sequences a few edits apart agree in most steps. A hash table keeps a few sampled steps
of each item; a window of an item's size that agrees in them is a candidate. Several
walks, and several samples of each, leave out very few. Candidates are then checked by
their exact edit distance.

Most windows need no walk: an item with k edits keeps all but 2k of its neighbouring
word pairs, so a window needs that many pairs that occur in any item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import read_documents
from tillstar.llm.text_arrays import LOWER, Block, blocks

#: Everything but letters, digits and the bytes of characters beyond ASCII parts words.
_GAPS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
#: First two bytes of characters from scripts without spaces: Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED = ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0B3))
#: Items of one or two words occur by chance and identify nothing. Those under five words allow no edits.
LEAST_WORDS = 3
#: Bytes of benchmark text that one pass over the documents takes along.
PASS_BYTES = 16 << 20
#: Walks over each window, samples of each walk, and steps of each sample.
WALKS, SAMPLES, STEPS = 8, 8, 3
#: Words, over all walks, that are walked at a time.
_WALKED = 1 << 20
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word, and the words before each text; a character of a script without spaces is a word."""
    begin, end, before = block.words(_GAPS)
    if len(block.data) < 2 or block.data.max() < 0xE0:
        return begin, end, before
    first_two = block.data[:-1].astype(np.int32) << 8 | block.data[1:]
    single = np.flatnonzero(np.any([(first_two >= low) & (first_two <= high) for low, high in _UNSPACED], axis=0))
    if not len(single):
        return begin, end, before
    after = single + np.where(block.data[single] == 0xF0, 4, 3)
    cuts = np.unique(np.concatenate([begin, single, after]))
    own = np.searchsorted(begin, cuts, "right") - 1
    inside = (own >= 0) & (cuts < end[own])
    cuts, own = cuts[inside], own[inside]
    return cuts, np.minimum(np.append(cuts[1:], len(block.data)), end[own]), np.append(np.searchsorted(cuts, block.starts), len(cuts))


def _pairs(words: np.ndarray) -> np.ndarray:
    return (words[:-1] * _NEXT + words[1:]) * _NEXT


def edits_within(item: list[int], words: list[int]) -> int:
    """Least number of word edits that turn ``item`` into some stretch of ``words`` (Myers' bit vectors)."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    least = distance
    for w in words:
        equal = places.get(w, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rises, falls = down | ~(horizontal | up) & full, up & horizontal
        distance += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = falls | ~(vertical | rises) & full, rises & vertical
        least = min(least, distance)
    return least


@lru_cache(maxsize=256)
def _steps(size: int) -> np.ndarray:
    """The steps of each sample of each walk over ``size`` words."""
    rng, last = np.random.default_rng(size), max(2 * size - 2, STEPS)
    return np.array([[rng.choice(last, STEPS, replace=False) for _ in range(SAMPLES)] for _ in range(WALKS)])


def _parts(windows, size: int) -> Iterator:
    """``windows`` in parts that are walked at a time."""
    many = max(1, _WALKED // (WALKS * size))
    return (windows[i : i + many] for i in range(0, len(windows), many))


def sampled(windows: np.ndarray) -> np.ndarray:
    """For each sample of each walk, its hash of every window; past its end, a walk meets zeros and stays."""
    n, size = windows.shape
    steps, walk = _steps(size), np.arange(WALKS)
    factors = (2 * np.arange(1, WALKS + 1, dtype=np.uint64) + np.uint64(1)) * _NEXT
    words = np.zeros((WALKS, n, size + 1), np.uint64)
    words[:, :, :size] = windows * factors[:, None, None]
    words ^= words >> np.uint64(32)
    at = np.arange(WALKS * n) * (size + 1)
    path = np.empty((steps.max() + 1, WALKS * n), np.int64)
    for step in range(len(path)):
        path[step] = at
        # One bit of a word's hash decides at each step; after 64 steps the bits are new.
        if step and step % 64 == 0:
            words *= _NEXT
            words ^= words >> np.uint64(32)
        at += ((words.take(at) >> np.uint64(step % 64)) & np.uint64(1)).view(np.int64)
    met = words.take(path.reshape(-1, WALKS, n)[steps, walk[:, None, None]]).reshape(WALKS * SAMPLES, STEPS, n)
    keys = np.repeat(np.arange(WALKS * SAMPLES, dtype=np.uint64)[:, None], n, axis=1)
    for k in range(STEPS):
        keys = (keys ^ met[:, k]) * _NEXT
        keys ^= keys >> np.uint64(31)
    return keys


@dataclass
class Items:
    """Benchmark items of one pass, with their hash tables by size of window."""

    ids: list
    words: list[np.ndarray]
    share: float
    bits: int = 0
    pairs: np.ndarray = field(default=None, repr=False)
    sizes: list[tuple] = field(default_factory=list, repr=False)

    def __post_init__(self):
        pairs = np.concatenate([_pairs(w) for w in self.words]) if self.words else np.zeros(0, np.uint64)
        self.bits = min(max(20, int(64 * len(pairs) + 1).bit_length()), 27)
        self.pairs = np.zeros(1 << self.bits, bool)
        self.pairs[pairs >> np.uint64(64 - self.bits)] = True
        left = sorted(range(len(self.words)), key=lambda i: len(self.words[i]))
        while left:
            size = len(self.words[left[0]])
            own = [i for i in left if len(self.words[i]) <= size * 5 // 4]
            left = left[len(own) :]
            keys = np.concatenate([sampled(np.stack([self.words[i][:size] for i in some])) for some in _parts(own, size)], axis=1).ravel()
            order = np.argsort(keys)
            self.sizes.append((size, self.allowed(len(self.words[own[-1]])), keys[order], np.tile(np.array(own, np.int32), WALKS * SAMPLES)[order]))

    def allowed(self, words: int) -> int:
        return int(words * self.share + 1e-9)

    def found_in(self, block: Block) -> Iterator[tuple[int, int, int]]:
        """(text's place in the block, item's place, edits) of every item in the block, once per text."""
        begin, end, before = words_of(block)
        if len(begin) < 2:
            return
        words = block.hashes(begin, end)
        known = self.pairs[_pairs(words) >> np.uint64(64 - self.bits)]
        inner = before[1:-1]
        known[inner[(inner > 0) & (inner < len(words))] - 1] = False  # pairs over the edge of a text
        if not known.any():
            return
        sums = np.append(0, np.cumsum(known))
        candidates = []
        for size, edits, keys, items in self.sizes:
            starts = np.arange(len(words))
            kept = sums[np.minimum(starts + size - 1, len(known))] - sums[np.minimum(starts, len(known))]
            for some in _parts(np.flatnonzero(kept >= max(1, size - 1 - 2 * edits)), size):
                row = np.searchsorted(before, some, "right") - 1
                places = some[:, None] + np.arange(size)
                windows = np.where(places < before[row + 1][:, None], words[np.minimum(places, len(words) - 1)], np.uint64(0))
                found = sampled(windows)
                first = np.searchsorted(keys, found)
                sample, window = np.nonzero(keys[np.minimum(first, len(keys) - 1)] == found)
                first = first[sample, window]
                many = np.searchsorted(keys, found[sample, window], "right") - first
                item = items[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
                window = np.repeat(window, many)
                candidates.append(np.stack([row[window], item, some[window]]))
        if not sum(c.shape[1] for c in candidates):
            return
        rows, items, starts = np.concatenate(candidates, axis=1)
        order = np.lexsort((starts, items, rows))
        rows, items, starts = rows[order], items[order], starts[order]
        new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (items[1:] != items[:-1])))
        for row, item, first, last in zip(rows[new].tolist(), items[new].tolist(), starts[new].tolist(), starts[np.append(new[1:], len(rows)) - 1].tolist()):
            own = self.words[item]
            edits = self.allowed(len(own))
            around = words[max(before[row], first - edits) : min(before[row + 1], last + len(own) + edits)]
            if np.isin(own, around).sum() < len(own) - edits:
                continue  # each word that the text lacks takes an edit
            if (distance := edits_within(own.tolist(), around.tolist())) <= edits:
                yield row, item, distance


def _passes(benchmark: DataFrame, share: float) -> Iterator[Items]:
    """The items in parts of about ``PASS_BYTES``, each small enough to send to every task."""
    rows = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // PASS_BYTES)
    for part in range(parts):
        ids, words = [], []
        items = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        for batch in items.to_batches():
            for b in blocks(batch["text"], LOWER):
                begin, end, before = words_of(b)
                codes = b.hashes(begin, end)
                for i, (low, high) in enumerate(zip(before[:-1], before[1:]), b.first):
                    if high - low >= LEAST_WORDS:
                        ids.append(batch["item_id"][i].as_py())
                        words.append(codes[low:high])
        if ids:
            yield Items(ids, words, share)


def find_items(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs of document and benchmark item where the document contains the item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Up to ``1 - similarity`` of an item's words may be inserted, dropped or replaced.
    Case and punctuation don't count, and each character of a script without spaces is a
    word. Items under three words and null texts are passed over.
    Returns ``doc_id``, ``item_id``, ``item_words`` and ``edits``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, item_id long, item_words int, edits int"
    found = documents.sparkSession.createDataFrame([], schema)

    def pairs_of(items: Items):
        def pairs(batches):
            for x in batches:
                for b in blocks(x["text"], LOWER):
                    hits = list(items.found_in(b))
                    if hits:
                        yield pa.RecordBatch.from_arrays([
                            x["doc_id"].take(pa.array([b.first + row for row, _, _ in hits])),
                            pa.array([items.ids[i] for _, i, _ in hits], pa.int64()),
                            pa.array([len(items.words[i]) for _, i, _ in hits], pa.int32()),
                            pa.array([d for *_, d in hits], pa.int32()),
                        ], names=["doc_id", "item_id", "item_words", "edits"])

        return pairs

    for items in _passes(benchmark, 1 - similarity):
        found = found.unionAll(texts.mapInArrow(pairs_of(items), schema))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, unchanged; see ``find_items``."""

    def clean_of(items: Items):
        def clean(batches):
            for x in batches:
                keep = np.ones(len(x), bool)
                texts = x.column(text)
                for b in blocks(texts.cast(pa.binary()) if pa.types.is_string(texts.type) else texts.cast(pa.large_binary()), LOWER):
                    keep[[b.first + row for row, _, _ in items.found_in(b)]] = False
                yield x.filter(pa.array(keep))

        return clean

    text = documents.columns.index("text")
    for items in _passes(benchmark, 1 - similarity):
        documents = documents.mapInArrow(clean_of(items), documents.schema)
    return documents


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents against all benchmark items, at a similarity of 0.8."""
    return find_items(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
