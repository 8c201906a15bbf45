"""Score texts with an interpolated modified Kneser-Ney bigram model counted over the corpus.

1. Count every word of the training texts into a vocabulary table.
2. Count every pair of neighbouring words and store them all, with how many different
   words precede each word, and how many pairs of each discount each word begins.
3. Score every text: each task maps the tables and looks its words up.

The tables are sorted hash arrays in the shared folder (``hash_arrays``), so nothing
that grows with the corpus passes through the driver, a broadcast or a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.hash_arrays import (
    HashArrays, bucket_count, bucket_of, finished, gathered, pack, packed_schema, save, summed, unpack,
)
from tillstar.llm.documents import crc_fold, read_documents
from tillstar.llm.text_arrays import LOWER, Block, blocks
from tillstar.session import scratch_path

#: Code of the token that ends each text; it is also what stands before a text's first word.
END = np.uint64(0x5851F42D4C957F2D)
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = np.uint64(pow(_SPREAD, -1, 1 << 64))
_IDS = np.uint64(0xFFFFFFFF)


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words with END after each text, and where each text begins."""
    begin, end, before = block.words()
    texts = np.arange(len(block.starts))
    tokens = np.full(len(begin) + len(texts), END)
    tokens[np.arange(len(begin)) + np.repeat(texts, np.diff(before))] = block.hashes(begin, end)
    return tokens, before[:-1] + texts


@dataclass(frozen=True)
class BigramModel:
    """Where the tables lie, and the model's few global numbers."""

    words: HashArrays
    pairs: HashArrays
    contexts: str
    tokens: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    pair_types: int
    new_word: float

    @property
    def vocabulary(self) -> int:
        return sum(self.words.sizes)


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts 1, 2 and 3 or more, from the counts of counts."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    found = (1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5)
    return tuple(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))


def _discount(count: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(count, 3).astype(np.int64)]


def _counts_of_counts(count: np.ndarray) -> list[int]:
    return [int((count == i).sum()) for i in (1, 2, 3, 4)]


def _count_words(texts: DataFrame, folder: str, buckets: int) -> tuple[HashArrays, int]:
    def send(part):
        code, n = summed(part["code"], part["n"])
        yield pack(bucket_of(code, buckets), {"code": code, "n": n})

    def count(batches):
        yield from gathered(
            (dict(zip(("code", "n"), np.unique(_tokens(b)[0], return_counts=True))) for x in batches for b in blocks(x["text"], LOWER)), send
        )

    def merge(table):
        part = unpack(table, {"code": "u8", "n": "i8"})
        code, n = summed(part["code"], part["n"])
        save(folder, bucket := table["bucket"][0].as_py(), {"code": code, "n": n})
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "size": [len(code)], "total": [int(n.sum())]})

    found = texts.mapInArrow(count, packed_schema(["code", "n"])).groupBy("bucket").applyInArrow(merge, "bucket int, size long, total long").collect()
    return finished(folder, buckets, ((b, n) for b, n, _ in found)), sum(x.total for x in found)


def train(texts: DataFrame, folder: str | None = None) -> BigramModel:
    """Count the model over ``texts`` (a column ``text``; null counts as empty).

    ``folder`` takes the tables and must be reachable by every executor; by default a
    new one below the checkpoint folder. Up to 2**32 distinct words are told apart.
    """
    folder = folder or scratch_path(texts.sparkSession, "bigrams")
    texts = texts.select(F.col("text").cast("binary").alias("text"))
    buckets = bucket_count(texts)
    words, tokens = _count_words(texts, f"{folder}/words", buckets)
    offsets = words.offsets

    def send(part):
        code, n = summed(part["code"], part["n"])
        yield pack(bucket_of(code, buckets), {"code": code, "n": n})

    def count(batches):
        def parts():
            for x in batches:
                for b in blocks(x["text"], LOWER):
                    distinct, which = np.unique(np.append(END, _tokens(b)[0]), return_inverse=True)
                    ids = words.find(distinct).astype(np.uint64)[which]
                    pairs, n = np.unique(((ids[:-1] << np.uint64(32)) | ids[1:]) * np.uint64(_SPREAD), return_counts=True)
                    yield {"code": pairs, "n": n}

        yield from gathered(parts(), send)

    fields = ("id", "before", "ones", "twos", "more")

    def merge(table):
        """Store the pairs; tell each word how many words precede it, and each context what its pairs are discounted."""
        part = unpack(table, {"code": "u8", "n": "i8"})
        code, n = summed(part["code"], part["n"])
        # Most pairs are rare, so a bucket's counts are as narrow as its largest allows.
        save(f"{folder}/pairs", bucket := table["bucket"][0].as_py(), {"code": code, "n": n.astype(np.min_scalar_type(n.max(initial=0)))})
        pair = code * _GATHER
        after, before = summed(pair & _IDS, np.ones(len(pair), np.int64))
        context, *sums = summed(pair >> np.uint64(32), *(x.astype(np.int64) for x in (n == 1, n == 2, n >= 3)))
        entries = summed(
            np.concatenate([after, context]),
            np.concatenate([before, np.zeros(len(context), np.int64)]),
            *(np.concatenate([np.zeros(len(after), np.int64), s]) for s in sums),
        )
        rows = pack(np.searchsorted(offsets, entries[0].astype(np.int64), "right") - 1, dict(zip(fields, entries)))
        about = np.array([bucket, len(code), len(code), *_counts_of_counts(n)], np.int64)
        return pa.concat_tables([pa.Table.from_batches([rows]), pa.Table.from_batches([pack(np.array([buckets]), {f: about[None] for f in fields})])])

    def settle(table):
        """Values of each word, in the order of the vocabulary; the rows past the last bucket are the pairs' statistics."""
        bucket = table["bucket"][0].as_py()
        if bucket == buckets:
            about = unpack(table, {"id": "i8"})["id"].reshape(-1, 7)
        else:
            part = unpack(table, {"id": "u8"} | {f: "i8" for f in fields[1:]})
            ids, *sums = summed(*part.values())
            values = {f: np.zeros(words.sizes[bucket], np.int64) for f in fields[1:]}
            for f, s in zip(values, sums):
                values[f][ids.astype(np.int64) - offsets[bucket]] = s
            save(f"{folder}/contexts", bucket, values)
            about = np.array([[-1, 0, int(values["before"].sum()), *_counts_of_counts(values["before"])]])
        return pa.table({"numbers": pa.array(about.tolist(), pa.list_(pa.int64()))})

    counted = texts.mapInArrow(count, packed_schema(["code", "n"])).groupBy("bucket").applyInArrow(merge, packed_schema(fields))
    found = np.array([x[0] for x in counted.groupBy("bucket").applyInArrow(settle, "numbers array<long>").collect()], np.int64).reshape(-1, 7)
    of_pairs, of_words = found[found[:, 0] >= 0], found[found[:, 0] < 0]
    types = int(of_words[:, 2].sum())
    by = discounts(*map(int, of_words[:, 3:].sum(0)))
    once, twice = (int(of_words[:, i].sum()) for i in (3, 4))
    spared = by[0] * once + by[1] * twice + by[2] * (sum(words.sizes) - once - twice)
    return BigramModel(
        words, finished(f"{folder}/pairs", buckets, of_pairs[:, :2].tolist()), f"{folder}/contexts", tokens,
        discounts(*map(int, of_pairs[:, 3:].sum(0))), by, types, (spared / types if types else 1.0) / (sum(words.sizes) + 1),
    )


def score(texts: DataFrame, model: BigramModel) -> DataFrame:
    """Log10 probabilities of whole texts, one row per row of ``texts`` (columns ``doc_id`` and ``text``).

    ``score`` is the model's; ``base_score`` is that of single words with one added to
    each count. ``n_tokens`` counts the words and one end, ``n_known`` those seen in
    training. A null text scores as an empty one: a single end.
    """
    outcomes = model.tokens + model.vocabulary + 1

    def probabilities(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distinct, which = np.unique(np.append(END, tokens), return_inverse=True)
        ids = model.words.find(distinct)
        seen = model.words.take("n", ids)
        before, *numbers = (model.words.take(f, ids, model.contexts) for f in ("before", "ones", "twos", "more"))
        word = np.maximum(before - _discount(before, model.word_discounts), 0) / max(model.pair_types, 1) + model.new_word
        left = np.where(seen > 0, sum(d * n for d, n in zip(model.pair_discounts, numbers)) / np.maximum(seen, 1), 1.0)
        h, w = which[:-1], which[1:]
        known = (ids[h] >= 0) & (ids[w] >= 0)
        pairs = ((ids[h][known].astype(np.uint64) << np.uint64(32)) | ids[w][known].astype(np.uint64)) * np.uint64(_SPREAD)
        pairs, pair = np.unique(pairs, return_inverse=True)
        n = model.pairs.take("n", model.pairs.find(pairs))
        p = left[h] * word[w]
        p[known] += np.maximum(n - _discount(n, model.pair_discounts), 0)[pair] / seen[h][known]
        return seen[w], np.log10((seen[w] + 1) / outcomes), np.log10(p)

    def scored(batches):
        for x in batches:
            for b in blocks(x["text"], LOWER):
                tokens, starts = _tokens(b)
                seen, base, own = probabilities(tokens)
                sums = [np.add.reduceat(v, starts) for v in (np.ones(len(tokens), np.int64), (seen > 0).astype(np.int64), base, own)]
                yield pa.RecordBatch.from_arrays([x["doc_id"][b.first : b.last], *map(pa.array, sums)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of those outside one fold of seven."""
    documents = read_documents(spark, tables_dir)
    held_out = crc_fold(7) == 2
    model = train(documents.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
