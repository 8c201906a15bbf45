"""Score texts for toxicity by their nearest labelled examples.

1. Terms are sequences of five bytes within and across words, so that inflected forms
   share them. The vocabulary has every term that is at least twice as common among toxic
   examples as among all, however rare, and those that clearly speak for clean texts.
2. Examples and texts are compared by the cosine of their TF-IDF weights, times how
   closely each term goes with a class (from its chi-squared). So known insults outweigh
   rare words, but a text of rare insults is still found by an example that has them. The nearest
   examples are found exactly, by a block-max inverted index: for each term it knows the
   greatest weight within each block of examples, so most blocks are passed over because
   not even their bound reaches the nearest examples found so far.
3. The nearest examples vote, weighted by their cosine. The votes are added to a prior,
   the score of a text without evidence; this score and its weight are those that fit the
   examples best when each is scored by the others. So scores are calibrated, and little
   evidence says little.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import crc_fold, read_documents, sample_about, stored
from tillstar.llm.hash_arrays import gathered, summed
from tillstar.llm.text_arrays import LOWER, Block, blocks

#: Labelled documents that make up the examples, about.
EXAMPLES = 20_000
TERM_BYTES = 5
#: Least chi-squared of a term for clean texts: about one in 10**7 terms without any bearing reaches it.
SURE = 28.0
NEIGHBOURS = 16
BLOCK = 32
#: Weights tried for the prior, and scores tried for texts without evidence, as parts of the share of toxic examples.
PRIORS = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0)
BASES = (1.0, 0.3, 0.1, 0.03, 0.01, 0.003, 0.001)

_TEXT = np.where([i > 127 or chr(i).isalpha() for i in range(256)], LOWER, np.uint8(32)).astype(np.uint8)


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Terms of all texts as integers, and the text of each."""
    starts = np.flatnonzero(block.ends - block.starts >= TERM_BYTES)
    size = (block.ends - block.starts)[starts] - TERM_BYTES + 1
    codes = np.zeros(max(len(block.data) - TERM_BYTES + 1, 0), np.uint64)
    for i in range(TERM_BYTES):
        codes = (codes << np.uint64(8)) | block.data[i : i + len(codes)]
    text = np.repeat(starts, size)
    place = np.arange(size.sum()) + np.repeat(block.starts[starts] - (np.cumsum(size) - size), size)
    return codes[place], text


class Vocabulary:
    """Known terms in order, behind a table of bits that turns away almost all others."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.sort(codes.astype(np.uint64))
        self.shift = np.uint64(64 - max(18, len(codes).bit_length() + 4))
        self.bits = np.zeros(1 << (64 - int(self.shift)), bool)
        self.bits[self._bit(self.codes)] = True

    def _bit(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def counts(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, how often) for each term of each text, in the order of the texts."""
        codes, text = _terms(block)
        maybe = np.flatnonzero(self.bits[self._bit(codes)])
        codes, text = codes[maybe], text[maybe]
        term = np.minimum(np.searchsorted(self.codes, codes), max(len(self.codes) - 1, 0))
        known = self.codes[term] == codes if len(self.codes) else np.zeros(0, bool)
        terms = max(len(self.codes), 1)
        pairs, n = np.unique(text[known] * terms + term[known], return_counts=True)
        return pairs // terms, pairs % terms, n


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for ``size[0]`` places, then the same from first[1], and so on."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class BlockMaxIndex:
    """Postings of weighted terms, by term and block of examples, each with its greatest weight."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int):
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        cell = term[order] * (1 << 32) + self.example // BLOCK
        self.first = np.flatnonzero(np.diff(cell, prepend=-1))
        self.size = np.diff(self.first, append=len(cell))
        self.block = cell[self.first] & ((1 << 32) - 1)
        self.greatest = np.maximum.reduceat(self.weight, self.first) if len(cell) else self.weight
        self.cells = np.searchsorted(cell[self.first] >> 32, np.arange(terms + 1))
        self.examples = int(example.max()) + 1 if len(example) else 0

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the greatest sums of weight products, and the sums; equal ones by their place."""
        size = self.cells[term + 1] - self.cells[term]
        cell, by = _ranges(self.cells[term], size), np.repeat(weight, size)
        if not len(cell):
            return np.zeros(0, np.int64), np.zeros(0)
        bound = np.bincount(self.block[cell], by * self.greatest[cell])
        blocks_ = np.argsort(-bound, kind="stable")
        found, sums = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 2 + k // BLOCK
        while done < len(blocks_):
            reach = sums[k - 1] if len(sums) >= k else 0.0
            if bound[blocks_[done]] < reach * (1 - 1e-9) or bound[blocks_[done]] <= 0:
                break
            take = np.zeros(len(bound), bool)
            take[blocks_[done : done + step]] = True
            own = take[self.block[cell]]
            place = _ranges(self.first[cell[own]], self.size[cell[own]])
            score = np.bincount(self.example[place], np.repeat(by[own], self.size[cell[own]]) * self.weight[place])
            more = np.flatnonzero(score)
            found, sums = np.append(found, more[more != without]), np.append(sums, score[more[more != without]])
            order = np.lexsort((found, -sums))[:k]
            found, sums = found[order], sums[order]
            done, step = done + step, 2 * step
        return found, sums


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    value: np.ndarray
    index: BlockMaxIndex
    ids: list
    toxic: np.ndarray
    base: float
    prior: float

    def weights(self, text: np.ndarray, term: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Weights of the terms of each text, as a vector of length 1."""
        w = (1 + np.log(n)) * self.value[term]
        return w / np.sqrt(np.bincount(text, w * w))[text] if len(w) else w

    def score(self, found: np.ndarray, cosine: np.ndarray) -> float:
        return float((cosine @ self.toxic[found] + self.prior * self.base) / (cosine.sum() + self.prior))


def _vocabulary(examples: DataFrame) -> DataFrame:
    """(term, apart) of the terms that tell the classes apart, with their chi-squared for each example."""

    def send(part):
        code, *n = summed(part["code"], part["yes"], part["no"])
        yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), *map(pa.array, n)], names=["term", "yes", "no"])

    def count(batches):
        def parts():
            for x in batches:
                toxic = x["toxic"].to_numpy()
                for b in blocks(x["text"], _TEXT):
                    codes, text = _terms(b)
                    order = np.lexsort((text, codes))
                    codes, text = codes[order], text[order]
                    new = np.append(True, (codes[1:] != codes[:-1]) | (text[1:] != text[:-1]))[: len(codes)]
                    yes = toxic[b.first : b.last][text[new]].astype(np.int64)
                    code, *n = summed(codes[new], yes, 1 - yes)
                    yield dict(zip(("code", "yes", "no"), (code, *n)))

        yield from gathered(parts(), send)

    total = examples.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    yes, all_ = float(total[0] or 0), float(total[1])
    counts = examples.select("toxic", F.col("text").cast("binary").alias("text")).mapInArrow(count, "term long, yes long, no long")
    counts = counts.groupBy("term").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).withColumn("n", F.col("yes") + F.col("no"))
    apart = F.pow(F.col("yes") * (all_ - yes) - F.col("no") * yes, F.lit(2)) * all_ / (F.lit(yes * (all_ - yes)) * F.col("n") * (all_ - F.col("n")))
    if not 0 < yes < all_:
        return counts.select("term", F.lit(1.0).alias("apart")).limit(0)
    toxic = F.col("yes") / F.col("n") >= 2 * yes / all_
    clean = (F.col("no") / F.col("n") >= 2 * (1 - yes / all_)) & (apart >= SURE)
    return counts.where((toxic | clean) & (F.col("n") < all_)).select("term", (apart / all_).alias("apart"))


def train(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Index about ``examples`` labelled documents, or all if there are fewer.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0
    or 1). Rows without an id, a label or a text are left out. Of copies of a text, and
    of several labels of one id, a single one counts: toxic if any is.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = sample_about(labelled, examples, "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = stored(texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "toxicity-examples")
    found = _vocabulary(texts).toArrow().sort_by("term")
    vocabulary = Vocabulary(found["term"].to_numpy())

    def counted(batches):
        for x in batches:
            for b in blocks(x["text"], _TEXT):
                text, term, n = vocabulary.counts(b)
                cuts = np.searchsorted(text, np.arange(b.last - b.first + 1))
                split = lambda v: pa.array([v[i:j].astype(np.int32).tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([x["doc_id"][b.first : b.last], x["toxic"][b.first : b.last], split(term), split(n)], names=["doc_id", "toxic", "term", "n"])

    rows = texts.select("doc_id", "toxic", F.col("text").cast("binary").alias("text")).mapInArrow(counted, "doc_id long, toxic int, term binary, n binary").collect()
    rows.sort(key=lambda r: (r.term, r.doc_id))  # alike examples share blocks
    plain, rows = [r for r in rows if not r.term], [r for r in rows if r.term]
    size = np.array([len(r.term) // 4 for r in rows], np.int64)
    text = np.repeat(np.arange(len(rows)), size)
    term, n = (np.frombuffer(b"".join(r[c] for r in rows), np.int32).astype(np.int64) for c in ("term", "n"))
    documents_with = np.bincount(term, minlength=len(found))
    value = (np.log((len(rows) + len(plain) + 1) / (documents_with + 1)) + 1) * found["apart"].to_numpy()
    toxic = np.array([r.toxic for r in rows + plain], float)
    model = ToxicityModel(vocabulary, value, None, [r.doc_id for r in rows], toxic, 0.5, PRIORS[0])
    weight = model.weights(text, term, n)
    model.index = BlockMaxIndex(text, term, weight, len(found))
    ends = np.cumsum(size)
    others = [model.index.nearest(term[e - s : e], weight[e - s : e], NEIGHBOURS, i) for i, (s, e) in enumerate(zip(size, ends))]
    votes, cosines = np.zeros(len(toxic)), np.zeros(len(toxic))
    for i, (found_, cosine) in enumerate(others):
        votes[i], cosines[i] = cosine @ toxic[found_], cosine.sum()

    def misfit(prior: float, base: float) -> float:
        score = np.clip((votes + prior * base) / (cosines + prior), 1e-6, 1 - 1e-6)
        return -float(np.log(np.where(toxic > 0, score, 1 - score)).sum())

    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    model.prior, model.base = min(((p, share * b) for b in BASES for p in PRIORS), key=lambda fit: misfit(*fit))
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every row of ``documents`` (``doc_id``, ``text``), from 0 to 1, with its evidence.

    ``evidence`` lists the ``doc_id`` of the nearest examples, and ``cosines`` how near
    they are. Both are empty, and the score is that of texts without any known term, if
    the text is null or empty or has none.
    """

    def scored(batches):
        for x in batches:
            for b in blocks(x["text"], _TEXT):
                text, term, n = model.vocabulary.counts(b)
                weight = model.weights(text, term, n)
                rows = b.last - b.first
                scores, evidence, cosines = np.full(rows, model.base), [[]] * rows, [[]] * rows
                cuts = np.flatnonzero(np.diff(text, prepend=-1))
                for i, j in zip(cuts, np.append(cuts[1:], len(text))):
                    found, cosine = model.index.nearest(term[i:j], weight[i:j], NEIGHBOURS)
                    scores[text[i]] = model.score(found, cosine)
                    evidence[text[i]], cosines[text[i]] = [model.ids[e] for e in found], cosine
                yield pa.RecordBatch.from_arrays(
                    [x["doc_id"][b.first : b.last], pa.array(scores), pa.array(evidence, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float64()))],
                    names=["doc_id", "score", "evidence", "cosines"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double, evidence array<long>, cosines array<double>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside one fold of four."""
    documents, held_out = read_documents(spark, tables_dir), crc_fold(4) == 2
    model = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
