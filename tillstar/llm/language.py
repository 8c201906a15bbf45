"""Predict the language of a text: first its family, then the language within the family.

Both steps use linear support vector machines, one for each pair of families and one for
each pair of languages in a family. So closely related languages are told apart by
machines that saw only them. Features are the shares of hashed three-byte sequences in
the whole text, with letters lower-cased and other ASCII characters as spaces.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import crc_fold, read_documents, stored
from tillstar.llm.text_arrays import LOWER, Block, blocks

#: Families of languages by their ISO 639-1 codes. Any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu", "se"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FEATURES = 4096
#: Labelled documents of each language that the machines learn from, about.
EXAMPLES = 1000
UNDETERMINED = "und"

_LETTERS = np.where([i > 127 or chr(i).isalpha() for i in range(256)], LOWER, np.uint8(32)).astype(np.uint8)


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def _features(block: Block) -> np.ndarray:
    """Feature of the three bytes that begin at each place."""
    b = np.append(block.data, np.array([32, 32], np.uint8)).astype(np.uint32)
    return (((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64)


@dataclass
class Choice:
    """Picks one of ``classes`` by a machine for each pair; the first class of a pair is its positive side."""

    classes: list[str]
    weights: dict[tuple[int, int], tuple[np.ndarray, float]] = field(default_factory=dict)

    def pick(self, mean) -> tuple[np.ndarray, np.ndarray]:
        """Place of the class that wins most pairs, and a confidence of 0 to 1; ``mean`` averages weights over texts."""
        votes, least = 0.0, None
        for (i, j), (weights, bias) in self.weights.items():
            margin = np.tanh(mean(weights) + bias)
            if least is None:
                votes, least = np.zeros((len(margin), len(self.classes))), np.ones((len(margin), len(self.classes)))
            for c, m in ((i, margin), (j, -margin)):
                votes[:, c] += np.sign(m) + m / len(self.classes) / 2  # margins settle ties
                least[:, c] = np.minimum(least[:, c], m)
        if least is None:
            ones = np.ones_like(mean(np.zeros(FEATURES)))
            return np.zeros(len(ones), np.int64), ones
        best = votes.argmax(1)
        return best, (least[np.arange(len(best)), best] + 1) / 2


@dataclass
class LanguageModel:
    families: Choice
    languages: list[Choice]


def _machine(examples: DataFrame, positive: list[str], negative: list[str]) -> tuple[np.ndarray, float]:
    rows = examples.where(F.col("lang").isin(positive + negative)).select(F.col("lang").isin(positive).cast("double").alias("label"), array_to_vector("features").alias("features"))
    fitted = LinearSVC(maxIter=20, regParam=0.01).fit(rows)
    return fitted.coefficients.toArray(), float(fitted.intercept)


def train(documents: DataFrame, examples: int = EXAMPLES) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    About ``examples`` different texts of each language are used, chosen by a hash; a
    language with fewer is used whole. Copies of a text count once, so a much-copied text
    can't crowd out the others. The machines are fitted by Spark.
    """
    known = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = dict(known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    chosen = [(F.col("lang") == lang) & (place < int(min(1.0, examples / n) * (1 << 30))) for lang, n in counts.items()]

    def shares(batches):
        for x in batches:
            for b in blocks(x["text"], _LETTERS):
                code = _features(b)
                rows = [np.bincount(code[i:j], minlength=FEATURES) / max(j - i, 1) for i, j in zip(b.starts, b.ends)]
                yield pa.RecordBatch.from_arrays([x["lang"][b.first : b.last], pa.array(rows, pa.list_(pa.float64()))], names=["lang", "features"])

    if not counts:
        return LanguageModel(Choice([]), [])
    picked = chosen[0]
    for c in chosen[1:]:
        picked = picked | c
    rows = stored(known.where(picked).distinct().select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(shares, "lang string, features array<double>"), "language-examples")
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    names = sorted({family(x) for x in languages})
    members = [[x for x in languages if family(x) == name] for name in names]
    families = Choice(names, {(i, j): _machine(rows, members[i], members[j]) for i, j in combinations(range(len(names)), 2)})
    return LanguageModel(families, [
        Choice(own, {(i, j): _machine(rows, [own[i]], [own[j]]) for i, j in combinations(range(len(own)), 2)}) for own in members
    ])


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _languages_of(b: Block, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The most likely language of each text of a block, and its score."""
    code = _features(b)
    size = np.maximum(b.ends - b.starts, 1)

    def mean(weights):
        sums = np.append(0.0, np.cumsum(weights[code]))
        return (sums[b.ends] - sums[b.starts]) / size

    best, sure = model.families.pick(mean)
    names, scores = np.empty(len(best), object), np.zeros(len(best))
    for f, own in enumerate(model.languages):
        which, certain = own.pick(mean)
        names[best == f] = np.array(own.classes, object)[which[best == f]]
        scores[best == f] = (sure * certain)[best == f]
    return names, scores


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``documents``: ``document`` (its columns), ``lang_pred`` and ``score``.

    The prediction is a learned language, or ``und`` with score 0 if the text is null or
    has no letter, or nothing was learned. Only the text is looked at.
    """

    def predicted(batches):
        for x in batches:
            for b in blocks(x["text"], _LETTERS):
                names, scores = _languages_of(b, model)
                lettered = x["lettered"][b.first : b.last].to_numpy(zero_copy_only=False)
                names[~lettered], scores[~lettered] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays([x["document"][b.first : b.last], pa.array(names, pa.string()), pa.array(scores)], names=["document", "lang_pred", "score"])

    lettered = _has_letter() if model.languages else F.lit(False)
    rows = documents.select(F.struct("*").alias("document"), F.col("text").cast("binary").alias("text"), lettered.alias("lettered"))
    return rows.mapInArrow(predicted, rows.select("document").schema.add("lang_pred", "string").add("score", "double"))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told, those with at least one letter; a missing ``lang`` is filled in.

    Labelled rows keep their ``lang``, and all other columns stay as they are. If nothing
    was learned, as from a corpus without labels, a missing ``lang`` stays null. Only the
    texts are sent to Python, and only the languages come back.
    """
    told = documents.where(_has_letter())
    if not model.languages:
        return told

    @F.arrow_udf("string")
    def language_of(texts: pa.Array) -> pa.Array:
        names = [_languages_of(b, model)[0] for b in blocks(texts, _LETTERS)]
        return pa.array(np.concatenate(names) if names else [], pa.string())

    return told.withColumn("lang", F.coalesce("lang", language_of(F.col("text").cast("binary"))))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from those outside one fold of four."""
    held_out = crc_fold(4) == 2
    model = train(spark.read.parquet(f"{tables_dir}/documents.parquet").where(~held_out))
    found = predict(read_documents(spark, tables_dir), model).select("document.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
