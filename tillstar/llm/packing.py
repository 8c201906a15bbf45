"""Pack tokenised documents into training sequences without padding or mixing documents.

Each document is cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then the binary digits of the rest. A piece is a sequence of its
own. Sequences of equal length form a bucket, from which whole batches are drawn.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import read_documents
from tillstar.llm.text_arrays import blocks

#: A space with white space on both sides is the one kind that may stand inside a token.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
#: How byte-level tokenizers write a space.
_SPACE = "\u0120"
#: Words whose ids a worker remembers before it starts afresh.
_REMEMBERED = 400_000


class Encoder:
    """Token ids as bytes (little-endian, 32 bits each), of a byte-level BPE tokenizer file.

    This kind of tokenizer never joins a word to what stands before its leading space,
    so words are encoded once and remembered. Texts where that doesn't hold, and the
    rare texts with unusual runs of white space, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        sample = "To be, or\nnot  to be: that's 2 x 3"
        self.by_word = self.tokenizer.normalizer is None and self._by_word(sample) == self._whole([sample])[0]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _each_word(self, words: list[str]) -> list[bytes]:
        """Ids of each word behind a space: encoded as one text, and cut before the tokens that begin with a space."""
        text = " " + " ".join(words)
        ids = self._whole([text])[0]
        at = 4 * np.flatnonzero(self.opens_word[np.frombuffer(ids, "<u4")])
        if len(at) != len(words) or _INNER_SPACE.search(text):
            return self._whole([" " + w for w in words])
        return [ids[i:j] for i, j in zip(at.tolist(), [*at[1:].tolist(), len(ids)])]

    def _by_word(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if new := set(rest).difference(self.words):
            if len(self.words) > _REMEMBERED:
                self.words.clear()
                new = set(rest)
            new = list(new)
            self.words.update(zip(new, self._each_word(new)))
        return self._whole([first])[0] + b"".join(map(self.words.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        return self._by_word(text) if self.by_word and not _INNER_SPACE.search(text) else self._whole([text])[0]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for a worker's later tasks."""
    return Encoder(path)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, descending, none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack(documents: DataFrame, tokenizer: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the texts of ``documents`` (``doc_id``, ``text``) into sequences of token ids.

    ``tokenizer`` is the path of a tokenizer file that every executor has; ``end_id``
    closes each document; a null text has only this id. ``longest`` is a power of two.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens``, ``ids`` (little-endian, 32 bits each), ``sequence_id`` (unique) and
    ``offset`` in the sequence (0, as sequences are not shared).
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = int(end_id).to_bytes(4, "little")

    def cut(batches):
        encode = encoder(tokenizer).encode
        for x in batches:
            for b in blocks(x["text"]):
                data, rows, starts, lengths, totals, ids = b.data.tobytes(), [], [], [], [], []
                for row, (i, j) in enumerate(zip(b.starts.tolist(), b.ends.tolist()), b.first):
                    all_ids = encode(data[i:j].decode("utf-8", "replace")) + end
                    at = 0
                    for n in piece_lengths(len(all_ids) // 4, longest):
                        rows.append(row), starts.append(at), lengths.append(n), totals.append(len(all_ids) // 4)
                        ids.append(all_ids[4 * at : 4 * (at + n)])
                        at += n
                yield pa.RecordBatch.from_arrays(
                    [x["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(v, pa.int64()) for v in (starts, lengths, totals)), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    pieces = texts.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences to one folder per length, so that a reader fills batches from one bucket."""
    pieces.write.partitionBy("length").parquet(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences of at most 1024 tokens."""
    return digest(pack(read_documents(spark, tables_dir), default_tokenizer()))
