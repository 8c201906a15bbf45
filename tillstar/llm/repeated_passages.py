"""Remove every byte of a passage of ``length`` bytes that already occurs earlier in the corpus.

Windows of ``length`` bytes are grouped by hashes, not sorted. Each window has an anchor,
the stretch of ``DIGIT`` bytes in it with the smallest hash, which depends on the window's
bytes alone, so equal windows have equal anchors.

1. Windows are grouped by anchor. Neighbouring windows share theirs, so
   there is one entry for about 35 bytes of text. Anchors that occur once are done.
2. Of repeated anchors, the text around them is compared as one
   piece where all their places agree, and window by window where they differ. All
   but the earliest of each group are repeats.
3. Every text drops the bytes that its repeats cover.

Tasks compare hashes of 64 bits. Groups are reduced to their earliest member in each
map task, so a passage shared by a third of all texts reaches a reducer once per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.llm.documents import read_documents
from tillstar.llm.hash_arrays import HashArrays, bucket_count, bucket_of, finished, gathered, pack, packed_schema, save, summed, unpack
from tillstar.llm.text_arrays import Block, blocks, mix
from tillstar.session import scratch_path

DIGIT = 32
#: Entries gathered before they are sent. Few of them are equal, so gathering more would cost memory and save little.
GATHERED = 500_000
_PLACE = np.uint64((1 << 31) - 1)
_NO_ID = -(1 << 63)
_UNIT = {"code": "u8", "doc": "i8", "text": "u4", "at": "u4", "run": "u4"}


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _anchored(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor's hash, hash of the text they span, first and last window, text's row."""
    digit = min(DIGIT, (length + 1) // 2)
    long = block.ends - block.starts >= length
    if not long.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    places = np.arange(len(block.data) - digit + 1)
    codes = block.hashes(places, places + digit)
    anchor = _smallest((codes & ~_PLACE) | places.astype(np.uint64), length - digit + 1) & _PLACE
    inside = np.zeros(len(block.data) + 2, np.int8)
    inside[block.starts[long]] += 1
    inside[block.ends[long] - length + 1] -= 1
    inside = np.cumsum(inside[: len(anchor)], dtype=np.int8) > 0
    differs = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(inside & np.append(True, differs | ~inside[:-1]))
    last = np.flatnonzero(inside & np.append(differs | ~inside[1:], True))
    row = np.searchsorted(block.starts, first, "right") - 1
    # The smallest hashes all begin with zeros; mixed again, they spread over the buckets.
    return mix(codes[anchor[first].astype(np.int64)]), block.hashes(first, last + length), first, last, row


def _texts_of(batch: pa.RecordBatch, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block's texts, and part of a hash of each, which tells texts with one id apart."""
    ids = batch["doc_id"][block.first : block.last].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    return ids, (block.hashes(block.starts, block.ends) >> np.uint64(32)).astype(np.uint32)


def _text_code(ids: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return mix(mix(ids.view(np.uint64)) + texts.astype(np.uint64))


def _split_first(units: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """The earliest unit of each code, and the others. Units at one place of one id count as the same."""
    order = np.lexsort((units["at"], units["doc"], units["code"]))
    units = {k: v[order] for k, v in units.items()}
    new = np.append(True, units["code"][1:] != units["code"][:-1])
    of = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (units["doc"] != units["doc"][of]) | (units["at"] != units["at"][of])
    return {k: v[new] for k, v in units.items()}, {k: v[later] for k, v in units.items()}


def _repeated_anchors(texts: DataFrame, length: int, folder: str, buckets: int) -> HashArrays:
    """Table of the anchors that occur twice or more, and whether the text around them differs."""

    def send(part):
        context, n = summed(part["context"], part["n"])
        order = np.argsort(part["context"])
        code = part["code"][order[np.searchsorted(part["context"][order], context)]]
        order = np.argsort(code)
        yield pack(bucket_of(code[order], buckets), {"code": code[order], "context": context[order], "n": n[order]})

    def anchors(batches):
        def parts():
            for x in batches:
                for b in blocks(x["text"]):
                    code, context, *_ = _anchored(b, length)
                    yield {"code": code, "context": context, "n": np.ones(len(code), np.int64)}

        yield from gathered(parts(), send, GATHERED)

    def merge(table):
        part = unpack(table, {"code": "u8", "context": "u8", "n": "i8"})
        order = np.argsort(part["code"])
        code, context, n = (v[order] for v in part.values())
        cuts = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        differs = np.minimum.reduceat(context, cuts) != np.maximum.reduceat(context, cuts)
        again = np.add.reduceat(n, cuts) >= 2
        save(folder, bucket := table["bucket"][0].as_py(), {"code": code[cuts][again], "differs": differs[again].astype(np.uint8)})
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "size": [int(again.sum())]})

    found = texts.mapInArrow(anchors, packed_schema(["code", "context", "n"])).groupBy("bucket").applyInArrow(merge, "bucket int, size long")
    return finished(folder, buckets, found.collect())


def _repeats(texts: DataFrame, length: int, anchors: HashArrays, folder: str, buckets: int) -> HashArrays:
    """Table of the runs of repeated windows, by the text that they are in."""

    def sent(units, first_bucket=0):
        """Repeats go to the bucket of their text, numbered from ``first_bucket``."""
        if not len(units["code"]):
            return None
        code = _text_code(units["doc"], units["text"])
        order = np.argsort(code)
        return pack(bucket_of(code[order], buckets) + first_bucket, {"code": code[order]} | {k: units[k][order] for k in list(_UNIT)[1:]})

    def send(part):
        first, later = _split_first(part)
        # In the order of texts, the entries' places compress well.
        bucket = bucket_of(first["code"], buckets)
        order = np.lexsort((first["at"], first["doc"], bucket))
        yield pack(bucket[order], {k: v[order] for k, v in first.items()})
        if later := sent(later, buckets):
            yield later

    def units(batches):
        def parts():
            for x in batches:
                for b in blocks(x["text"]):
                    code, context, first, last, row = _anchored(b, length)
                    distinct, which = np.unique(code, return_inverse=True)
                    found = anchors.find(distinct)
                    again = np.flatnonzero(found[which] >= 0)
                    if not len(again):
                        continue
                    differs = anchors.take("differs", found)[which[again]] > 0
                    context, first, run, row = context[again], first[again], (last - first + 1)[again], row[again]
                    ids, marks = _texts_of(x, b)
                    # Of equal pieces only the earliest is taken apart: it has the earliest places of their windows.
                    order = np.lexsort((first - b.starts[row], ids[row], context))
                    earliest = np.zeros(len(again), bool)
                    earliest[order[np.append(True, np.diff(context[order]) != 0)]] = True
                    apart = np.flatnonzero(differs & earliest & (run > 1))
                    step = np.arange(run[apart].sum()) - np.repeat(np.cumsum(run[apart]) - run[apart], run[apart])
                    window = np.repeat(first[apart], run[apart]) + step
                    row = np.concatenate([row, np.repeat(row[apart], run[apart])])
                    yield {
                        "code": np.concatenate([context, b.hashes(window, window + length)]), "doc": ids[row], "text": marks[row],
                        "at": (np.concatenate([first, window]) - b.starts[row]).astype(np.uint32),
                        "run": np.concatenate([run, np.ones(len(window), np.int64)]).astype(np.uint32),
                    }

        yield from gathered(parts(), send, GATHERED)

    schema = packed_schema(_UNIT)
    empty = pa.table({"bucket": pa.array([], pa.int32())} | {k: pa.array([], pa.binary()) for k in _UNIT})

    def resolve(table):
        bucket = table["bucket"][0].as_py()
        if bucket >= buckets:
            return table.set_column(0, "bucket", pa.array([bucket - buckets] * len(table), pa.int32()))
        rows = sent(_split_first(unpack(table, _UNIT))[1])
        return pa.Table.from_batches([rows]) if rows else empty

    def merge(table):
        part = unpack(table, _UNIT)
        order = np.lexsort((part["at"], part["code"]))
        code, at, run = part["code"][order], part["at"][order].astype(np.int64), part["run"][order].astype(np.int64)
        # Join runs that touch: a run begins where no earlier one of its text reaches.
        text = np.cumsum(np.append(False, code[1:] != code[:-1]))
        reach = np.maximum.accumulate((text << 33) + at + run)
        cuts = np.flatnonzero(np.append(True, (text[1:] << 33) + at[1:] > reach[:-1]))
        code, at, end = code[cuts], at[cuts], reach[np.append(cuts[1:], len(reach)) - 1] & ((1 << 33) - 1)
        n = np.searchsorted(code, code, "right") - np.arange(len(code))
        save(folder, bucket := table["bucket"][0].as_py(), {"code": code, "n": n, "at": at, "run": end - at})
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "size": [len(code)]})

    found = texts.mapInArrow(units, schema).groupBy("bucket").applyInArrow(resolve, schema).groupBy("bucket").applyInArrow(merge, "bucket int, size long")
    return finished(folder, buckets, found.collect())


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Extend removed bytes to the UTF-8 characters that they are part of."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    if len(leads) == len(data) or not len(leads):
        return gone
    leads[0] = 0
    return np.repeat(np.logical_or.reduceat(gone, leads), np.diff(leads, append=len(data)))


def remove_repeats(documents: DataFrame, length: int = 100, whole_characters: bool = False, folder: str | None = None) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also starts earlier.

    Earlier means in a text with a smaller ``doc_id``, or before it in the same text;
    strings may overlap, and are judged on the input. Rows that share an id count as
    one text, and a missing id as the smallest. A null text is empty.

    One row per input row: ``document`` (its columns other than ``text``), ``kept``
    (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).
    ``whole_characters`` also removes the rest of a character that a cut goes through.
    """
    folder = folder or scratch_path(documents.sparkSession, "repeats")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    buckets = bucket_count(documents)
    anchors = _repeated_anchors(texts, length, f"{folder}/anchors", buckets)
    repeats = _repeats(texts, length, anchors, f"{folder}/runs", buckets)

    def cut(batches):
        for x in batches:
            for b in blocks(x["text"]):
                codes = _text_code(*_texts_of(x, b))
                order = np.argsort(codes)
                found = repeats.find(codes[order])
                n = repeats.take("n", found)
                run = np.repeat(found, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                # Equal rows share their runs, so positions may go back; each is looked up once.
                runs, which = np.unique(run, return_inverse=True)
                begin = np.repeat(b.starts[order], n) + repeats.take("at", runs)[which]
                edge = np.bincount(begin, minlength=len(b.data) + 1).astype(np.int64)
                edge -= np.bincount(begin + repeats.take("run", runs)[which] + (length - 1), minlength=len(b.data) + 1)
                gone = np.cumsum(edge[:-1]) > 0
                if whole_characters:
                    gone = _whole_characters(b.data, gone)
                opens = gone & ~np.append(False, gone[:-1])
                full = b.starts[b.ends > b.starts]
                opens[full] = gone[full]
                before, spans = (np.append(0, np.cumsum(v)) for v in (gone, opens))
                removed = before[b.ends] - before[b.starts]
                left = np.append(0, np.cumsum(b.ends - b.starts - removed))
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(order), [None, pa.py_buffer(left), pa.py_buffer(b.data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [x["document"][b.first : b.last], kept.cast(pa.binary()), *map(pa.array, (b.ends - b.starts, removed, spans[b.ends] - spans[b.starts]))],
                    names=["document", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    document = F.struct(*(documents[c] for c in documents.columns if c != "text")).alias("document")
    rows = documents.select(document, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = StructType([rows.schema["document"]]).add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return rows.mapInArrow(cut, schema)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats earlier text, and a digest of what is left."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
