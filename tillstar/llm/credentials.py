"""Find credentials in texts, and tell live ones from examples by who else has them.

Patterns alone can't tell a leaked key from one that a manual prints: both look random.
Their owners can. A key from a manual is copied into many places, a live one stays with
its owner. So every candidate is hashed, and for each hash the corpus is asked how many
different owners and repositories have it. Values held by few owners count as live, all
others as examples. This also finds credentials that no pattern names: long random values
that stand alone in a text and belong to few owners.

Only hashes of the values are written; no table holds a credential in plain text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import stored
from tillstar.llm.lookups import look_up

#: Kinds of candidates in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "owned")
_OWNED = KINDS.index("owned")

_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
#: Long values without a name beside them; the look-behind keeps a run from being tried again from within.
_LONE = re.compile(rb"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
SHORTEST_ASSIGNED = 6

FOUND = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.string()), ("random", pa.bool_())]))
_FOUND_SQL = "array<struct<start:bigint,kind:int,end:bigint,value:string,random:boolean>>"


def looks_random(value: bytes) -> bool:
    """Letters and digits mixed, with six or more different characters: not a word, a number or a row of x."""
    return len(set(value)) >= 6 and any(48 <= c < 58 for c in value) and any(c >= 65 for c in value)


def matches(text: bytes) -> Iterator[tuple[int, int, int, bytes]]:
    """(start, kind, end, value) of all candidates in a UTF-8 text, in bytes and unordered.

    An assignment whose value is too short is passed over whole: its value isn't searched
    for another assignment. Values without a name count only outside all other matches.
    """
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_ASSIGNED]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    yield from found
    lone = [m for m in _LONE.finditer(text) if looks_random(m[0])]
    if lone:
        named = sorted((start, end) for start, _, end, _ in found)
        i, reached = 0, 0
        for m in lone:
            while i < len(named) and named[i][0] < m.end():
                reached = max(reached, named[i][1])
                i += 1
            if reached <= m.start():
                yield m.start(), _OWNED, m.end(), m[0]


def candidates(text: bytes) -> list[dict]:
    """All candidates of a text by start and kind, with places in characters and hashed values."""
    found = sorted(matches(text))
    if not found:
        return []
    places = np.array([(start, end) for start, _, end, _ in found])
    if not text.isascii():
        begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        places = np.concatenate([[0], np.cumsum(begins)])[places]
    return [
        {"start": start, "kind": kind, "end": end, "value": hashlib.blake2b(value.rstrip(b"."), digest_size=16).hexdigest(), "random": looks_random(value)}
        for (start, end), (_, kind, _, value) in zip(places.tolist(), found)
    ]


def find_candidates(documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """(row, doc_id, owner, repository, found) of every document; missing owners and repositories count as one."""

    def scan(batches):
        for x in batches:
            texts = (t.as_py() or b"" for t in x["text"])
            found = pa.array([candidates(t) for t in texts], FOUND)
            yield pa.RecordBatch.from_arrays([*(x[c] for c in ("row", "doc_id", "owner", "repository")), found], names=["row", "doc_id", "owner", "repository", "found"])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        text(owner).alias("owner"), text(repository).alias("repository"), F.col("text").cast("binary").alias("text"),
    )
    return rows.mapInArrow(scan, f"row long, doc_id long, owner string, repository string, found {_FOUND_SQL}")


def ownership(places: DataFrame, most_owners: int) -> DataFrame:
    """Each hashed ``value`` with its numbers of owners, repositories and places, and whether it counts as live.

    Counts of different owners are combined for each pair of value and owner first, so a
    value that stands in a third of all documents doesn't gather in one task.
    """
    held = places.groupBy("value").agg(
        F.count_distinct("owner").alias("n_owners"), F.count_distinct("repository").alias("n_repositories"),
        F.count(F.lit(1)).alias("n_places"), F.max("random").alias("random"),
    )
    return held.withColumn("live", F.col("random") & (F.col("n_owners") <= most_owners)).drop("random")


def scan(documents: DataFrame, owner: str, repository: str, most_owners: int = 2) -> DataFrame:
    """Credentials in every row of ``documents`` (``doc_id``, ``text`` and the two named columns).

    Returns ``doc_id``, ``spans`` (array of start, kind, end, live, n_owners and
    n_repositories, ordered by start and kind; characters, end exclusive). Spans of a
    named kind always stay; lone values only if they count as live, that is if they look
    random and at most ``most_owners`` owners have them. Null and empty texts have no spans.
    Repeated rows are scanned each; they share an owner, so they don't make a value common.
    """
    found = stored(find_candidates(documents, owner, repository), "credential-candidates")
    places = found.select("row", "owner", "repository", F.explode("found").alias("place")).select("row", "owner", "repository", "place.*")
    values = stored(ownership(places, most_owners), "credential-owners")
    judged = look_up(places.drop("owner", "repository", "random"), values.withColumn("carried", F.col("n_places")), "value", "carried")
    judged = judged.where((F.col("kind") < _OWNED) | F.col("live"))
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live", "n_owners", "n_repositories"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents, a document being a repository and its source the owner.

    Counts of each kind, a digest of the spans found by patterns, and all spans as text
    (``kind:start:end``, joined by commas). ``live`` lists those that count as live.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source", F.col("doc_id").alias("repository"))
    spans = F.col("spans")
    names = F.array(*(F.lit(k) for k in KINDS))
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return scan(documents, "source", "repository").select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in KINDS[:_OWNED]),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] < _OWNED)), 256).alias("base_sha256"),
        listed(spans).alias("spans"), listed(F.filter(spans, lambda s: s["live"])).alias("live"),
    )
