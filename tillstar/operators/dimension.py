"""Generic dimension builder and null-safe key lookup."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.keys import with_dense_key

# Rough bytes per attribute used to size a dimension before broadcasting it.
ASSUMED_BYTES_PER_ATTRIBUTE = 32


# A member is hot when it carries at least this share of a partition's worth of lines;
# there can be at most HOT_PER_PARTITION hot members per shuffle partition.
HOT_PER_PARTITION = 4

_HOT_KEY = "_hot_key"
_SPREAD = "_spread"


@dataclass
class Dimension:
    """A keyed dimension, its exact row count, and how many lines each member carries."""

    frame: DataFrame
    key: str
    attrs: list[str]
    rows: int
    member_lines: DataFrame | None = None
    total_lines: int = 0

    def estimated_bytes(self) -> int:
        return self.rows * (8 + ASSUMED_BYTES_PER_ATTRIBUTE * len(self.attrs))

    def fits_broadcast(self, spark) -> bool:
        limit = broadcast_limit(spark)
        return limit >= 0 and self.estimated_bytes() <= limit

    def hot_members(self, partitions: int) -> DataFrame | None:
        """Members carrying at least 1/(HOT_PER_PARTITION * partitions) of the lines.

        At most HOT_PER_PARTITION * partitions members can qualify, so the set has a
        size bound whatever the data; None when the line counts are unknown.
        """
        if self.member_lines is None or self.total_lines <= 0:
            return None
        threshold = max(2, self.total_lines // (HOT_PER_PARTITION * max(1, partitions)))
        return self.member_lines.where(F.col("_lines") >= threshold).select(self.key, *self.attrs)


def build_dimension(lines: DataFrame, attrs: list[str], key: str, pos_col: str, total_lines: int = 0) -> Dimension:
    """Distinct ``attrs`` tuples of ``lines``, keyed 1..N by first appearance.

    A member is its whole attribute tuple, nulls equal. The distinct step is a
    partial-then-final aggregate, so a hot member (say, the walk-in customer on a
    tenth of the lines) is combined map-side before the shuffle. The same
    aggregate counts each member's lines, which the lookup uses to keep hot
    members out of its shuffle.
    """
    members = lines.groupBy(*attrs).agg(F.min(pos_col).alias("_first_pos"), F.count(F.lit(1)).alias("_lines"))
    keyed, rows = with_dense_key(members, "_first_pos", key)
    return Dimension(keyed.select(key, *attrs), key, attrs, rows, keyed.select(key, *attrs, "_lines"), total_lines)


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_limit(spark) -> int:
    """Byte limit under which a dimension is broadcast to the lookup (-1 turns broadcasting off)."""
    import re

    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    m = re.fullmatch(r"(-?[0-9]+)\s*([a-z]*)", raw)
    if not m or m.group(2) not in _UNITS:
        return 10 << 20
    return int(m.group(1)) * _UNITS[m.group(2)]


def _renamed(frame: DataFrame, dim: Dimension) -> DataFrame:
    return frame.select(dim.key, *[F.col(a).alias(f"_d_{a}") for a in dim.attrs])


def _lookup(lines: DataFrame, right: DataFrame, dim: Dimension, also: tuple[str, ...] = ()) -> DataFrame:
    """Left join on the dimension's attributes, null equal to null, and on the columns ``also``, which go."""
    cond = reduce(lambda x, y: x & y, [lines[a].eqNullSafe(right[f"_d_{a}"]) for a in dim.attrs] + [lines[a] == right[f"_d{a}"] for a in also])
    return lines.join(right, cond, "left").drop(*[f"_d_{a}" for a in dim.attrs], *also, *[f"_d{a}" for a in also])


def attach_key(lines: DataFrame, dim: Dimension, row_key: str, drop_attrs: bool = True) -> DataFrame:
    """Left-join ``lines`` to ``dim`` on every attribute, null equal to null, adding its key.

    The dimension is broadcast when its exact row count puts it under the
    broadcast threshold. Otherwise members carrying a large share of the lines (a
    set with a size bound) are matched by a broadcast join. Their lines pass the
    shuffle join that follows too, but spread by ``row_key`` (1 or more, unique) rather
    than by their attributes, so a hot member never lands whole in one task. It is
    one branch, whatever the number of lookups: the lines are read once.
    """
    spark = lines.sparkSession
    if dim.fits_broadcast(spark):
        out = _lookup(lines, F.broadcast(_renamed(dim.frame, dim)), dim)
    else:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        hot = dim.hot_members(partitions)
        if hot is None or hot.limit(1).count() == 0:
            out = _lookup(lines, _renamed(dim.frame, dim), dim)
        else:
            tagged = _lookup(lines, F.broadcast(_renamed(hot, dim)), dim).withColumnRenamed(dim.key, _HOT_KEY)
            tagged = tagged.withColumn(_SPREAD, F.when(F.col(_HOT_KEY).isNull(), F.lit(0)).otherwise(F.col(row_key)))
            # Keys begin at 1, so this is 0 for every member: only lines of members that aren't hot can match.
            members = _renamed(dim.frame, dim).withColumn(f"_d{_SPREAD}", F.least(F.col(dim.key), F.lit(0)))
            out = _lookup(tagged, members, dim, (_SPREAD,))
            out = out.withColumn(dim.key, F.coalesce(dim.key, _HOT_KEY)).drop(_HOT_KEY)
    return out.drop(*dim.attrs) if drop_attrs else out
