"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacities: each piece goes to the open bin that it fills
best. Where none has room, a bin opens at the length that costs least for each token
it can still expect to hold. In the end every bin shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.common import materialise, prepare

LENGTHS = (512, 1024, 2048, 4096)
# Pieces that one task packs together, on average.
_GROUP_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, one per token, one for attention."""
    return 16 + length + length * length / 16384


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of the given sizes, each 1 to the largest length.

    Returns each piece's bin and start within it, and each bin's length. Equal sizes
    are packed in the given order.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    rising = np.sort(sizes)
    total = np.append(0, np.cumsum(rising))
    bins, starts = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    used: list[int] = []
    rooms: list[tuple[int, int]] = []  # (room, minus the bin's number), sorted: of equal rooms the newest
    for done, i in enumerate(order.tolist()):
        size = int(sizes[i])
        at = bisect_left(rooms, (size, -len(used)))
        if at < len(rooms):
            room, minus = rooms.pop(at)
            target = -minus
        else:
            later = len(sizes) - done - 1  # the pieces still to come are the smallest ones

            def per_token(length: int) -> float:
                fits = min(later, bisect_right(rising, length - size))
                return cost(length) / min(length, size + int(total[fits]))

            room = min((x for x in lengths if x >= size), key=per_token)
            target = len(used)
            used.append(0)
        bins[i], starts[i] = target, used[target]
        used[target] += size
        if room > size:
            insort(rooms, (room - size, -target))
    return bins, starts, np.array([lengths[bisect_left(lengths, n)] for n in used], np.int64)


def pack_documents(spark: SparkSession, sizes: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place every token of ``sizes(doc_id, size)`` in a training sequence.

    Returns one row per piece: ``doc_id``, ``copy`` (0, 1, ... for rows repeated
    under one id), ``piece`` and ``from_token`` (where the piece begins in its
    document), ``size``, and its place ``bin_id``, ``bin_start``, ``bin_length``. A
    document longer than the largest length is cut into pieces of that length and a
    rest. Sizes that are null or below 1 have nothing to place and get no row; an
    empty table gives an empty result. Pieces are dealt into groups of about fifty
    thousand by a hash, and each group is packed by itself; reruns agree.
    """
    prepare(spark)
    most = max(lengths)
    rows = sizes.filter("size > 0").groupBy("doc_id", "size").agg(F.count(F.lit(1)).alias("n"))
    # Rows repeated under one id and size are told apart by their number.
    copies = rows.select("doc_id", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("copy"))
    pieces = copies.select("doc_id", "copy", F.col("size").alias("whole"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / most))).alias("piece")).select(
        "doc_id", "copy", "piece", (F.col("piece") * most).alias("from_token"),
        F.least(F.lit(most).cast("long"), F.col("whole") - F.col("piece") * most).alias("size"))
    pieces = materialise(spark, pieces, "pieces")
    groups = pieces.agg(F.ceil(F.count(F.lit(1)) / _GROUP_PIECES)).first()[0] or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "copy", "piece"), F.lit(groups)))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "copy", "piece", "size"], ignore_index=True)
        bins, starts, length = pack(frame["size"].to_numpy(), lengths)
        return frame.assign(bin_id=frame["group"].astype(str) + "-" + pd.Series(bins).astype(str), bin_start=starts,
                            bin_length=length[bins]).drop(columns="group")

    return dealt.groupBy("group").applyInPandas(
        run, "doc_id long, copy long, piece long, from_token long, size long, bin_id string, bin_start long, bin_length long")
