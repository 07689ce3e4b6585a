"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.session import ship_package, work_path

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and
# carriage return, the characters that bytes.split() cuts at.
WORD = r"[^\x20\x09-\x0D]+"

# Python workers receive at most this many bytes of rows at a time, whatever the
# length of single texts.
_BATCH_BYTES = "8m"


def prepare(spark: SparkSession) -> None:
    """Ready a session for the Python steps: code on the executors, bounded batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crc_bucket(column: str, buckets: int) -> Column:
    """A stable bucket number of an id: CRC-32 of its decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def slices(frames: Iterator[pd.DataFrame], column: str, chars: int = 300_000) -> Iterator[pd.DataFrame]:
    """Cut batches into runs of rows whose texts add up to about ``chars``.

    A single longer text is a slice of its own.
    """
    for frame in frames:
        if len(frame):
            size = frame[column].str.len().fillna(0).cumsum().to_numpy()
            cuts = (size // chars).astype("int64")
            edges = [0, *((cuts[1:] != cuts[:-1]).nonzero()[0] + 1).tolist(), len(frame)]
            for a, b in zip(edges, edges[1:]):
                yield frame.iloc[a:b].reset_index(drop=True)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of sorted rows so that no run of equal ``keys`` is cut."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if len(frame):
            own = frame[keys]
            other = (own != own.iloc[-1]).any(axis=1).to_numpy()
            cut = len(frame) - int(other[::-1].argmax()) if other.any() else 0
            if cut or held and (held[0][keys].iloc[0] != own.iloc[-1]).any():
                yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
                held = []
            held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)
