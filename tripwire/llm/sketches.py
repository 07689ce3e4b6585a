"""Document fingerprints: all shingle hashes below a fixed share of the hash range.

Such a sketch samples the shingles themselves, not a fixed number per document. It
grows with the document, sketches of parts merge by union, and the share of one
sketch that another holds estimates how much of one text the other contains, even
if one is far longer. Short texts keep all of their hashes, as an eighth of a few says little.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.common import prepare
from tripwire.llm.shingles import shingle_hashes

_SLICE_CHARS = 300_000

# Share of the hash range that a long text's sketch covers.
SHARE = 1 / 8


def _limit(share: float) -> np.uint64:
    return np.uint64(int(share * 2**64) - 1)


def sketch(texts: list[str | None], words: int = 5, share: float = SHARE, short: int = 128) -> list[np.ndarray]:
    """Sorted hashes below ``share`` of the range for each text, without repeats.

    A text of up to ``short`` shingles keeps all of its hashes, as does one that has
    none below the share. Only a null text or one without words has an empty sketch.
    """
    hashes, count = shingle_hashes(texts, words)
    low = hashes <= _limit(share)
    seen = np.append(0, np.cumsum(low))
    ends = np.cumsum(count)
    whole = (count <= short) | (seen[ends] == seen[ends - count])
    low |= np.repeat(whole, count)
    owner = np.repeat(np.arange(len(texts)), count)[low]
    kept = hashes[low]
    order = np.lexsort((kept, owner))
    kept, owner = kept[order], owner[order]
    first = np.append(True, (kept[1:] != kept[:-1]) | (owner[1:] != owner[:-1]))[:len(kept)]
    kept, owner = kept[first], owner[first]
    return np.split(kept, np.searchsorted(owner, np.arange(1, len(texts))))


def _alike(a: np.ndarray, b: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Both sketches at the smaller of their shares: one without a hash above ``share`` may have left such hashes out."""
    limit = _limit(share)
    if len(a) and len(b) and min(a[-1], b[-1]) <= limit:
        return a[a <= limit], b[b <= limit]
    return a, b


def merge(a: np.ndarray, b: np.ndarray, share: float = SHARE) -> np.ndarray:
    """Sketch of two texts together; shingles across their border are missing."""
    return np.union1d(*_alike(a, b, share))


def containment(a: np.ndarray, b: np.ndarray, share: float = SHARE) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has: 1 for two empty sketches, 0 if only one is empty."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    a, b = _alike(a, b, share)
    return len(np.intersect1d(a, b, assume_unique=True)) / max(len(a), 1)


def likeness(a: np.ndarray, b: np.ndarray, share: float = SHARE) -> float:
    """The larger of the two containments: 1 if one text lies within the other."""
    return max(containment(a, b, share), containment(b, a, share))


def to_text(hashes: np.ndarray) -> str:
    """Sixteen hexadecimal digits per hash."""
    return hashes.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64)


def fingerprint_texts(spark: SparkSession, docs: DataFrame, columns: list[str], compare: list[tuple[str, str]] = (),
                      words: int = 5, share: float = SHARE, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Fingerprint several text columns of each row and compare some of them.

    Returns the columns ``keep``, ``<column>_fingerprint`` for each column and
    ``<a>_<b>_likeness`` for each pair to compare. Equal texts have equal
    fingerprints, wherever they stand; null texts count as empty. Repeated rows are
    repeated, an empty table gives an empty result, other columns are not read.
    """
    prepare(spark)
    names = list(dict.fromkeys([*columns, *(c for pair in compare for c in pair)]))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known: dict[str | None, np.ndarray] = {}
            rows = []
            waiting: dict[str | None, None] = {}
            size = 0
            texts = list(frame[names].itertuples(index=False, name=None))
            kept = frame["row"].tolist()
            done = 0
            for i, row in enumerate(texts):
                for text in row:
                    if text not in known and text not in waiting:
                        waiting[text] = None
                        size += len(text or "")
                if size > _SLICE_CHARS or i == len(texts) - 1:
                    known |= zip(waiting, sketch(list(waiting), words, share))
                    for j in range(done, i + 1):
                        own = dict(zip(names, (known[t] for t in texts[j])))
                        rows.append((kept[j], *(to_text(own[c]) for c in columns), *(likeness(own[a], own[b], share) for a, b in compare)))
                    done, size = i + 1, 0
                    waiting.clear()
            if rows:
                yield pd.DataFrame(rows)

    given = docs.select(F.struct(*keep).alias("row"), *(F.col(c).cast("string").alias(c) for c in names))
    schema = ", ".join([f"row {given.schema['row'].dataType.simpleString()}", *(f"{c}_fingerprint string" for c in columns), *(f"{a}_{b}_likeness double" for a, b in compare)])
    found = given.mapInPandas(run, schema)
    return found.select("row.*", *found.columns[1:])
