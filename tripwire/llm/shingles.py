"""Word shingles of many texts at once and their XXH64 hashes, in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The five 64-bit primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _round(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotl(acc + lane * _P2, 31) * _P1


def xxh64_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of ``data[start:start + length]`` for every span, as uint64."""
    padded = data + bytes(8)
    at8 = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    at4 = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    at1 = np.frombuffer(padded, np.uint8)
    p = starts.astype(np.int64)
    end = p + lengths
    with np.errstate(over="ignore"):
        s = np.uint64(seed)
        h = np.full(len(p), s + _P5, np.uint64)
        long = np.flatnonzero(lengths >= 32)
        if len(long):
            acc = [np.full(len(long), v, np.uint64) for v in (s + _P1 + _P2, s + _P2, s, s - _P1)]
            q, live = p[long], np.arange(len(long))
            while len(live):
                for i in range(4):
                    acc[i][live] = _round(acc[i][live], at8[q[live] + 8 * i])
                q[live] += 32
                live = live[q[live] + 32 <= end[long[live]]]
            top = _rotl(acc[0], 1) + _rotl(acc[1], 7) + _rotl(acc[2], 12) + _rotl(acc[3], 18)
            for a in acc:
                top = (top ^ _round(np.zeros_like(a), a)) * _P1 + _P4
            h[long], p[long] = top, q
        h += lengths.astype(np.uint64)
        live = np.flatnonzero(end - p >= 8)
        while len(live):
            lane = _round(np.zeros(len(live), np.uint64), at8[p[live]])
            h[live] = _rotl(h[live] ^ lane, 27) * _P1 + _P4
            p[live] += 8
            live = live[end[live] - p[live] >= 8]
        live = np.flatnonzero(end - p >= 4)
        h[live] = _rotl(h[live] ^ (at4[p[live]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        p[live] += 4
        for _ in range(3):
            live = np.flatnonzero(end > p)
            h[live] = _rotl(h[live] ^ (at1[p[live]].astype(np.uint64) * _P5), 11) * _P1
            p[live] += 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        return h ^ (h >> np.uint64(32))


def shingle_hashes(texts: Sequence[str | None], words: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``words``-word shingles of each text, and how many each text has.

    A to Z are lowered, words are joined by one space, repeated shingles stay. A
    text of fewer words is one shingle; a null text or one without words has none.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    data = b"\n".join(b" ".join(p) for p in parts)
    flat = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero((flat == 32) | (flat == 10))
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(flat))
    n = np.array([len(p) for p in parts], np.int64)
    # A text without words still takes one empty slot between two line feeds.
    slot = np.cumsum(np.maximum(n, 1)) - np.maximum(n, 1)
    count = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first = np.repeat(slot, count) + inside
    last = first + np.repeat(np.minimum(n, words), count) - 1
    return xxh64_spans(data, starts[first], ends[last] - starts[first], seed), count
