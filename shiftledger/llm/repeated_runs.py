"""Stretches of text that repeat the same words over and over.

A run of period ``p`` matches itself when shifted by ``p`` words. Every run of a
given least number of repeats therefore has word groups (grams) of a guaranteed length
that occur again exactly one period later. Such pairs of occurrences are the
seeds; each is extended to both sides along its shift. A table of how far every
shift is covered keeps further seeds of the same run from being extended again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
SLICE = 1_000_000
SLICES = re.compile(rb"(?s).{1,%d}[^\x20\x09-\x0D]*" % SLICE)
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def min_length(period: int) -> int:
    return max(MIN_WORDS, MIN_PERIODS * period)


def gram_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key for the ``size`` words from each position on.

    Keys of twice the width come from mixing two neighbours, the last step from
    two that overlap.
    """
    keys, width = words.astype(np.uint64), 1
    while width < size:
        shift = min(width, size - width)
        keys = keys[:-shift] * np.uint64(0x9E3779B97F4A7C15) + keys[shift:] * np.uint64(0xC2B2AE3D27D4EB4F)
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(29)
        width += shift
    return keys


def equal_from_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays of one length share."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at:at + step] != b[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + len(differ), 2 * step
    return at


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a text given as word numbers, sorted by start and period.

    A run has the smallest ``period`` that fits it, at least :data:`MIN_PERIODS`
    periods and :data:`MIN_WORDS` words, and can't be extended to either side.
    """
    runs, covered, period = [], {}, 1
    while min_length(period) <= len(words):
        # Runs of this period or a longer one match themselves over at least so many words.
        size = min(min_length(p) - p for p in range(period, period + MIN_WORDS))
        keys = gram_keys(words, size)
        order = np.argsort(keys, kind="stable")
        again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        if not len(again):
            break  # longer grams don't occur twice either
        # Grams no shorter than the period occur in a run once a period, so neighbouring occurrences will do.
        at = order[again]
        shift = order[again + 1] - at
        seeds = (shift >= period) & (shift <= size)
        at, shift = at[seeds], shift[seeds]
        first = np.argsort(at, kind="stable")
        for start, lag in zip(at[first].tolist(), shift[first].tolist()):
            if start < covered.get(lag, 0):
                continue
            end = start + equal_from_start(words[start:-lag], words[start + lag:])
            begin = start - equal_from_start(words[:start][::-1], words[lag:start + lag][::-1])
            covered[lag] = end
            if end - begin + lag >= min_length(lag):
                runs.append((begin, end - begin + lag, lag))
        period = size + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(text: bytes | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words joined by single spaces with only the
    first period of every run left. Words are split at ASCII white space."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    parts = [np.fromiter(map(numbers.__getitem__, part[0].split()), np.int64) for part in SLICES.finditer(text or b"")]
    words = np.concatenate([np.empty(0, np.int64), *parts])
    runs = find_runs(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    kept = words[np.cumsum(dropped[:-1]) == 0] if runs else words
    spelled = list(numbers)
    return runs, b" ".join(b" ".join(map(spelled.__getitem__, kept[at:at + SLICE].tolist())) for at in range(0, len(kept), SLICE))


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and the ``collapsed`` text of every row of ``docs``.

    A null text counts as empty: no runs, an empty collapsed text. Repeated rows
    stay repeated; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [collapse(text.as_py()) for text in batch.column("text")]
            runs = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, run_type), pa.array([text for _, text in found], pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(scan, f"doc_id {id_type}, {FOUND}")
