"""Finding benchmark passages in training text with a positional inverted index.

The index is partitioned by document: every segment of a few megabytes of text
holds, for each of its terms, the sorted positions at which the term occurs. A
passage is looked up from its rarest terms in the segment on, by intersecting
position lists shifted by each term's offset in the passage, so common terms
are touched only where a rare one already fits. Nothing is shuffled, and a term
or source that holds a large part of all text is spread over all segments.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.output import stored

WINDOW_WORDS = 10
SLOP = 1
SEGMENT_BYTES = 6_000_000
BLOCK_WORDS = 1_000_000
# Possible places of passages looked at together, and slots for hashes of word pairs.
BLOCK_STARTS = 2_000_000
PAIR_SLOTS = 1 << 25

# Letters A-Z are lowered; bytes that are neither letters, digits nor part of a
# non-ASCII character separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

INDEX = "segment long, doc_ids array<long>, words array<int>, terms binary, counts binary, gaps binary"
MATCHES = "array<struct<item_id: string, start: int, end: int, exact: boolean>>"
FOUND = f"segment long, slot int, doc_id long, n_words int, matches {MATCHES}"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Store the postings of all words of ``docs`` (``doc_id``, ``text``).

    One row per segment: its documents and their numbers of words, its terms,
    how often each occurs, and the gaps between the positions of each. Null and
    empty texts are documents without words; repeated rows are indexed each for
    themselves.
    """
    def postings(segment: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        words = [t.split() for t in texts]
        codes = pa.array([w for doc in words for w in doc], pa.binary()).dictionary_encode()
        code = codes.indices.to_numpy()
        order = np.argsort(code, kind="stable").astype("<i4")
        row = [segment, ids, [len(w) for w in words], b" ".join(codes.dictionary.to_pylist()),
               np.bincount(code).astype("<i4").tobytes(), np.diff(order, prepend=np.int32(0)).astype("<i4").tobytes()]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
        names = [c.split()[0] for c in INDEX.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or "").encode().translate(FOLD))
                size += len(texts[-1]) + 8
                if size >= segment_bytes:
                    yield postings(segment, ids, texts)
                    segment, ids, texts, size = segment + 1, [], [], 0
        if ids:
            yield postings(segment, ids, texts)

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX), "postings", "zstd")


class Passages:
    """Windows of consecutive words of the passages to look for."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.items = [item for item, _ in items]
        terms: dict[bytes, int] = {}
        rows, owners = [], []
        for k, (_, words) in enumerate(items):
            codes = [terms.setdefault(w, len(terms)) for w in words]
            for at in range(max(1, len(codes) - window + 1)):
                part = codes[at:at + window]
                rows.append(part + [-1] * (window - len(part)))
                owners.append(k)
        self.terms = list(terms)
        self.windows, first = np.unique(np.array(rows, np.int32).reshape(-1, window), axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([first.ravel(), np.array(owners, np.int64)]), axis=0)
        self.owners, self.first_owner = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.windows) + 1))

    def find(self, terms: bytes, counts: bytes, gaps: bytes, slop: int) -> Iterator[tuple[int, int, int, bool]]:
        """Owner, start, end and exactness of every occurrence in a segment."""
        if not terms:
            return
        slot = pc.index_in(pa.array(self.terms, pa.binary()), value_set=pa.array(terms.split(b" "), pa.binary()))
        slot = slot.fill_null(-1).to_numpy().astype(np.int64)
        count = np.frombuffer(counts, "<i4")
        positions = np.cumsum(np.frombuffer(gaps, "<i4"), dtype=np.int64)
        held = np.where(slot >= 0, count[slot], 0)
        frequency = np.where(self.windows >= 0, held[self.windows], np.iinfo(np.int32).max)
        found = np.flatnonzero(frequency.min(axis=1) > 0)
        if frequency[found].min(axis=1).sum() > len(positions):
            found = found[self.neighbours_occur(found, frequency[found].argmin(axis=1), slot, count, positions, slop)]
        places = np.cumsum(frequency[found].min(axis=1))
        for part in np.split(found, np.flatnonzero(np.diff(places // BLOCK_STARTS)) + 1):
            yield from self.intersect(part, frequency[part], slot, count, positions, slop)

    def neighbours_occur(self, found: np.ndarray, rarest: np.ndarray, slot: np.ndarray, count: np.ndarray,
                         positions: np.ndarray, slop: int) -> np.ndarray:
        """Whether the rarest term of each window occurs anywhere near the terms one
        and two places before and after it. Pairs are looked up by a hash, so a few pass that don't."""
        text = np.empty(len(positions), np.int64)
        text[positions] = np.repeat(np.arange(len(count)), count)

        def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (a * 2654435761 + b * 40503) % PAIR_SLOTS

        possible, windows, each = np.ones(len(found), bool), self.windows[found], np.arange(len(found))
        for apart in (1, 2):
            seen = np.zeros(PAIR_SLOTS, bool)
            for gap in range(apart - slop, apart + slop + 1):
                ahead, behind = text[max(gap, 0):len(text) + min(gap, 0)], text[max(-gap, 0):len(text) - max(gap, 0)]
                seen[pair(behind, ahead)] = True
            for first, second in ((rarest - apart, rarest), (rarest, rarest + apart)):
                a, b = (windows[each, np.clip(side, 0, windows.shape[1] - 1)] for side in (first, second))
                outside = (first < 0) | (second >= windows.shape[1]) | (b < 0)
                possible &= outside | seen[pair(slot[a], slot[b])]
        return possible

    def intersect(self, found: np.ndarray, frequency: np.ndarray, slot: np.ndarray, count: np.ndarray,
                  positions: np.ndarray, slop: int) -> Iterator[tuple[int, int, int, bool]]:
        """Occurrences of the windows ``found``, whose position lists are intersected from the rarest term on."""
        windows, size = self.windows[found], len(positions)
        length = (windows >= 0).sum(axis=1)
        order = np.argsort(frequency, axis=1, kind="stable")
        ends = np.cumsum(count, dtype=np.int64)
        # All position lists as one sorted list.
        placed = np.repeat(np.arange(len(count)) * size, count) + positions
        held = frequency[np.arange(len(found)), order[:, 0]].astype(np.int64)
        window = np.repeat(np.arange(len(found)), held)
        term = slot[windows[window, order[window, 0]]]
        nth = np.arange(len(window)) - np.repeat(np.cumsum(held) - held, held)
        start = positions[ends[term] - count[term] + nth] - order[window, 0]
        exact = np.ones(len(start), bool)
        for rank in range(1, windows.shape[1]):
            more = length[window] > rank
            offset = order[window, rank]
            term = np.where(more, slot[windows[window, offset]], 0)
            wanted = start + offset
            near = np.searchsorted(placed, term * size + np.clip(wanted - slop, 0, size))
            near_position = positions[np.minimum(near, size - 1)]
            fits = ~more | ((near < ends[term]) & (near_position <= wanted + slop))
            same = np.searchsorted(placed, term * size + np.clip(wanted, 0, size))
            exact &= ~more | ((same < ends[term]) & (positions[np.minimum(same, size - 1)] == wanted))
            window, start, exact = window[fits], start[fits], exact[fits]
        for w, at, is_exact in zip(window.tolist(), start.tolist(), exact.tolist()):
            for owner in self.owners[self.first_owner[found[w]]:self.first_owner[found[w] + 1]].tolist():
                yield owner, at, at + int(length[w]), is_exact


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where passages of ``items`` (``item_id``, ``text``) occur in indexed documents.

    A passage is any ``window`` consecutive words of an item, or the whole item
    if it is shorter; items without words match nothing. Returns one row per
    indexed document with ``matches``: runs of words that occur exactly, and
    proximity matches, in which every word is at most ``slop`` places off its
    place relative to the passage's rarest word.

    The items are a fixed question to the index: they are sent to the tasks in
    blocks of ``block_words`` words, each of which searches the whole index.
    """
    def search(passages: Passages):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([("segment", pa.int64()), ("slot", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int32()),
                                ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()),
                                                                ("end", pa.int32()), ("exact", pa.bool_())])))])
            for batch in batches:
                for segment, ids, words, terms, counts, gaps in zip(*batch.columns):
                    words = words.as_py()
                    doc_ends = np.cumsum(words)
                    runs: dict[tuple[int, int, bool], list[list[int]]] = defaultdict(list)
                    for owner, start, end, exact in sorted(passages.find(terms.as_py(), counts.as_py(), gaps.as_py(), slop)):
                        doc = int(np.searchsorted(doc_ends, start, "right"))
                        if start < 0 or end > doc_ends[-1] or end > doc_ends[doc]:
                            continue  # it runs over the end of a document
                        spans = runs[doc, owner, exact]
                        if spans and start <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], end)
                        else:
                            spans.append([start, end])
                    matches = [[] for _ in words]
                    for (doc, owner, exact), spans in runs.items():
                        first = int(doc_ends[doc]) - words[doc]
                        matches[doc] += [{"item_id": passages.items[owner], "start": a - first, "end": b - first,
                                          "exact": exact} for a, b in spans]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([segment.as_py()] * len(words), pa.int64()), pa.array(range(len(words)), pa.int32()),
                        pa.array(ids.as_py(), pa.int64()), pa.array(words, pa.int32()),
                        pa.array(matches, schema.field("matches").type)], schema=schema)
        return index.mapInArrow(run, FOUND)

    found, block, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = split_words(row["text"])
        if words:
            block.append((row["item_id"], words))
            size += len(words)
        if size >= block_words:
            found.append(search(Passages(block, window)))
            block, size = [], 0
    if block or not found:
        found.append(search(Passages(block, window)))
    if len(found) == 1:
        return found[0].drop("segment", "slot")
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    return together.groupBy("segment", "slot").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("matches")).alias("matches")).drop("segment", "slot")


def words_covered(matches):
    """How many words of a document lie in any of its ``matches``."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        F.greatest(seen["end"], span["end"]).alias("end"),
        (seen["total"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"]))).alias("total")),
        lambda seen: seen["total"])
