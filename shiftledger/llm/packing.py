"""Best-fit packing of documents into training sequences of a fixed length.

Which lengths share a sequence is decided on the histogram of piece lengths,
whose size is bounded by the sequence length however many documents there are.
A configuration linear program is solved approximately by multiplicative
weights: in each step a knapsack dynamic program finds the most valuable filling
of one sequence at current prices, and prices of well covered lengths fall. The
fractional solution is rounded down, and what is left goes where it fits best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import assign_ids
from ..sources.output import stored
from .tokens import WordIds, read_tokenizer

CAPACITY = 4096
END_OF_DOCUMENT = 1
FILLERS = 0.1  # share of all tokens in short pieces that only fill gaps
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's token ids, with an end mark, into pieces of at most
    ``capacity``; only longer documents are cut.

    Columns: ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit
    integers). A null or empty text is one piece that holds the end mark.
    Repeated rows give repeated pieces, and other columns are ignored.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(tokenizer_json)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].array, frame["text"].array):
                ids = words.encode(text if isinstance(text, str) else None) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, part))
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                    rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # Ids travel as text, so that a null id does not turn the column into floats.
    narrow = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return narrow.mapInPandas(cut, PIECES.replace("doc_id long", "doc_id string")) \
        .withColumn("doc_id", F.col("doc_id").cast("long"))


def place_in_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``doc_id, piece, length``.

    Pieces of a sequence lie end to end from offset 0 and never exceed
    ``capacity``. Input columns with these two names are replaced. ``pieces`` is
    read several times and should be a stored table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # At most `capacity` rows, one per length.
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts, capacity)
    first = plan[:, 0]

    @F.pandas_udf("sequence_id long, offset long")
    def place(position: pd.Series) -> pd.DataFrame:
        at = position.to_numpy()
        _, length, bins, first_bin, offset = plan[np.searchsorted(first, at, "right") - 1].T
        nth = at - first[np.searchsorted(first, at, "right") - 1]
        return pd.DataFrame({"sequence_id": first_bin + nth % bins, "offset": offset + nth // bins * length})

    ranked = assign_ids(pieces, ["length", "doc_id", "piece"], -1, "_position")
    return ranked.withColumn("_place", place("_position")).select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer_json: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their token ids and their place."""
    pieces = token_pieces(docs, tokenizer_json or read_tokenizer(), capacity)
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces", "zstd")
    # Places are found without the ids, which are many times larger.
    placed = place_in_sequences(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("_row", "ids"), "_row").select(*pieces.drop("_row").columns, "sequence_id", "offset")


def sequence_ids(placed: DataFrame) -> DataFrame:
    """The token ids of each whole sequence, from placed pieces that kept ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def best_filling(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each size fill one sequence at the highest total price."""
    value, taken = np.zeros(capacity + 1), []
    for size, price in zip(sizes, prices):
        count, n = np.zeros(capacity + 1, np.int16), 1
        while n * size <= capacity:  # 1, then 2, then 4 more items reach any number of them
            room = n * size
            offer = value[:-room] + n * price
            better = offer > value[room:]
            count[room:] = np.where(better, count[:-room] + n, count[room:])
            value[room:] = np.where(better, offer, value[room:])
            n *= 2
        taken.append(count)
    room, filling = capacity, np.zeros(len(sizes), np.int64)
    for k in range(len(sizes) - 1, -1, -1):
        filling[k] = taken[k][room]
        room -= filling[k] * sizes[k]
    return filling


def fractional_fillings(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                        steps: int = 240) -> list[tuple[np.ndarray, float]]:
    """Fillings and how often to use each, so that together they about cover ``demand``."""
    covered, used = np.zeros(len(sizes)), {}
    for step in range(1, steps + 1):
        lead = covered / demand / max(covered.sum() / demand.sum(), 1e-300) if step > 1 else np.zeros(len(sizes))
        prices = np.exp(-np.sqrt(step) * (lead - lead.min()).clip(max=50)) / demand
        prices = np.maximum(prices / prices.max(), 1e-9 * sizes / capacity)
        filling = best_filling(sizes, prices, capacity)
        covered += filling
        used[tuple(filling)] = used.get(tuple(filling), 0) + 1
    total = (demand * sizes).sum() / (covered * sizes).sum()
    return [(np.array(f), n * total) for f, n in sorted(used.items(), key=lambda x: -x[1])]


def plan_sequences(counts: np.ndarray, capacity: int, classes: int = 40) -> np.ndarray:
    """Places for all pieces, given how many there are of each length.

    Pieces are numbered from 0 by length. Each row of the plan (first number,
    length, sequences, first sequence, offset) deals consecutive pieces of one
    length out to consecutive sequences, starting again at the first sequence,
    one length further on, after the last. The plan grows with the
    number of lengths and fillings, not with the number of pieces.
    """
    left, rows, next_bin = counts.copy(), [], 0
    number = np.cumsum(counts) - counts
    free: dict[int, list[tuple[int, int]]] = {}  # by room left: runs of sequences (first, how many)

    def put(length: int, bins: int, first_bin: int, room: int, each: int = 1) -> None:
        rows.append((number[length], length, bins, first_bin, capacity - room))
        number[length] += bins * each
        left[length] -= bins * each
        free.setdefault(room - each * length, []).append((first_bin, bins))

    # The shortest lengths are left to fill gaps, as long as they hold few of all
    # tokens. The others form classes of about equal token mass; a class counts as
    # its longest member.
    lengths = np.flatnonzero(counts)
    shorter = np.cumsum(lengths * counts[lengths])
    large = lengths[(shorter > FILLERS * shorter[-1]) | (lengths > capacity // 16)] if len(lengths) else lengths
    if len(large):
        mass = np.cumsum(large * counts[large])
        label = np.minimum((mass - 1) * classes // mass[-1], classes - 1)
        groups = [large[label == k] for k in np.unique(label)]
        sizes, demand = np.array([g[-1] for g in groups]), np.array([counts[g].sum() for g in groups])
        for filling, times in fractional_fillings(sizes, demand, capacity):
            have = np.array([left[g].sum() for g in groups])
            times = min([int(0.8 * times), *(have[filling > 0] // filling[filling > 0])])
            if times <= 0:
                continue
            runs, next_bin = [(next_bin, times, capacity)], next_bin + times
            slots = np.repeat(np.arange(len(groups)), filling)[::-1]
            for nth, k in enumerate(slots, 1):
                after = []
                for first_bin, bins, room in runs:
                    while bins:
                        # The last item need not be of its class: the longest that fits.
                        fits = groups[k] if nth < len(slots) else lengths[lengths <= room]
                        fits = fits[left[fits] > 0]
                        if not len(fits):
                            after.append((first_bin, bins, room))
                            break
                        length = int(fits[-1])
                        n = int(min(bins, left[length]))
                        put(length, n, first_bin, room)
                        free[room - length].pop()
                        after.append((first_bin, n, room - length))
                        first_bin, bins = first_bin + n, bins - n
                runs = after
            for first_bin, bins, room in runs:
                free.setdefault(room, []).append((first_bin, bins))

    for length in map(int, lengths[::-1]):
        while left[length]:
            room = min((r for r, runs in free.items() if r >= length and runs), default=None)
            if room is None:
                bins = int(-(-left[length] // (capacity // length)))
                room, first_bin, next_bin = capacity, next_bin, next_bin + bins
            else:
                first_bin, bins = free[room].pop()
            each = int(min(room // length, left[length]))
            n = int(min(bins, left[length] // each))
            if n < bins:
                free.setdefault(room, []).append((first_bin + n, bins - n))
            put(length, n, first_bin, room, each)
    plan = np.array(rows, np.int64).reshape(-1, 5)
    return plan[np.argsort(plan[:, 0], kind="stable")]
