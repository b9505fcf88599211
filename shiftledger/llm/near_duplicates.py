"""Near-duplicate detection by SimHash fingerprints that differ in few bits.

A 64-bit fingerprint is cut into so few segments that, within the allowed
distance, at least one segment differs by one bit or none. Two such segments
are equal once the right bit is left out, so each fingerprint is indexed under
every segment with every single bit left out, and linked fingerprints meet
under an equal key. All work is on distinct fingerprints, so exact copies cost
nothing however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from ..sources.output import stored
from .graph import components

SHINGLE_WORDS = 3
MAX_BITS = 3
FEW = 16  # members of a key that are compared pair by pair
BLOCK_MEMBERS = 50_000


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text of fewer words is one shingle; null or no word gives 0.
    """
    split = (text or "").encode().lower().split()
    n = max(1, len(split) - words + 1) if split else 0
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 15):
        part = split[at:at + (1 << 15) + words - 1]
        grams = zip(*(part[k:] for k in range(words))) if len(split) >= words else [part]
        hashes = np.array([xxh64_intdigest(b" ".join(g), 42) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([text_fingerprint(t) for t in texts], dtype="int64")


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def links_within(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links among the members of each key that connect all that are within
    ``max_bits`` of each other, directly or through others. ``keys`` is sorted.

    Few members are compared pair by pair. Among many, each member reached
    takes everything near it out of the rest, so dense groups shrink quickly
    and yield one link per member, never all pairs.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    links = [np.empty((0, 2), np.int64)]
    small = np.repeat(sizes <= FEW, sizes)
    for shift in range(1, min(FEW, len(keys))):
        at = np.flatnonzero(small[:-shift] & (keys[shift:] == keys[:-shift]))
        if not len(at):
            break
        a, b = prints[at], prints[at + shift]
        near = differing(a, b) <= max_bits
        links.append(np.column_stack([a[near], b[near]]))
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        rest = np.unique(prints[start:start + size])
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                member = reached.pop()
                near = differing(rest, member) <= max_bits
                found, rest = rest[near], rest[~near]
                links.append(np.column_stack([np.full(len(found), member), found]))
                reached.extend(found)
    return np.unique(np.concatenate(links), axis=0)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK_MEMBERS) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``fingerprint`` within
    ``max_bits`` of each other.

    A key with more than ``block`` members is split into blocks, and each pair
    of blocks meets in a task of its own.
    """
    segments = max_bits // 2 + 1
    edges = [64 * s // segments for s in range(segments + 1)]
    ranges = list(zip(edges, edges[1:]))

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    def keys(value):
        return [F.xxhash64(F.lit(bit), value.bitwiseAND(F.lit(signed((1 << hi) - (1 << lo) & ~(1 << bit)))))
                for lo, hi in ranges for bit in range(lo, hi)]

    # Only a segment value shared by many can make a large key.
    value = F.col("fingerprint")
    shared = prints.select(value, F.explode(F.array(*[
        F.struct(F.lit(lo).alias("lo"), value.bitwiseAND(F.lit(signed((1 << hi) - (1 << lo)))).alias("part"))
        for lo, hi in ranges])).alias("s")).groupBy("s").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") > block // 2)
    part = F.col("s.part")
    large = shared.select("n", F.explode(F.flatten(F.array(*[
        F.when(F.col("s.lo") == lo, F.array(*keys(part)[lo:hi])).otherwise(F.array().cast("array<long>"))
        for lo, hi in ranges]))).alias("key")) \
        .groupBy("key").agg((F.ceil(F.sum("n") / block) + 1).cast("int").alias("blocks"))
    large = stored(large, "large-keys")

    mine = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    indexed = prints.select("fingerprint", F.explode(F.array(*keys(value))).alias("key"))
    if large.isEmpty():
        dealt = indexed
    else:
        dealt = indexed.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
            .select("fingerprint", "key", "blocks", mine.alias("mine"), other.alias("other")) \
            .withColumn("key", F.when(F.col("blocks") == 1, F.col("key")).otherwise(
                F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other"))))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.int64)
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def out(k, p):
            pairs = links_within(k, p, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

        for batch in batches:
            k = np.concatenate([held_keys, batch.column(0).to_numpy()])
            p = np.concatenate([held, batch.column(1).to_numpy()])
            if not len(k):
                continue
            whole = np.searchsorted(k, k[-1])  # the last key may go on in the next batch
            if whole:
                yield out(k[:whole], p[:whole])
            held_keys, held = k[whole:], p[whole:]
        if len(held_keys):
            yield out(held_keys, held)

    return dealt.select("key", "fingerprint").repartition("key").sortWithinPartitions("key") \
        .mapInArrow(link, "a long, b long").distinct()


def fingerprint_groups(marked: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK_MEMBERS) -> DataFrame:
    """``fingerprint, group, component_id`` for each distinct fingerprint of
    ``marked`` (``doc_id, fingerprint``).

    Fingerprints within ``max_bits`` are linked, and linked ones share a
    ``group``, the smallest fingerprint reachable. ``component_id`` is the
    smallest ``doc_id`` of the group, null only if none of its documents has an id.
    """
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(near_links(prints.select("fingerprint"), max_bits, block))
    members = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("group", F.coalesce("component", "fingerprint"))
    firsts = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return members.join(firsts, "group").select("fingerprint", "group", "component_id")


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK_MEMBERS) -> DataFrame:
    """``doc_id, fingerprint, group, component_id`` for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored). Repeated rows stay repeated."""
    marked = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    return marked.join(fingerprint_groups(marked, max_bits, block), "fingerprint") \
        .select("doc_id", "fingerprint", "group", "component_id")


def one_per_group(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with all but one row of each near-duplicate group dropped.

    The row with the smallest ``doc_id`` stays. Among rows that share it, and in
    groups without any id, the first one stored stays.
    """
    marked = stored(docs.select(F.struct("*").alias("doc"), fingerprint("text").alias("fingerprint"),
                                F.monotonically_increasing_id().alias("row")), "marked-documents", "zstd")
    narrow = marked.select(F.col("doc.doc_id").alias("doc_id"), "fingerprint", "row")
    rows = narrow.join(fingerprint_groups(narrow.drop("row"), max_bits), "fingerprint")
    named_first = F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("row"))
    # Rows meet their group only in an aggregate, so a large group needs no large task.
    chosen = rows.groupBy("group").agg(F.min(named_first).alias("row")).select("row")
    dropped = stored(narrow.select("row").join(chosen, "row", "left_anti"), "near-duplicates")
    return marked.join(dropped, "row", "left_anti").select("doc.*")
