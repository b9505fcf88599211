"""Packing against the tokenizer's own output and the rules of a valid layout."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftledger.llm.packing import best_filling, pack_documents, place_in_sequences, plan_sequences, sequence_ids, token_pieces
from shiftledger.llm.queries import packed_documents
from shiftledger.llm.tokens import WordIds, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


def check_layout(rows, capacity):
    """``rows`` of (sequence, offset, length): gapless from 0, within capacity."""
    at = {}
    for sequence, offset, length in sorted(rows):
        assert offset == at.get(sequence, 0)
        at[sequence] = offset + length
    assert max(at.values(), default=0) <= capacity
    return len(at)


def test_word_ids_equal_those_of_whole_texts(tokenizer, spark, mid_dir):
    words = WordIds(read_tokenizer())
    texts = [r["text"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("text").collect()]
    texts += ["it's A'S <|endoftext|>x, éé \x1c\x00  a ΑΣ İ,.! ²½ a_b", "a　b\u0085c", None]
    for text in texts:
        assert words.encode(text) == np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_knapsack_finds_the_best_filling():
    rng = random.Random(1)
    for _ in range(30):
        sizes = np.array(sorted(rng.sample(range(1, 12), 3)))
        prices = np.array([rng.random() for _ in sizes])
        best = max(a * prices[0] + b * prices[1] + c * prices[2]
                   for a in range(21) for b in range(21) for c in range(21) if a * sizes[0] + b * sizes[1] + c * sizes[2] <= 20)
        filling = best_filling(sizes, prices, 20)
        assert (filling * sizes).sum() <= 20 and abs((filling * prices).sum() - best) < 1e-9


@pytest.mark.parametrize("seed", range(30))
def test_plans_place_every_piece_and_waste_little(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.integers(1, 65, rng.integers(1, 3000)))
    plan = plan_sequences(np.bincount(lengths, minlength=65), 64)
    row = plan[np.searchsorted(plan[:, 0], np.arange(len(lengths)), "right") - 1].T
    nth = np.arange(len(lengths)) - row[0]
    assert (row[1] == lengths).all()
    used = check_layout(zip(row[3] + nth % row[2], row[4] + nth // row[2] * lengths, lengths), 64)
    assert used <= 1.1 * lengths.sum() / 64 + 2


def test_short_pieces_are_mixed_as_well_as_they_allow():
    """Sums of 250 and 200 reach 4050 of 4096 only if both are mixed; each by itself reaches 4000."""
    counts = np.zeros(4097, np.int64)
    counts[[200, 250]] = 200_000
    plan = plan_sequences(counts, 4096)
    assert (plan[:, 2] + plan[:, 3]).max() <= 1.008 * 200_000 * 450 / 4050 < 200_000 * 450 / 4000


def test_packed_table_keeps_every_token(spark, tokenizer, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    extra = spark.createDataFrame([(None, None), (7, ""), (7, ""), (8, "word " * 9000)], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(extra)
    expected = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        expected += [(r["doc_id"] or -1, k, at, len(part), np.array(part, "<u4").tobytes())
                     for k, at in enumerate(range(0, len(ids), 4096)) for part in [ids[at:at + 4096]]]
    rows = pack_documents(docs).collect()
    assert sorted((r["doc_id"] or -1, r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in rows) == sorted(expected)
    used = check_layout([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 4096)
    assert used <= 1.03 * sum(e[3] for e in expected) / 4096 + 2


def test_query_gives_checksums_of_the_ids(spark, small_dir):
    ids = {(r["doc_id"], r["piece"]): zlib.crc32(r["ids"]) for r in pack_documents(spark.read.parquet(f"{small_dir}/documents.parquet")).collect()}
    assert {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in packed_documents(spark, small_dir).collect()} == ids


def test_sequences_hold_the_ids_of_their_pieces(spark):
    docs = spark.createDataFrame([(i, "some words here " * i) for i in range(40)], "doc_id long, text string")
    placed = place_in_sequences(token_pieces(docs, read_tokenizer(), 64).cache(), 64)
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in sequence_ids(placed).collect()}
    for r in placed.collect():
        assert whole[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])] == bytes(r["ids"])
    assert place_in_sequences(placed.limit(0)).count() == 0
