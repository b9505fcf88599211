"""Secrets in text: credentials by their form, and random strings by their tokens.

A tokenizer's vocabulary covers what people write, so written words take few
tokens and random strings many. Long strings with few characters per token are
reported unless they are digests or identifiers of a known form. Where readable
words are joined to such a string, as in an address, the string is found among them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARS_PER_TOKEN = 2.0
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start: int, kind: int, end: int>>"

TIKTOKEN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# Runs of one class, so a least length here equals dropping short runs afterwards.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST = 16
RUN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST)
# Digests (MD5, SHA-1, SHA-2) and UUIDs.
DIGEST = (r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
          r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
# Short words of one case each, as in MAX_ROW_LEN or src/lib-io.
WORD = f"(?:[A-Z]?[a-z]{{1,{LEAST - 1}}}|[A-Z]{{1,{LEAST - 1}}})"
# These, and strings without letters.
KNOWN = re.compile(rf"(?i:{DIGEST})|[+/_=-]*(?:{WORD}[+/_=-]+)+{WORD}?|[^A-Za-z]+")
# What stands between separators; a digest or UUID is one part.
PART = re.compile(rf"(?<![0-9a-z])({DIGEST})(?![0-9a-z])|[^+/_=-]+", re.I)


def read_ranks(path: str | None = None) -> bytes:
    """A tiktoken rank file, to be sent to the workers. Without a path,
    ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=TIKTOKEN_SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def find_secrets(text: str | None, vocabulary: tiktoken.Encoding, ratio: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets, sorted; kinds are places in :data:`KINDS`.

    The first three kinds may overlap each other. A random string is reported
    only outside of them. It is a whole run of letters, digits and separators, or
    else neighbouring parts of one, none of which is readable by itself.
    """
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken = bytearray(len(text))
    for start, _, end in spans:
        taken[start:end] = b"\1" * (end - start)

    def is_free(start: int, end: int) -> bool:
        return taken.find(1, start, end) < 0

    def tokens(start: int, end: int) -> int:
        return len(vocabulary.encode_ordinary(text[start:end]))

    def is_random(start: int, end: int) -> bool:
        return end - start >= LEAST and not KNOWN.fullmatch(text, start, end) \
            and end - start < ratio * tokens(start, end) and is_free(start, end)

    for m in RUN.finditer(text):
        if is_random(*m.span()):
            spans.append((m.start(), 3, m.end()))
            continue
        stretches, joined = [], False
        for part in PART.finditer(text, *m.span()):
            start, end = part.span()
            if part[1] or not is_free(start, end) or end - start > ratio * tokens(start, end):
                joined = False
            elif joined:
                stretches[-1][1] = end
            else:
                stretches.append([start, end])
                joined = True
        spans += [(start, 3, end) for start, end in stretches if is_random(start, end)]
    return sorted(spans)


def secret_spans(text: Column | str, ranks: bytes, ratio: float = CHARS_PER_TOKEN) -> Column:
    """:func:`find_secrets` on a text column; empty for null."""
    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = encoding(ranks)
        for texts in batches:
            yield pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(t, vocabulary, ratio)]
                             for t in texts], dtype=object)
    return scan(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column | str, ranks: bytes, mark: str = "[secret]", ratio: float = CHARS_PER_TOKEN) -> Column:
    """The text with every stretch of overlapping secrets replaced by ``mark``; null stays null."""
    @F.pandas_udf("string")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = encoding(ranks)

        def clean(value: str | None) -> str | None:
            parts, at = [], 0
            for start, _, end in find_secrets(value, vocabulary, ratio):
                if start >= at:
                    parts += [value[at:start], mark]
                at = max(at, end)
            return "".join([*parts, value[at:]]) if parts else value

        for texts in batches:
            yield pd.Series([clean(t) for t in texts], dtype=object)
    return replace(text)


def redact_documents(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Every document with its secrets replaced; ``n_chars``, if present, is brought up to date."""
    clean = docs.withColumn("text", redacted("text", ranks or read_ranks()))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean
