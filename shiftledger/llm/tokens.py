"""Token ids of texts, with each distinct word encoded once per task."""

from __future__ import annotations

import json
import os
import sys
from array import array

import regex
from tokenizers import Tokenizer

# How the word-level vocabulary splits a normalised text before merging:
# contractions, runs of letters, single digits, runs of other characters.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECES = regex.compile(SPLIT_PATTERN)
# Words of printable ASCII and precomposed Latin letters are normalised by
# lower-casing alone.
PLAIN_WORD = regex.compile("[!-~\u00a1-\u024f]+")
MAX_CACHED_WORDS = 500_000
MAX_CACHED_BYTES = 100  # of one word; longer ones, such as encoded data, hardly recur


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file as text, to be sent to the workers. Without a path,
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def packed(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class WordIds(dict):
    """Maps a word (UTF-8 bytes without white space) to its token ids, as
    little-endian unsigned 32-bit integers.

    The tokenizer must drop white space and never merge across it, so that the
    ids of a text are the ids of its words in order. If the file declares the
    known split pattern, plain words skip the slow general normalisation.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.special = regex.compile("|".join(
            regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.known_split = (steps[0].get("pattern") or {}).get("Regex") == SPLIT_PATTERN
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(b".,;:!?")
        if not self.known_split:
            ids = self.general(word.decode())
        elif core != word and core[-1:].isalpha():
            ids = self[core] + self[word[len(core):]]
        elif word.isalpha():
            ids = self.merged([word.decode()]) if word.islower() else self[word.lower()]
        else:
            ids = self.plain(word.decode())
        if len(word) > MAX_CACHED_BYTES:
            return ids
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def merged(self, pieces: list[str]) -> bytes:
        return packed([t.id for piece in pieces for t in self.model.tokenize(piece)])

    def plain(self, word: str) -> bytes:
        if not PLAIN_WORD.fullmatch(word) or self.special.search(word):
            return self.general(word)
        return self.merged([piece.encode().decode("latin-1").translate(self.letters)
                            for piece in PIECES.findall(word.lower())])

    def general(self, word: str) -> bytes:
        return packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        return b"".join(map(self.__getitem__, (text or "").encode().split()))
