"""Byte-pair encoding and decoding of whole texts with a given tokenizer file.

The encoder merges all new pieces of a batch together. It keeps an index from
each mergeable pair to every position where the pair stands, takes the active
ranks in ascending order, merges at all positions of a rank, and enters the
pairs that a merge creates into the lists of their ranks. Pieces are
independent, so each ends as if it had been merged alone. A piece's ids are
then remembered, so that a frequent one costs a lookup.

Token ids are packed as little-endian unsigned 32-bit integers, the form in
which training shards store them.

Null texts encode to no ids, as empty ones do. A text's length is bounded only
by the memory of one task.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F
from tokenizers import Tokenizer

#: Pieces whose ids a Python worker remembers (about 200 bytes each) before it starts anew.
REMEMBERED_PIECES = 400_000

#: New pieces that share an index, and texts that are split together; both bound a task's memory.
PIECES_AT_ONCE, TEXTS_AT_ONCE = 20_000, 250

#: The pieces into which the supported tokenizer files split lower-case text.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LATIN = [chr(n) for n in range(256)]
_LETTERS = "".join(c for c in _LATIN if c.isalpha())
_NUMBERS = "".join(c for c in _LATIN if unicodedata.category(c)[0] == "N")

#: PIECE with its classes spelt out for texts within Latin-1, where it is several times faster.
LATIN_PIECE = rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\t-\r \x85\xa0{_LETTERS}{_NUMBERS}]+"

#: Marks a symbol that was merged into its left neighbour, and the end of a piece.
_DEAD, _GAP = -1, -2


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + n) for n, b in enumerate(moved)}


class PairMerger:
    """Encodes texts by merging pairs through an index of their positions."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if splits != [PIECE] or model["end_of_word_suffix"] is None:
            raise ValueError("the tokenizer file must split text by PIECE and mark word ends")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters = _byte_letters()
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.last = [vocab[letters[b] + end] for b in range(256)]
        self.byte_of = {letter: b for b, letter in letters.items()}

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(vocab.values()) + 1
        self.pairs = [(vocab[a], vocab[b]) for a, b in merges]
        self.merged = [vocab[a + b] for a, b in merges]
        self.rank = {a * self.width + b: r for r, (a, b) in enumerate(self.pairs)}
        codes = np.array(list(self.rank), np.int64)
        order = np.argsort(codes)
        self.codes, self.ranks = codes[order], np.array(list(self.rank.values()), np.int64)[order]

        self.pieces, self.latin_pieces = regex.compile(PIECE), re.compile(LATIN_PIECE)
        self.spaces = regex.compile(r"\s+")
        self.tokenizer_json = tokenizer_json
        self.known: dict[str, bytes] = {}

    @cached_property
    def library(self) -> Tokenizer:
        """The library's tokenizer, for normalising words beyond Latin letters; made when the first comes."""
        return Tokenizer.from_str(self.tokenizer_json)

    def pieces_of(self, text: str) -> list[str]:
        """The normalised pieces of a text that are encoded on their own."""
        try:
            text.encode("latin-1")  # such letters need no normalising but lower case
            return self.latin_pieces.findall(text.lower())
        except UnicodeEncodeError:
            return [p for word in self.spaces.split(text) if word for p in self.pieces_of_word(word)]

    def pieces_of_word(self, word: str) -> list[str]:
        if max(word) < "ɐ":
            return self.pieces.findall(word.lower())
        normal = self.library.normalizer.normalize_str(word)
        return [bytes(map(self.byte_of.__getitem__, p)).decode() for p, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def merge_all(self, symbols: list[int]) -> np.ndarray:
        """Merge a list of symbols in which negative marks separate the pieces."""
        n = len(symbols)
        flat = np.array(symbols, np.int64)
        codes = np.where((flat[:-1] >= 0) & (flat[1:] >= 0), flat[:-1] * self.width + flat[1:], -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        spots = np.flatnonzero(self.codes[at] == codes)
        found = self.ranks[at[spots]]
        order = np.argsort(found, kind="stable")
        active, starts = np.unique(found[order], return_index=True)
        index = {r: s.tolist() for r, s in zip(active.tolist(), np.split(spots[order], starts[1:]))} if len(spots) else {}

        heap = list(index)
        right, left = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, width = self.rank, self.width
        while heap:
            r = heapq.heappop(heap)
            places = index.pop(r)
            places.sort()
            (a, b), c = self.pairs[r], self.merged[r]
            for k, i in enumerate(places):
                j = right[i]
                if symbols[i] != a or j >= n or symbols[j] != b:
                    continue
                symbols[i], symbols[j] = c, _DEAD
                h, j = left[i], right[j]
                right[i] = j
                lower = False
                if h >= 0 and symbols[h] >= 0:
                    new = rank.get(symbols[h] * width + c)
                    if new is not None:
                        lower = new < r
                        if new in index:
                            index[new].append(h)
                        else:
                            index[new] = [h]
                            heapq.heappush(heap, new)
                if j < n:
                    left[j] = i
                    if symbols[j] >= 0:
                        new = rank.get(c * width + symbols[j])
                        if new is not None:
                            lower = lower or new < r
                            if new in index:
                                index[new].append(i)
                            else:
                                index[new] = [i]
                                heapq.heappush(heap, new)
                if lower and k + 1 < len(places):  # that pair comes before the rest of this rank
                    index.setdefault(r, []).extend(places[k + 1:])
                    heapq.heappush(heap, r)
                    break
        return np.array(symbols, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces together and remember their ids."""
        inner, last = self.inner, self.last
        symbols: list[int] = []
        for piece in pieces:
            letters = piece.encode()
            symbols += [inner[b] for b in letters[:-1]]
            symbols += (last[letters[-1]], _GAP)
        out = self.merge_all(symbols)
        out = out[out != _DEAD]
        packed = out.astype("<u4").tobytes()
        start = 0
        for piece, end in zip(pieces, np.flatnonzero(out == _GAP).tolist()):
            self.known[piece] = packed[4 * start:4 * end]
            start = end + 1

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        known, split = self.known, []
        for text in texts:
            parts = self.at_special.split(text or "")  # every other part is a special token
            parts[::2] = map(self.pieces_of, parts[::2])
            split.append(parts)
        new = list({p for parts in split for own in parts[::2] for p in own if p not in known})
        for at in range(0, len(new), PIECES_AT_ONCE):
            self.learn(new[at:at + PIECES_AT_ONCE])
        packed = []
        for parts in split:
            parts[::2] = [b"".join(map(known.__getitem__, own)) for own in parts[::2]]
            parts[1::2] = [self.special[token].to_bytes(4, "little") for token in parts[1::2]]
            packed.append(b"".join(parts))
        return packed


def token_names(tokenizer_json: str) -> list[str]:
    """The tokens of a tokenizer file by their ids."""
    spec = json.loads(tokenizer_json)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        names[i] = token
    return names


_MERGERS: dict[str, PairMerger] = {}


def merger(tokenizer_json: str) -> PairMerger:
    """This process's merger for a tokenizer file's content."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _MERGERS:
        _MERGERS[key] = PairMerger(tokenizer_json)
    return _MERGERS[key]


_NAMES: dict[str, list[str]] = {}


def _in_slices(column: pa.Array, kind: pa.DataType, run: Callable[[list], list]) -> pa.Array:
    """A column made slice by slice, so that few of its rows are Python objects at a time."""
    slices = range(0, len(column), TEXTS_AT_ONCE)
    return pa.concat_arrays([pa.array([], kind), *(pa.array(run(column.slice(at, TEXTS_AT_ONCE).to_pylist()), kind) for at in slices)])


def encoder(tokenizer_json: str) -> Callable[[Column], Column]:
    """A column function from a text to its packed token ids, without added special tokens."""

    def encode(texts: pa.Array) -> pa.Array:
        own = merger(tokenizer_json)
        return _in_slices(texts, pa.binary(), own.encode_batch)

    # Marked so that a plan that uses the ids twice encodes once.
    return F.arrow_udf(encode, "binary").asNondeterministic()


def decoder(tokenizer_json: str) -> Callable[[Column], Column]:
    """A column function from packed token ids to their tokens, joined by spaces; null stays null."""

    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()

    def decode(packed: pa.Array) -> pa.Array:
        if key not in _NAMES:
            _NAMES[key] = token_names(tokenizer_json)
        name = _NAMES[key].__getitem__
        text = lambda ids: None if ids is None else " ".join(map(name, np.frombuffer(ids, "<u4").tolist()))
        return _in_slices(packed, pa.string(), lambda rows: list(map(text, rows)))

    return F.arrow_udf(decode, "string")
