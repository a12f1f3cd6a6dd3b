"""Byte-level BPE encoding and decoding with reuse of repeated text.

A rolling hash over the characters cuts each text into content-defined
chunks, so a passage that many documents share gives the same chunks in each.
A task encodes a chunk once while it remembers it. Chunks are encoded apart,
so tokens at a join can differ from those of the whole text. Each join is
repaired: the text between the last word end before the join and the first
word end after it is encoded again, reaching into further chunks until such
an end is found. No token spans the end of a word before a space or line
break, whatever surrounds it, so there both encodings agree exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Collection
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches

WORD_END = re.compile(r"(?<=\S)(?=[ \n])")
#: Two white-space characters in a row, or a NUL: such texts are split by WORD_END itself.
IRREGULAR = re.compile(r"\s[ \n]|\0")
PUNCTUATION = ".,;:!?#$%&*()[]\"-"
UNITS = 200_000
CHUNK_CHARS = 2_000_000


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where printable, and for the others those from U+0100 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()
WORD_LETTERS = BYTE_LETTERS | {10: 10}  # line breaks stay, as they part the words


def units(text: str) -> list[str]:
    """Cut a text at every word end that a space or line break follows."""
    if IRREGULAR.search(text):
        return WORD_END.split(text)
    parts = text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")
    return parts[1:] if parts[0] == "" and len(parts) > 1 else parts


def _bytes_in(values) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


BREAKS, MARKS = _bytes_in(b" \n"), _bytes_in(PUNCTUATION.encode())
LETTERS = _bytes_in(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
SOLID = ~_bytes_in([*range(9, 14), *range(28, 33)])
#: Every white-space character beyond ASCII has one of these as its last byte but one.
MAYBE_SPACE = _bytes_in([0xC2, 0x80, 0x81, 0x9A])


def word_cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where to cut joined UTF-8 texts, which meet at `ends`: at word ends before
    a space or line break, and between a letter and punctuation. No token spans
    such a place. Where white space may come before the break, there is no cut."""
    cut = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    cut[1:-1] = BREAKS[after] & SOLID[before]
    cut[2:-1] &= ~(MAYBE_SPACE[data[:-2]] & (before[1:] >= 0x80))
    cut[1:-1] |= MARKS[after] & LETTERS[before]
    cut[ends] = True
    return np.flatnonzero(cut)


def chunk_ends(text: str, window: int = 16, bits: int = 8) -> list[int]:
    """Ends of content-defined chunks of about 2**bits characters: places
    where the hash of the `window` characters before them ends in zeros."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    h = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    factor, width = 0xD6E8FEB86659FD93, 1
    while width < window and width < len(h):
        h[width:] += h[:-width] * np.uint64(factor)
        factor, width = factor * factor % 2**64, width * 2
    cuts = np.flatnonzero((h >> np.uint64(64 - bits)) == 0) + 1
    return [int(c) for c in cuts[(cuts >= window) & (cuts < len(text))]] + [len(text)]


class Encoder:
    """Encodes texts exactly as the tokenizer in `spec` (the text of its JSON
    file) does without adding special tokens, truncation or padding."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added)) if added else None
        self.unit_ids: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.chunks: dict[str, tuple[str, bytes | None, str]] = {}
        self.held = 0

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of units that are one space and letters. Such a unit is never
        split before merging, so the model can merge its bytes directly."""
        merge, id_of = self.tokenizer.model.tokenize, attrgetter("id")
        letters = "\n".join(words).encode().decode("latin-1").translate(WORD_LETTERS).split("\n") if words else []
        return [array("I", map(id_of, merge(w))).tobytes() for w in letters]

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, needed: Collection[str]) -> None:
        """Encode the units that are not known yet. Of those known, the ones
        not met since the memory last filled up are forgotten."""
        known, older = self.unit_ids, self.older
        if len(known) > UNITS:
            self.older, self.unit_ids = older, known = known, {"": b""}
        new = []
        for unit in needed:
            if unit not in known:
                ids = older.get(unit)
                if ids is None:
                    new.append(unit)
                else:
                    known[unit] = ids
        self._add(new)

    def _add(self, new: list[str]) -> None:
        known, plain, other = self.unit_ids, [], []
        for unit in new:
            (plain if unit[:1] == " " and unit[1:].isalpha() else other).append(unit)
        known.update(zip(plain, self._words(plain)))
        # a token never spans a letter and the punctuation after it
        parts = {unit: (core, unit[len(core):]) for unit in other
                 if (core := unit.rstrip(PUNCTUATION)) != unit and core[-1:].isalpha()}
        if parts:
            self._add(list({p for pair in parts.values() for p in pair}.difference(known)))
        other = [unit for unit in other if unit not in parts and unit not in known]
        known.update(zip(other, self._direct(other)))
        known.update((unit, known[core] + known[end]) for unit, (core, end) in parts.items())

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """What `encode` returns, by words alone: less work where few texts share
        passages. Arrow finds the distinct words, and each is looked up once."""
        special = [i for i, t in enumerate(texts) if self.added and self.added.search(t)]
        raw = [t.encode() for t in texts]
        for i in special:
            raw[i] = b""
        data, ends = b"".join(raw), np.cumsum([0] + [len(r) for r in raw])
        cuts = word_cuts(np.frombuffer(data, np.uint8), ends)
        words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        known = [self.unit_ids[w] for w in distinct]
        held = pa.ListArray.from_arrays(np.cumsum([0] + [len(k) // 4 for k in known]).astype(np.int32),
                                        np.frombuffer(b"".join(known), np.uint32)).take(words.indices)
        ids, at = held.flatten().to_numpy(), held.offsets.to_numpy()[np.searchsorted(cuts, ends)]
        out = [ids[first:last].tobytes() for first, last in zip(at[:-1].tolist(), at[1:].tolist())]
        for i, whole in zip(special, self._direct([texts[i] for i in special])):
            out[i] = whole
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(texts)
        special = [i for i, t in enumerate(texts) if self.added and self.added.search(t)]
        for i, ids in zip(special, self._direct([texts[i] for i in special])):
            out[i] = ids
        left = set(range(len(texts))).difference(special)
        if self.held > CHUNK_CHARS:
            self.chunks, self.held = {}, 0
        plan, fresh = {}, {}
        for i in left:
            text, start, cut = texts[i], 0, []
            for end in chunk_ends(text) if text else []:
                chunk = text[start:end]
                cut.append(chunk)
                if chunk not in self.chunks and chunk not in fresh:
                    fresh[chunk] = units(chunk)
                start = end
            plan[i] = cut
        self._learn({u for parts in fresh.values() for u in parts[1:-1]})
        for chunk, parts in fresh.items():
            ids = b"".join([self.unit_ids[u] for u in parts[1:-1]]) if len(parts) > 1 else None
            self.chunks[chunk] = (parts[0], ids, parts[-1])
            self.held += len(chunk)
        pieces = {i: self._join(cut) for i, cut in plan.items()}
        self._learn({p for parts in pieces.values() for p in parts[::2]})
        for i, parts in pieces.items():
            parts[::2] = [self.unit_ids[p] for p in parts[::2]]
            out[i] = b"".join(parts)
        return out

    def _join(self, chunks: list[str]) -> list:
        """Alternating: text around a join, to be encoded again, and ids of a chunk's inside."""
        out, open_ = [], ""
        for chunk in chunks:
            head, ids, tail = self.chunks[chunk]
            if ids is None:
                open_ += chunk
            else:
                out += [open_ + head, ids]
                open_ = tail
        return [*out, open_]


def token_bytes(spec: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    byte_of = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
    out = []
    for i in range(tokenizer.get_vocab_size()):
        token = tokenizer.id_to_token(i) or ""
        out.append(bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode())
    return out


def read_spec(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


class PerTask:
    """A value each Python worker makes once, from a text broadcast to it."""

    made: dict = {}

    def __init__(self, df: DataFrame, make, spec: str):
        self.make, self.spec = make, df.sparkSession.sparkContext.broadcast(spec)

    def get(self):
        key = (self.make.__qualname__, hash(self.spec.value))
        if key not in PerTask.made:
            PerTask.made[key] = self.make(self.spec.value)
        return PerTask.made[key]


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text of `docs`, a row per
    row. A null text has no ids, like an empty one. Other columns are ignored."""
    encoder = PerTask(docs, Encoder, read_spec(tokenizer_file))

    def encoded(batch: pa.RecordBatch) -> dict:
        rows = encoder.get().encode([t or "" for t in batch.column("text").to_pylist()])
        ends = np.cumsum([0] + [len(r) // 4 for r in rows]).astype(np.int32)
        flat = np.frombuffer(b"".join(rows), np.int32)
        return {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, flat)}

    return map_batches(docs.select("doc_id", "text"), encoded, "doc_id long, ids array<int>", by="text")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, text): the text that the ids stand for, special tokens
    included. Bytes that are not UTF-8 become U+FFFD. Null ids give a null text."""
    table = PerTask(tokens, token_bytes, read_spec(tokenizer_file))

    def decoded(batch: pa.RecordBatch) -> dict:
        word = table.get().__getitem__
        texts = [None if ids is None else b"".join(map(word, ids)).decode("utf-8", "replace")
                 for ids in (row.values.to_numpy().tolist() if row.is_valid else None for row in batch.column("ids"))]
        return {"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "text": texts}

    return map_batches(tokens.select("doc_id", "ids"), decoded, "doc_id long, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of tokens, the digest of its ids in decimal,
    joined by commas, and the digest of the text decoded from them."""
    return decode(encode(docs, tokenizer_file), tokenizer_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
