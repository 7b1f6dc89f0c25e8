"""Byte-pair encoding with an automaton over tokens.

The automaton starts with one state that reads any sequence of single symbols.
Each merge (u, v), in order of rank, puts in a gadget: wherever an arc u was
followed by an arc v there is now an arc uv, and v can no longer follow u. All
arcs with the same label then lead to the same state, so a state is named by
its label, and what each gadget cut is one entry of a table. A word is encoded
by the only path of arcs that spells it; decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import slices

# White space by Unicode's White_Space property.
WHITE = "\t\n\x0b\x0c\r\x85\xa0                　"
LAST = 1 << 40
MEMO_WORDS = 200_000
MEMO_ARCS = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Automaton:
    """Transitions between tokens, built from a tokenizer file's vocabulary and merges.

    Reads the model with word ends (``</w>``), lower-casing, white space dropped.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: s for s, i in (self.ids | self.special).items()}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.spelled = {s: i for s, i in self.ids.items() if len(s.removesuffix(self.end)) == 1}
        for rank, (left, right) in enumerate(model["merges"]):
            self._merge(rank, left, right)
        self.longest = max(map(len, self.spelled))
        self.arcs = {}

    def _merge(self, rank: int, left: str, right: str) -> None:
        u, v = self.ids[left], self.ids[right]
        if left in self.spelled and right in self.spelled and self._follows(u, v):
            self.cut[u, v] = rank
            self.parts[self.ids[left + right]] = (u, v, rank)
            self.spelled[left + right] = self.ids[left + right]

    def _follows(self, u: int, v: int) -> bool:
        """Whether arc v leaves the state after arc u: no gadget has cut the two
        where they touch while the touching parts were still tokens of their own."""
        a, until_a = u, LAST
        while True:
            b, until_b = v, LAST
            while True:
                rank = self.cut.get((a, b), LAST)
                if rank < until_a and rank <= until_b and rank != LAST:
                    return False
                if b not in self.parts:
                    break
                b, _, until_b = self.parts[b]
            if a not in self.parts:
                return True
            _, a, until_a = self.parts[a]

    def step(self, state: int, arc: int) -> bool:
        """Whether the state has this arc, from the table of transitions seen so far."""
        key = (state, arc)
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) > MEMO_ARCS:
                self.arcs.clear()
            known = self.arcs[key] = self._follows(state, arc)
        return known

    def word(self, symbols: str) -> list[int]:
        """The path that spells one word, longest arcs tried first. A place that
        a path has left without success is never entered again: the part before
        it has one valid reading only."""
        text, n = symbols + self.end, len(symbols)
        spelled, path, ends, dead = self.spelled, [], [0], set()
        stop = n
        while True:
            at = ends[-1]
            while stop > at:
                arc = spelled.get(text[at:] if stop == n else text[at:stop])
                if arc is not None and stop not in dead and (not path or self.step(path[-1], arc)):
                    break
                stop -= 1
            if stop > at:
                path.append(arc)
                ends.append(stop)
                if stop == n:
                    return path
                stop = min(n, stop + self.longest)
            else:
                dead.add(at)
                stop = ends.pop() - 1
                path.pop()


class Encoder(dict):
    """Ids of text between spaces, as little-endian bytes; a dictionary that fills itself."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton
        self.find = regex.compile(automaton.pattern).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, automaton.special)) + ")") if automaton.special else None
        self.bytes = dict(enumerate(byte_symbols()))
        self.words: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        found = b"".join(map(self._word, self.find(piece)))
        if len(piece) < 64:
            if len(self) > MEMO_WORDS:
                self.clear()
            self[piece] = found
        return found

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            ids = self.automaton.word(word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.bytes))
            found = struct.pack(f"<{len(ids)}I", *ids)
            if len(word) < 64:
                if len(self.words) > MEMO_WORDS:
                    self.words.clear()
                self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        special = self.automaton.special
        if "<|" not in text or not self.specials:
            return self._plain(text)
        return b"".join(np.array([special[s]], "<u4").tobytes() if s in special else self._plain(s) for s in self.specials.split(text))

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # a capital sigma has one small form here
        for c in WHITE if not text.isascii() else WHITE[:5]:
            text = text.replace(c, " ")
        return b"".join(map(self.__getitem__, text.lower().split(" ")))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.automaton.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text and the text they decode to.

    Result: doc_id, ids (little-endian unsigned 32-bit integers in a row),
    decoded. A null or empty text has no ids and decodes to an empty string.
    Rows stay as they come, repeated ones too. The file is read where the job
    is planned; its tables, of a size that the vocabulary fixes, are broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Automaton(json.load(f)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in slices(batches, limit=4_000_000):
            ids = [encoder.encode(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"]
            )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
