"""Passages of words that also start earlier in the corpus, found in minimiser buckets.

The minimiser of a window of words is the smallest hash of a few consecutive
words in it. Neighbouring windows mostly share theirs, so such a run travels as
one packed string to the bucket of its minimiser, where equal windows meet and
sorting finds the first of each.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import heavy_values, slices
from floodmesh.llm.windows import BASES, smallest_in_window, spread, window_hashes, word_bounds, word_hashes

GRAM = 3  # words in a minimiser
BUCKET_BYTES = 8_000_000
SLICE = 500_000  # arrays of this size stay in the processor's cache and reuse their memory
PACKED = 8_000_000  # text gathered before it is packed for the buckets
LAST_ID = np.iinfo(np.int64).max


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed string, after its size."""
    plain = pickle.dumps(arrays, 5)
    return len(plain).to_bytes(8, "little") + pa.compress(plain, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> tuple[np.ndarray, ...]:
    size = int.from_bytes(packed[:8], "little")
    return pickle.loads(pa.decompress(packed[8:], size, codec="zstd", asbytes=True))


def joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a space, and where each starts."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b" ".join([*parts, b""]), np.uint8), np.cumsum(sizes + 1) - sizes - 1


def merged(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(a) for a in zip(*parts, strict=True)]


def parcels(waiting: dict[int, list[tuple[np.ndarray, ...]]]) -> Iterator[pa.RecordBatch]:
    for bucket, parts in waiting.items():
        yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), pa.array([pack(*merged(parts))], pa.binary())], ["bucket", "packed"])


class Words:
    """The words of a batch of texts with the minimiser of every window."""

    def __init__(self, texts: list[str | None], n: int):
        self.data, offsets = joined(texts)
        self.starts, self.ends = word_bounds(self.data)
        self.first = np.searchsorted(self.starts, offsets)  # number of each text's first word
        self.doc = np.searchsorted(offsets, self.starts, "right") - 1
        self.hashes = word_hashes(self.data, self.starts, self.ends, BASES[0])
        count = max(len(self.starts) - n + 1, 0)
        self.whole = self.doc[:count] == self.doc[n - 1 :][:count]  # the window lies in one text
        self.minimiser = smallest_in_window(window_hashes(self.hashes, GRAM, BASES[1]), n - GRAM + 1)[:count] if count else np.zeros(0, np.uint64)


def keyed(docs: DataFrame, *others: str) -> DataFrame:
    """What tells rows apart, doc (the integer doc_id) and text_hash, with the text and other columns."""
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST_ID)))
    return docs.select(*others, number.alias("doc"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))


def repeated_passages(docs: DataFrame, n: int = 20) -> DataFrame:
    """Stretches of words that lie in a window of ``n`` words which also starts earlier.

    Result: doc (the integer doc_id, the largest number for a row without one),
    text_hash, spans (list of first word and word after the last; they may
    overlap). Earlier means a smaller doc_id, or an earlier word of the same
    document. Rows that share a doc_id are ordered by text_hash; identical rows
    are one document and don't count against each other.
    """
    rows = keyed(docs)
    n_buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            w = Words(batch["text"].to_pylist(), n)
            turns = np.flatnonzero(np.r_[True, w.minimiser[1:] != w.minimiser[:-1]] & w.whole) if len(w.whole) else []
            yield pa.RecordBatch.from_arrays([pa.array(w.minimiser[turns].view(np.int64) if len(turns) else [], pa.int64())], ["minimiser"])

    common = heavy_values(rows.sample(0.02, seed=7).mapInArrow(sample, "minimiser long"), "minimiser", fraction=1.0)
    heavy = np.array(common, np.int64).view(np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = defaultdict(list), 0
        for batch in slices(batches, limit=SLICE):
            w = Words(batch["text"].to_pylist(), n)
            if not w.whole.any():
                continue
            doc, mark = batch["doc"].to_numpy(), batch["text_hash"].to_numpy()
            key = w.minimiser
            alone = np.isin(key, heavy) & w.whole
            known = np.zeros(0, np.int64)
            if alone.any():
                # Windows of a very common minimiser travel one by one under a hash of
                # their own, and of those that are equal here only the first.
                window = window_hashes(w.hashes, n, BASES[0])
                key = np.where(alone, window, key)
                at = np.flatnonzero(alone)
                at = at[np.lexsort((at - w.first[w.doc[at]], mark[w.doc[at]], doc[w.doc[at]], window[at]))]
                other = window_hashes(w.hashes, n, BASES[1])[at]
                again = np.r_[False, (window[at][1:] == window[at][:-1]) & (other[1:] == other[:-1])]
                lead = at[np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))]
                same_row = (doc[w.doc[at]] == doc[w.doc[lead]]) & (mark[w.doc[at]] == mark[w.doc[lead]]) & (at - w.first[w.doc[at]] == lead - w.first[w.doc[lead]])
                known = np.sort(at[again & ~same_row])
            travels = w.whole.copy()
            travels[known] = False
            turn = travels & (np.r_[True, (key[1:] != key[:-1]) | ~travels[:-1] | (w.doc[1 : len(key)] != w.doc[: len(key) - 1])] | alone)
            first = np.flatnonzero(turn)
            number = np.cumsum(turn) - 1
            length = np.bincount(number[travels], minlength=len(first)) + n - 1
            bucket = (key[first] >> np.uint64(7)) % np.uint64(n_buckets)
            # Windows already known to be repeated go along as spans without text.
            gone = known[np.r_[True, np.diff(known) > 1]] if len(known) else known
            gone_end = known[np.r_[np.diff(known) > 1, True]] + n if len(known) else known
            gone_bucket = np.arange(len(gone)) % n_buckets
            for b in np.unique(np.r_[bucket, gone_bucket.astype(np.uint64)]):
                runs = first[bucket == b]
                size = length[bucket == b]
                begin, end = w.starts[runs], w.ends[runs + size - 1]
                text = w.data[spread(begin, end + 1 - begin)]
                g = gone_bucket == b
                arrays = (
                    doc[w.doc[runs]], mark[w.doc[runs]], runs - w.first[w.doc[runs]], size, text,
                    doc[w.doc[gone[g]]], mark[w.doc[gone[g]]], gone[g] - w.first[w.doc[gone[g]]], gone_end[g] - w.first[w.doc[gone[g]]],
                )
                waiting[int(b)].append(arrays)
            held += len(w.data)
            if held > PACKED:
                yield from parcels(waiting)
                waiting, held = defaultdict(list), 0
        yield from parcels(waiting)

    def count(group: pa.Table) -> pa.Table:
        return spans_of(group["packed"].to_pylist(), n)

    found = rows.mapInArrow(send, "bucket long, packed binary").groupBy("bucket").applyInArrow(count, "doc long, text_hash long, start int, end int")
    return found.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def spans_of(packed: list[bytes], n: int) -> pa.Table:
    """The repeated windows of one bucket, joined to spans where they touch."""
    runs, hashes = [], []
    for doc, mark, start, size, text, *known in map(unpack, packed):
        starts, ends = word_bounds(text)
        at = spread(np.cumsum(size) - size, size - n + 1)
        hashes.append([window_hashes(word_hashes(text, starts, ends, base), n, base)[at] if len(at) else np.zeros(0, np.uint64) for base in BASES])
        runs.append((doc, mark, start, size, *known))
    doc, mark, start, size, *known = merged(runs)
    one, two = merged(hashes)
    by_doc = np.lexsort((mark, doc))
    rank = np.zeros(len(doc), np.int64)
    rank[by_doc[1:]] = np.cumsum((np.diff(doc[by_doc]) != 0) | (np.diff(mark[by_doc]) != 0))
    run = np.repeat(np.arange(len(size)), size - n + 1)
    place = spread(start, size - n + 1)
    key = (rank[run] << 32) + place
    order = np.argsort(one, kind="stable")
    new = np.r_[True, one[order][1:] != one[order][:-1]][: len(order)]
    if ((two[order][1:] != two[order][:-1]) & ~new[1:]).any():  # two windows share one of the hashes
        order = np.lexsort((two, one))
        new = np.r_[True, (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])]
    lead = np.minimum.reduceat(key[order], np.flatnonzero(new))[np.cumsum(new) - 1] if len(order) else key
    gone = order[key[order] > lead]
    gone = gone[np.argsort(key[gone])]
    k = key[gone]
    opens = np.flatnonzero(np.r_[True, np.diff(k) > n]) if len(k) else k
    closes = np.r_[opens[1:] - 1, len(k) - 1] if len(k) else k
    a = gone[opens]
    columns = [doc[run[a]], mark[run[a]], place[a], place[gone[closes]] + n]
    doc, mark, start, end = merged([columns, known])
    return pa.table({"doc": doc, "text_hash": mark, "start": start.astype(np.int32), "end": end.astype(np.int32)})


def drop_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Every row of ``docs`` without these spans: doc_id, n_words, n_removed, kept_text.

    What is left is joined by single spaces; a null text has no words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                total.append(len(words))
                left, upto = [], 0
                for s in sorted(spans or [], key=lambda s: s["start"]):
                    left += words[upto : s["start"]]
                    upto = max(upto, s["end"])
                left += words[upto:]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    rows = keyed(docs, "doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(passages, ["doc", "text_hash"], "left").select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string")
