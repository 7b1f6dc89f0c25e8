"""Byte strings that also start in an earlier document, found by suffix sorting.

Equal strings of ``n`` bytes hold the same smallest hash of a short run of
bytes, their anchor. A document is cut into pieces whose strings share an
anchor, and the pieces travel to its bucket. Equal pieces are settled there by
their first document; pieces that agree in part only go through a suffix array.
The array is built in linear time: suffixes are grouped by their longest Lyndon
prefix, from the highest group down, and then put in order within the groups.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import heavy_values, slices
from floodmesh.llm.substrings import joined, keyed, merged
from floodmesh.llm.windows import BASES, mix, powers, smallest_in_window, spread, window_hashes

ANCHOR = 12  # bytes of an anchor
BUCKET_BYTES = 8_000_000
SLICE = 500_000
PACKED = 8_000_000  # text cut into pieces before they are packed for the buckets
SORTED = 25_000  # bytes of pieces in one suffix array, few enough for the processor's cache
CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[1]))
INVERSE = pow(BASES[0], -1, 1 << 64)


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix, in order, of strings that end in 0 and have no other 0.

    A suffix's group is its longest Lyndon prefix found so far, at first its
    first symbol. From the highest group down, each suffix of a group lengthens
    the prefix of the nearest smaller one before it, which moves to a new group
    directly above its old one. Then every suffix in order gives the next place
    in their groups to those whose Lyndon prefix ends where it starts.
    """
    group = symbols.tolist()
    above, below, members, sizes = [*range(1, 257), -1], [*range(-1, 256)], [[] for _ in range(257)], [0] * 257
    for i, g in enumerate(group):
        members[g].append(i)
    smaller = list(range(len(group)))  # itself until its group has had its turn
    g = 256
    while g:
        inside = [i for i in members[g] if group[i] == g]
        members[g] = None
        if inside:
            sizes[g] = len(inside)
            for i in inside:
                smaller[i] = i - 1
            reached: dict[int, int] = {}
            for i in inside:
                p = i - 1
                while (q := smaller[p]) != p:
                    p = q
                smaller[i] = p
                if group[p]:
                    reached[p] = reached.get(p, 0) + 1
            for times in sorted(set(reached.values()), reverse=True):
                fresh: dict[int, int] = {}
                for p, k in reached.items():
                    if k == times:
                        old = group[p]
                        new = fresh.get(old)
                        if new is None:
                            new = fresh[old] = len(members)
                            members.append([])
                            sizes.append(0)
                            over = above[old]
                            above.append(over)
                            below.append(old)
                            above[old] = new
                            if over >= 0:
                                below[over] = new
                        members[new].append(p)
                        group[p] = new
        g = below[g]
    return _emit(group, smaller, above, sizes, members[0])


def _emit(group: list[int], smaller: list[int], above: list[int], sizes: list[int], ends: list[int]) -> np.ndarray:
    place, total, g = [0] * len(sizes), len(ends), above[0]
    while total < len(group):
        place[g] = total
        total += sizes[g]
        g = above[g]
    order = ends + [0] * (len(group) - len(ends))
    placed = bytearray(len(group))
    for i in ends:
        placed[i] = 1
    for i in range(len(order)):
        j = order[i] - 1
        while not placed[j]:
            g = group[j]
            order[place[g]] = j
            place[g] += 1
            placed[j] = 1
            j = smaller[j]
    return np.array(order)


def shared_strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, offset) of each string of ``n`` bytes in these pieces that a piece of a smaller document holds too."""
    order = np.arange(len(starts))
    ends = np.cumsum(sizes + 1) - 1
    symbols = np.zeros(int(ends[-1]) + 1, np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = data[spread(starts, sizes)].astype(np.int64) + 1
    piece = np.repeat(order, sizes + 1)
    suffixes = sort_suffixes(symbols)
    suffixes = suffixes[suffixes + n <= ends[piece[suffixes]]]
    if not len(suffixes):
        return suffixes, suffixes
    strings = np.lib.stride_tricks.sliding_window_view(symbols.astype(np.uint16), n)[suffixes]
    first = np.flatnonzero(np.r_[True, (strings[1:] != strings[:-1]).any(axis=1)])
    doc = docs[piece[suffixes]]
    late = suffixes[doc > np.repeat(np.minimum.reduceat(doc, first), np.diff(np.r_[first, len(doc)]))]
    return piece[late], late - (ends - sizes)[piece[late]]


def content_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each of these stretches of bytes."""
    up, down = power_tables(1 << len(data).bit_length())
    total = np.r_[np.uint64(0), np.cumsum(CODES[data] * up[: len(data)])]
    return mix((total[starts + sizes] - total[starts]) * down[starts])


@lru_cache(maxsize=4)
def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASES[0], n), powers(INVERSE, n)


def anchor_hashes(data: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hash of every run of ``ANCHOR`` bytes, smaller where a word starts, so that anchors
    lie farther apart. Common ones are larger than all others, so that they are an anchor
    only where there is nothing else."""
    h = window_hashes(CODES[data], ANCHOR, BASES[0])
    rank = np.where(common[h & np.uint64(0xFFFF)], 2, data[: len(h)] != 32).astype(np.uint64)
    return (h >> np.uint64(2)) | (rank << np.uint64(62))


def pieces(texts: list[str | None], n: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """All bytes of the texts, and document number, start in it, start in the bytes, size and anchor of each piece."""
    data, offsets = joined(texts)
    count = len(data) - n + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return data, none, none, none, none, none.view(np.uint64)
    anchor = smallest_in_window(anchor_hashes(data, common), n - ANCHOR + 1)[:count]
    sizes = np.diff(np.r_[offsets, len(data)])
    doc = np.repeat(np.arange(len(offsets)), sizes)[:count]
    whole = np.arange(count) + n < (offsets + sizes)[doc]
    turn = whole & np.r_[True, (anchor[1:] != anchor[:-1]) | ~whole[:-1]]
    first = np.flatnonzero(turn)
    size = np.bincount((np.cumsum(turn) - 1)[whole], minlength=len(first)) + n - 1
    return data, doc[first], first - offsets[doc[first]], first, size, anchor[first]


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers as one compressed string; first bytes, second bytes and so on lie together."""
    plain = pickle.dumps([(a.dtype.str, a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()) for a in arrays], 5)
    return len(plain).to_bytes(8, "little") + pa.Codec("zstd", 6).compress(plain, asbytes=True)


def unpack(packed: bytes) -> list[np.ndarray]:
    plain = pickle.loads(pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True))
    sizes = [np.dtype(kind).itemsize for kind, _ in plain]
    return [np.frombuffer(b, np.uint8).reshape(n, -1).T.copy().view(kind).ravel() if b else np.zeros(0, kind) for (kind, b), n in zip(plain, sizes, strict=True)]


def touching(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """The same stretches, those of a document joined where they overlap or touch; starts and ends rise together."""
    order = np.lexsort((start, mark, doc))
    doc, mark, start, end = doc[order], mark[order], start[order], end[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (start[1:] > end[:-1])][: len(doc)]
    last = np.r_[new[1:], True][: len(doc)]
    return [doc[new], mark[new], start[new], end[last]]


def repeated_strings(docs: DataFrame, n: int = 50) -> DataFrame:
    """Bytes that lie in a string of ``n`` bytes which also starts in a document with a smaller doc_id.

    Result: doc (the integer doc_id, the largest number for a row without one),
    text_hash, spans (list of numbers, each the first byte times 2**32 plus the
    byte after the last; they may overlap). Rows that share a doc_id don't count against each other.
    """
    rows = keyed(docs)
    n_buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            *_, anchor = pieces(batch["text"].to_pylist(), n, np.zeros(1 << 16, bool))
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64))], ["anchor"])

    common = np.zeros(1 << 16, bool)
    often = heavy_values(rows.sample(0.02, seed=7).mapInArrow(sample, "anchor long"), "anchor", fraction=1.0)
    for low in range(4):  # the lowest bits of a hash aren't part of an anchor
        common[(np.array(often, np.int64) << 2 | low) & 0xFFFF] = True

    def parcels(waiting: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        """One string for each bucket: its pieces, and stretches already known to be repeated."""
        doc, mark, start, size, anchor, content, text = merged(waiting)
        at = np.cumsum(size) - size
        order = np.lexsort((doc, content, anchor))
        new = np.r_[True, (anchor[order][1:] != anchor[order][:-1]) | (content[order][1:] != content[order][:-1])][: len(order)]
        lead = doc[order[new]][np.cumsum(new) - 1]
        late, left = order[doc[order] > lead], np.sort(order[doc[order] == lead])
        known = touching(doc[late], mark[late], start[late], start[late] + size[late])
        bucket, known_bucket = (anchor[left] >> np.uint64(7)) % np.uint64(n_buckets), np.arange(len(known[0])) % n_buckets
        for b in np.union1d(bucket, known_bucket.astype(np.uint64)):
            p, k = left[bucket == b], known_bucket == b
            key = ((anchor[p] >> np.uint64(7)) // np.uint64(n_buckets)).astype(np.uint32) & np.uint32(0xFFFFFF)
            # Pieces lie in the order of their rows, so each row stands there once, with its number of pieces.
            first = np.flatnonzero(np.r_[True, (doc[p][1:] != doc[p][:-1]) | (mark[p][1:] != mark[p][:-1])][: len(p)])
            count = np.diff(np.r_[first, len(p)]).astype(np.int32)
            packed = pack(doc[p][first], mark[p][first], count, start[p].astype(np.int32), size[p].astype(np.int32), key, text[spread(at[p], size[p])], *(a[k] for a in known))
            yield pa.RecordBatch.from_arrays([pa.array([int(b)], pa.int64()), pa.array([packed], pa.binary())], ["bucket", "packed"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in slices(batches, limit=SLICE):
            data, doc, start, at, size, anchor = pieces(batch["text"].to_pylist(), n, common)
            if len(doc):
                waiting.append((batch["doc"].to_numpy()[doc], batch["text_hash"].to_numpy()[doc], start, size, anchor, content_hashes(data, at, size), data[spread(at, size)]))
                held += len(data)
            if held > PACKED:
                yield from parcels(waiting)
                waiting, held = [], 0
        if waiting:
            yield from parcels(waiting)

    def settle(group: pa.Table) -> pa.Table:
        return spans_of(group["packed"].to_pylist(), n, common)

    found = rows.mapInArrow(send, "bucket long, packed binary").groupBy("bucket").applyInArrow(settle, "doc long, text_hash long, span long")
    return found.groupBy("doc", "text_hash").agg(F.collect_list("span").alias("spans"))


def spans_of(packed: list[bytes], n: int, common: np.ndarray) -> pa.Table:
    """The repeated strings of one bucket, joined to spans where they touch."""
    parcels = [[np.repeat(doc, count), np.repeat(mark, count), *rest] for doc, mark, count, *rest in map(unpack, packed)]
    content = np.concatenate([content_hashes(text, np.cumsum(size) - size, size) for _, _, _, size, _, text, *_ in parcels])
    doc, mark, start, size, key, text, *known = merged(parcels)
    size, start = size.astype(np.int64), start.astype(np.int64)
    at = np.cumsum(size) - size
    order = np.lexsort((doc, content, key))
    new = np.r_[True, (key[order][1:] != key[order][:-1]) | (content[order][1:] != content[order][:-1])][: len(order)]
    number = np.cumsum(new) - 1  # of the distinct piece
    lead = order[new]
    late = order[doc[order] > doc[lead][number]]
    found = [[doc[late], mark[late], start[late], start[late] + size[late]], known]
    copies = order[doc[order] == doc[lead][number]]
    of = np.zeros(len(order), np.int64)
    of[order] = number
    by_number = copies[np.argsort(of[copies], kind="stable")]
    first_copy = np.searchsorted(of[by_number], np.arange(len(lead) + 1))
    for part in alike(text, at[lead], size[lead], key[lead], doc[lead], n, common):
        piece, offset = shared_strings(text, at[lead[part]], size[lead[part]], doc[lead[part]], n)
        piece = part[piece]
        times = first_copy[piece + 1] - first_copy[piece]
        copy, offset = by_number[spread(first_copy[piece], times)], np.repeat(offset, times)
        found.append(touching(doc[copy], mark[copy], start[copy] + offset, start[copy] + offset + n))
    doc, mark, start, end = merged(found)
    return pa.table({"doc": doc, "text_hash": mark, "span": (start << 32) + end})


def alike(text: np.ndarray, at: np.ndarray, size: np.ndarray, key: np.ndarray, doc: np.ndarray, n: int, common: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of distinct pieces that may share a string without being equal, by anchor, in parts of bounded size.

    ``key`` is sorted; pieces of one key stay together.
    """
    if not len(key):
        return
    opens = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    group = np.repeat(np.arange(len(opens)), np.diff(np.r_[opens, len(key)]))
    several = np.flatnonzero((np.minimum.reduceat(doc, opens) != np.maximum.reduceat(doc, opens))[group])
    for part in in_parts(several, group, size, 8 * SORTED):
        stays = part[agree_nearly(text[spread(at[part], size[part])], size[part], group[part], n, common)]
        yield from in_parts(stays, group, size, SORTED)


def in_parts(chosen: np.ndarray, group: np.ndarray, size: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """``chosen`` in parts of about ``limit`` bytes that split no group."""
    if len(chosen):
        last = np.flatnonzero(np.r_[np.diff(group[chosen]) != 0, True])
        full = np.cumsum(size[chosen])[last] // limit
        yield from np.split(chosen, last[:-1][np.diff(full) != 0] + 1)


def agree_nearly(data: np.ndarray, size: np.ndarray, group: np.ndarray, n: int, common: np.ndarray) -> np.ndarray:
    """Whether each piece agrees with another of its group around their anchor.

    A string of ``n`` bytes holds its anchor and so many bytes before and after
    it. With the bytes before rounded down to a quarter of all others, four
    stretches are left, and pieces that share none of them share no string.
    """
    begin, runs = np.cumsum(size) - size, size - ANCHOR + 1
    hashes = anchor_hashes(data, common)
    anchor = smallest_in_window(hashes, n - ANCHOR + 1)[begin]
    place = spread(begin, runs)
    found = hashes[place] == np.repeat(anchor, runs)
    place, piece = place[found], np.repeat(np.arange(len(size)), runs)[found]
    others = n - ANCHOR
    quarter = -(-others // 4)
    stays = np.zeros(len(size), bool)
    for before in range(0, others + 1, quarter):
        length = ANCHOR + max(others - quarter + 1, before)
        first = place - before
        fits = (first >= begin[piece]) & (first + length <= (begin + size)[piece])
        p = piece[fits]
        stretch = content_hashes(data, first[fits], length)
        order = np.lexsort((stretch, group[p]))
        same = (stretch[order][1:] == stretch[order][:-1]) & (group[p][order][1:] == group[p][order][:-1])
        stays[p[order[1:][same]]] = stays[p[order[:-1][same]]] = True
    return stays


def drop_strings(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Every row of ``docs`` without these spans: doc_id, n_bytes, n_removed, n_spans, kept (UTF-8 bytes, which a cut may split)."""

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [pack(np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["doc"], batch["text_hash"], pa.array(texts, pa.binary())], ["doc_id", "doc", "text_hash", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "packed", SLICE):
            total, removed, runs, kept = [], [], [], []
            for packed, spans in zip(batch["packed"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data = unpack(packed)[0].tobytes()
                left, upto, n_runs = [], 0, 0
                for start, end in sorted(divmod(s, 1 << 32) for s in spans or []):
                    n_runs += start > upto or not n_runs
                    left.append(data[upto:start])
                    upto = max(upto, end)
                left.append(data[upto:])
                kept.append(b"".join(left))
                total.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                runs.append(n_runs)
            columns = [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (total, removed, runs)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = keyed(docs, "doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    packed = rows.mapInArrow(shrink, f"doc_id {kind}, doc long, text_hash long, packed binary")
    return packed.join(repeated, ["doc", "text_hash"], "left").select("doc_id", "packed", "spans").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
