"""The corpus operators written plainly for small inputs, one document after another."""

import hashlib
import re
from collections import defaultdict

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def repeated_windows(docs, n=20):
    """{doc_id: (words, removed, digest of what is left)}; docs: (doc_id, text) pairs."""
    seen, result = set(), {}
    for i, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - n + 1):
            window = tuple(words[s : s + n])
            if window in seen:
                gone.update(range(s, s + n))
            seen.add(window)
        result[i] = len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    return result


def repeated_bytes(docs, n=50):
    """{doc_id: (bytes, removed, spans, digest)}: strings of n bytes that start in an earlier document."""
    seen, result = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for s in range(len(data) - n + 1):
            own.add(data[s : s + n])
            if data[s : s + n] in seen:
                gone[s : s + n] = b"\x01" * n
        seen |= own
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        result[i] = len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return result


def benchmark_hits(docs, items, n=10):
    """{doc_id: (words, hit words, items, digest of their ids)}."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for s in range(max(len(w) - n + 1, 1) if w else 0):
            windows[tuple(w[s : s + n])].add(str(item))
    lengths, result = {len(w) for w in windows}, {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for k in lengths:
            for s in range(len(w) - k + 1):
                if tuple(w[s : s + k]) in windows:
                    hit.update(range(s, s + k))
                    found |= windows[tuple(w[s : s + k])]
        result[i] = len(w), len(hit), len(found), sha(",".join(sorted(found)))
    return result


def repeated_lines(docs, min_chars=10):
    """{doc_id: (lines, dropped, digest of what is left)}."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    first, holders = {}, defaultdict(set)
    for i, text in sorted(docs):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
            holders[key(line)].add(i)
    result = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < 2 or first[key(x)] == i]
        result[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    return result


def simhash(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[s : s + shingle]) for s in range(max(len(words) - shingle + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs, distance=2):
    """{doc_id: (fingerprint, smallest doc_id that can be reached)}."""
    marks = {i: simhash(t) for i, t in docs}
    left, result = sorted(marks), {}
    while left:
        group, todo = set(), [left[0]]
        while todo:
            a = todo.pop()
            if a not in group:
                group.add(a)
                todo += [b for b in left if b not in group and (marks[a] ^ marks[b]).bit_count() <= distance]
        for i in group:
            result[i] = f"{marks[i]:016x}", left[0]
        left = [i for i in left if i not in group]
    return result


def equal_texts(docs):
    """{doc_id: (doc_id that stays, rows in the group, whether it stays, digest)}."""
    groups = defaultdict(list)
    for i, text in docs:
        groups[(text or "").translate(LOWER)].append(i)
    return {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
