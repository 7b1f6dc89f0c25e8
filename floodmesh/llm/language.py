"""Language identification of whole texts, word by word.

A model holds, for each language, log-probabilities of the letter triples in
its words and the scripts it is written in. The script of a word narrows the
languages it can belong to; Viterbi with a penalty for switching then labels
the words of a text, so a quotation in another language becomes a span of its
own. A text's language is the one with the most words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import slices

# First code point of each block of letters and its script, up to the next entry.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "latin"), (0x3040, "kana"), (0x3130, "hangul"),
    (0x31F0, "kana"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
]
NAMES = sorted({name for _, name in SCRIPTS})
STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_OF = np.array([NAMES.index(name) for _, name in SCRIPTS])
TRIPLES = 1 << 15
UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters. The pattern also takes numerals such as \u00bd and \u2167, which are cut out."""
    found = WORDS.findall(text)
    if all(map(str.isalpha, found)):
        return found
    return [w for f in found for w in "".join(c if c.isalpha() else " " for c in f).split()]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    triples: np.ndarray  # TRIPLES x languages: log-probability
    writes: np.ndarray  # scripts x languages: whether the language uses the script


def letter_triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, triple number) of each run of three letters; a word's edges count as letters."""
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    edge = codes == 10
    mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    inner = ~edge[1:-1]
    return (np.cumsum(edge)[1:-1] - 1)[inner], (mixed >> np.uint64(49)).astype(np.int64)[inner]


def scripts(words: list[str]) -> np.ndarray:
    first = np.fromiter((ord(w[0]) for w in words), np.int64, len(words))
    return SCRIPT_OF[np.searchsorted(STARTS, first, "right") - 1]


def train(labelled: DataFrame, max_documents: int = 6000) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are ignored.

    Of each language about ``max_documents`` documents are used, chosen by a
    hash of their text; the counts that reach Spark's driver are bounded by the
    number of languages times the number of triples. Without any labelled row
    the model knows no language and calls every text undetermined.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((TRIPLES, 0)), np.zeros((len(NAMES), 0), bool))
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, max_documents / n))) for k, n in sizes.items()])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of triples, and after them of scripts, in each language."""
        totals = np.zeros((len(languages), TRIPLES + len(NAMES)), np.int64)
        for batch in slices(batches, limit=1_000_000):
            for lang, texts in batch.to_pandas().groupby("lang")["text"]:
                if words := words_of("\n".join(texts).lower()):
                    n = totals[languages.index(lang)]
                    n[:TRIPLES] += np.bincount(letter_triples(words)[1], minlength=TRIPLES)
                    n[TRIPLES:] += np.bincount(scripts(words), minlength=len(NAMES))
        lang, feature = totals.nonzero()
        yield pa.RecordBatch.from_pydict({"lang": lang, "feature": feature, "n": totals[lang, feature]})

    counted = chosen.mapInArrow(count, "lang long, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((TRIPLES + len(NAMES), len(languages)))
    totals[counted["feature"], counted["lang"]] = counted["n"]
    smoothed = totals[:TRIPLES] + 0.5
    used = totals[TRIPLES:]
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)), used >= 0.01 * np.maximum(used.sum(axis=0), 1))


def word_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """words x languages: log of the share each language has in explaining a word,
    among the languages written in its script (among all if none is)."""
    word, triple = letter_triples(words)
    scores = np.stack([np.bincount(word, column[triple], len(words)) for column in model.triples.T], axis=1)
    able = model.writes[scripts(words)]
    scores[~able & able.any(axis=1, keepdims=True)] = -1e4
    scores -= scores.max(axis=1, keepdims=True)
    return np.maximum(scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)), -30)


def label_words(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, where every switch inside a text costs ``penalty``.

    Texts lie one after another in ``scores``; step t handles word t of all of them at once.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    stay = np.ones(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    best = scores[starts[: active[0]]] if len(active) else scores
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        before = best[: active[t]]
        source[at] = before.argmax(axis=1)
        switched = before.max(axis=1, keepdims=True) - penalty
        stay[at] = before >= switched
        best[: active[t]] = np.maximum(before, switched) + scores[at]
    labels = np.zeros(len(scores), np.int16)
    now = best.argmax(axis=1).astype(np.int16) if len(active) else labels
    for t in range(len(active) - 1, -1, -1):
        at = starts[: active[t]] + t
        here = now[: active[t]]
        labels[at] = here
        if t:
            now[: active[t]] = np.where(stay[at, here], here, source[at])
    return labels


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows whose text has a word to identify a language by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([any(map(str.isalpha, t or "")) for t in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 6.0) -> DataFrame:
    """Language and spans of each whole text.

    Result: doc_id, lang_pred, score (share of the words in that language),
    spans (language, first word and number of words of each stretch). A text
    that is null or has no letter is ``und`` with score 0 and no spans; ties
    go to the language first in alphabetical order. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in slices(batches, limit=8_000_000):
            found = [words_of((t or "").lower()) if known.languages else [] for t in batch["text"].to_pylist()]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            codes, words = pd.factorize(np.array([w for ws in found for w in ws], object))
            winner, share = np.full(len(found), len(names) - 1), np.zeros(len(found))
            offsets, runs = np.zeros(len(found) + 1, np.int32), pa.array([], span)
            if len(words):
                labels = label_words(word_scores(known, list(words))[codes], lengths, penalty)
                doc = np.repeat(np.arange(len(found)), lengths)
                votes = np.bincount(doc * len(names) + labels, minlength=len(found) * len(names)).reshape(len(found), -1)
                some = lengths > 0
                winner[some] = votes[some].argmax(axis=1)
                share[some] = votes[some].max(axis=1) / lengths[some]
                first = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])])
                offsets[1:] = np.cumsum(np.bincount(doc[first], minlength=len(found)))
                inside = first - (np.cumsum(lengths) - lengths)[doc[first]]
                runs = pa.StructArray.from_arrays([pa.array(names[labels[first]]), pa.array(inside), pa.array(np.diff(np.r_[first, len(labels)]))], fields=list(span))
            spans = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names[winner], pa.string()), pa.array(share), spans], ["doc_id", "lang_pred", "score", "spans"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang:string,start:bigint,words:bigint>>")
