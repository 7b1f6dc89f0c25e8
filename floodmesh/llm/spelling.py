"""Groups spelling variants of words: words one letter apart, by a variable-length gram index.

Short grams are shared by too many words and long ones are too easily broken by
a changed letter. So every position of a word gets the shortest gram that is
rare: a gram of three letters grows while a dictionary of frequent grams knows
it, up to a length at which some gram of the word must survive any change.

A change affects only the grams that cover it. If it can touch at most m grams
of a word, then of the word's m + 1 rarest grams one is left unchanged in the
variant, at the same place from the start or from the end. Only those grams are
listed; words that meet in a list are compared letter by letter. A list holds
words of one length, or two neighbouring ones, with a rare gram at one place, so
lists stay short however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import ascii_lower
from floodmesh.session import write_round

SHORTEST, LONGEST = 3, 8
# A gram that more than this many words have may grow.
FREQUENT = 32
# At most so many grams of one length are in the dictionary that every task holds.
DICTIONARY = 100_000
END = "\n"


def words(docs: DataFrame) -> DataFrame:
    """doc_id and word of every run of Latin letters (A-Z, a-z, U+00C0 to U+00FF), A-Z in small letters.

    One row per occurrence; a null text has none.
    """
    runs = F.split(ascii_lower(F.col("text").cast("string")), "[^A-Za-zÀ-ÿ]+")
    return docs.select("doc_id", F.explode(runs).alias("word")).where("word != ''")


def vocabulary(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """word and n, its number of rows, of the words that are long and frequent enough. Null words don't count."""
    long_enough = occurrences.where(F.length("word") >= min_chars)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _cut(word: str, start: Column, size: Column) -> Column:
    return F.substring(F.concat(F.col(word), F.lit(END)), start, size)


def frequent_grams(vocab: DataFrame) -> dict[str, int]:
    """The dictionary: grams that many words have, with their numbers of occurrences.

    What counts as many rises with the vocabulary, so that the dictionary keeps its bound.
    """
    positions = vocab.agg(F.sum(F.length("word"))).first()[0] or 0
    least = max(FREQUENT, -(-positions // DICTIONARY))
    starts = F.explode(F.sequence(F.lit(1), F.length("word") + 2 - SHORTEST)).alias("start")
    sizes = F.explode(F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST - 1), F.length("word") + 2 - F.col("start")))).alias("size")
    grams = vocab.select("word", starts).select("word", "start", sizes).select(_cut("word", F.col("start"), F.col("size")).alias("gram"))
    return {r.gram: r.n for r in grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > least).collect()}


def rare_grams(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """(position, gram) of the rarest grams of a word, one more than a changed letter can affect."""
    word += END
    grams = []
    cover = [0] * (len(word) + 1)
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        grams.append((frequent.get(word[start:end], 0), word[start:end], start))
        cover[start] += 1
        cover[end] -= 1
    affected = running = 0
    for change in cover:
        running += change
        affected = max(affected, running)
    return [(start, gram) for _, gram, start in sorted(grams)[: affected + 1]]


def entries(vocab: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """The index: list (a number), longer, word, n.

    The lists of a length hold words of that length and, marked as ``longer``,
    those with one letter more, whose grams stand in the same place or one later.
    """
    known = vocab.sparkSession.sparkContext.broadcast(frequent)
    shortest_word = vocab.agg(F.min(F.length("word"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, length, place, gram, longer = [], [], [], [], []
            for i, word in enumerate(batch["word"].to_pylist()):
                for more in (0, 1):
                    size = len(word) - more
                    if size < shortest_word:
                        continue
                    for start, g in rare_grams(word, min(LONGEST, size + 1 - SHORTEST), known.value):
                        for p in (start, start - 1)[: 1 + more]:
                            row.append(i)
                            length.append(size)
                            place.append(p)
                            gram.append(g)
                            longer.append(bool(more))
            take = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(length, pa.int32()), pa.array(place, pa.int32()), pa.array(gram, pa.string()), pa.array(longer, pa.bool_()), batch["word"].take(take), batch["n"].take(take)],
                ["length", "place", "gram", "longer", "word", "n"],
            )

    rows = vocab.select("word", "n").mapInArrow(run, "length int, place int, gram string, longer boolean, word string, n long")
    return rows.select(F.xxhash64("length", "place", "gram").alias("list"), "longer", "word", "n")


def near_words(vocab: DataFrame) -> DataFrame:
    """word, near, near_n: every pair of words one inserted, deleted or replaced letter apart, both ways round."""
    index = write_round(entries(vocab, frequent_grams(vocab)), "spelling-index")
    a, b = index.where("not longer").alias("a"), index.alias("b")
    met = a.join(b, (F.col("a.list") == F.col("b.list")) & (F.col("b.longer") | (F.col("a.word") < F.col("b.word"))))
    near = met.where(F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1)
    pair = lambda x, y: F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"))
    both = near.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))))
    return both.repartition("word").groupBy("word", "near").agg(F.first("near_n").alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root of every row of (word, form): the last word that the forms lead to.

    Every round doubles the steps taken. Forms must not lead in a circle.
    """
    state = write_round(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = write_round(state.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if state.where("moved").isEmpty():
            return state.select("word", "root")
        state = state.drop("moved")


def variants(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the vocabulary with the word that it is probably a slip of.

    ``occurrences`` has one row per ``word``. Result: word, form, root, n,
    n_near, form_n. form is the most frequent word one letter apart (the first
    in code-point order if equal), if it is at least ``ratio`` (over 1) times as
    frequent; form_n is its n. root is where following the forms ends, the word
    itself if it has none. n_near counts all words one letter apart. No words
    give no rows.
    """
    vocab = write_round(vocabulary(occurrences, min_chars, min_count), "vocabulary")
    best = near_words(vocab).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    known = vocab.join(best, "word", "left")
    is_form = -F.col("best.n") >= ratio * F.col("n")
    known = write_round(known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ), "spelling-forms")
    return known.join(roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
