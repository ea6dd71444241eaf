"""Spelling variants: words that one edit separates, and the commoner form of each.

Two words that differ by one inserted, deleted or replaced letter have letter counts
whose squared distance is at most two.  Products of letter-count blocks (Gram
matrices) give all distances of a block at once, and only the pairs within that
distance are compared letter by letter.

A block holds words of two adjacent lengths.  The letters fall into a few classes,
and a word's class counts are its key.  Each word stands in the block of its own
key, and in one more block for each of its classes, whose key has one letter of that
class less.  A word with a letter inserted then meets the shorter word there, and two
words with a replaced letter meet where both lack that letter, so every such pair
shares exactly one block in which it is compared.  Crowded blocks are cut into parts
whose pairs are separate tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotemp.llm.texts import stored
from hydrotemp.llm.tokens import text_pieces
from hydrotemp.operators.graph import follow_to_root

#: Distinct words that a task counts before it hands them on, and the words of a block that are compared at once.
HELD, BLOCK = 200_000, 4_096
#: Letter classes of the block keys, and letter counts of the distances: a to z, the others together in a few.
CLASSES, COUNTS = 8, 32

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_PAIR = "word string, n_near long, form string, form_n long"


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each of the first 256 characters: the count it adds to, and the class of that count."""
    counts = np.array([c - 97 if 97 <= c <= 122 else 26 + c % (COUNTS - 26) for c in range(256)])
    common = "enaotirhsuldcfgbmzwyqxvpkj"  # dealt so that each class gets some frequent letters
    classes = np.arange(COUNTS) % CLASSES
    for place, letter in enumerate(common):
        classes[ord(letter) - 97] = place % CLASSES if place // CLASSES % 2 == 0 else CLASSES - 1 - place % CLASSES
    return counts, classes


def letter_counts(words: list[bytes]) -> np.ndarray:
    """Letters of each word, given in Latin-1, as a row of ``COUNTS`` numbers."""
    lengths = np.array([len(w) for w in words], np.int64)
    letters = letter_tables()[0][np.frombuffer(b"".join(words), np.uint8)]
    cells = np.repeat(np.arange(len(words)), lengths) * COUNTS + letters
    return np.bincount(cells, minlength=len(words) * COUNTS).reshape(-1, COUNTS)


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A to Z in lower case, with at least that many letters and occurrences.

    Null texts have no words; repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            kept = [w for w in counts if len(w) >= least_length]
            out = pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.string()), pa.array([counts[w] for w in kept], pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                for piece in text_pieces(text.as_py() or ""):
                    counts.update(_RUN.findall(piece.encode().lower().decode()))
                    if len(counts) > HELD:
                        yield handed_on()
        yield handed_on()

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def block_members(words: DataFrame) -> DataFrame:
    """Each word in its blocks: ``block`` (the class counts), ``less`` (the class that lacks a letter there, else -1), ``word``, ``n``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = np.eye(CLASSES, dtype=np.int64)[letter_tables()[1]]
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                keys = letter_counts([w.encode("latin-1") for w in part.column("word").to_pylist()]) @ classes
                for less in range(-1, CLASSES):
                    rows = np.arange(len(part)) if less < 0 else np.flatnonzero(keys[:, less])
                    moved = keys[rows]
                    if less >= 0:
                        moved[:, less] -= 1
                    blocks = [k.astype("<u1" if size < 256 else "<u4").tobytes()
                              for k, size in zip(moved, moved.sum(axis=1), strict=True)]
                    chosen = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(blocks, pa.binary()), pa.array(np.full(len(rows), less, np.int32)), *chosen.columns],
                        ["block", "less", "word", "n"])

    return words.select("word", "n").mapInArrow(place, "block binary, less int, word string, n long")


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b`` (words of equal length) are one edit from the same row of ``a``, as long or one letter shorter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    differs = a != b[:, :-1]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])
    return ~((a != b[:, 1:]) & (np.arange(a.shape[1]) >= first[:, None])).any(axis=1)


def near_in_block(words: list[bytes], less: np.ndarray, part: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of near words in one block, the shorter word first; with ``part``, only pairs between its two parts."""
    counts = letter_counts(words).astype(np.float32)
    squares = (counts**2).sum(axis=1)
    lengths = np.array([len(w) for w in words])
    letters, row = {}, np.zeros(len(words), np.int64)
    for n in np.unique(lengths):
        these = np.flatnonzero(lengths == n)
        letters[n] = np.frombuffer(b"".join([words[i] for i in these]), np.uint8).reshape(-1, n)
        row[these] = np.arange(len(these))
    firsts, seconds = [], []
    for start in range(0, len(words), 1024):
        stop = start + 1024
        products = counts[start:stop] @ counts[start:].T
        i, j = np.nonzero(squares[start:stop, None] + squares[None, start:] - 2 * products <= 2)
        i, j = i + start, j + start
        # Words that lack a letter of the same class have the same key, so they meet in the block of that key.
        use = (i < j) & ((less[i] != less[j]) | (less[i] < 0))
        if part is not None:
            use &= part[i] != part[j]
        i, j = i[use], j[use]
        swap = lengths[i] > lengths[j]
        i, j = np.where(swap, j, i), np.where(swap, i, j)
        for m in letters:
            for n in letters:
                these = (lengths[i] == m) & (lengths[j] == n)
                if these.any():
                    x, y = i[these], j[these]
                    near = one_edit(letters[m][row[x]], letters[n][row[y]])
                    firsts.append(x[near])
                    seconds.append(y[near])
    none = [np.zeros(0, np.int64)]
    return np.concatenate(firsts or none), np.concatenate(seconds or none)


def commonest_near(n: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From index pairs: each index with a partner, its number of partners, and the one of largest ``n`` (first index among equals)."""
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((other, -n[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.append(True, one[1:] != one[:-1])) if len(one) else np.zeros(0, np.int64)
    return one[first], np.diff(np.append(first, len(one))), other[first]


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per word with a near word: ``n_near``, and the near word of largest ``n`` as ``form``, ``form_n``; ties take the first in code-point order."""
    members = block_members(words)
    crowded = members.groupBy("block").count().where(F.col("count") > block)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / block)
    own = F.pmod(F.xxhash64("word"), parts)
    # Every two parts of a crowded block meet once, and each part meets itself.
    placed = members.join(crowded, "block", "left").withColumn("part", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).select(
        "block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "less", "word", "n")
    cell = ["block", "low", "high"]

    def cell_starts(table: pa.Table) -> np.ndarray:
        columns = [table[c].to_numpy() for c in cell]
        return np.append(0, np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1)

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        names = table["word"].to_pylist()
        words = [w.encode("latin-1") for w in names]
        n, less, part, low, high = (table[c].to_numpy() for c in ("n", "less", "part", "low", "high"))
        out: list[list] = [[], [], [], []]
        for start, stop in zip(starts, np.append(starts[1:], len(names)), strict=True):
            if stop - start > 1:
                pairs = near_in_block(words[start:stop], less[start:stop], part[start:stop] if low[start] < high[start] else None)
                # Rows are in the order of their words, so the first index among equals is the first word.
                word, n_near, form = commonest_near(n[start:stop], *pairs)
                for column, values in zip(out, ([names[start + i] for i in word], n_near.tolist(),
                                                [names[start + i] for i in form], n[start + form].tolist()), strict=True):
                    column += values
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            out, (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)], ["word", "n_near", "form", "form_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []  # the last cell of a batch may go on in the next one
        for batch in batches:
            if len(batch):
                table = pa.concat_tables([*held, pa.Table.from_batches([batch])])
                starts = cell_starts(table)
                if len(starts) > 1:
                    yield compare(table.slice(0, starts[-1]), starts[:-1])
                held = [table.slice(starts[-1])]
        for table in held:
            yield compare(table, np.zeros(1, np.int64))

    found = placed.repartition(*cell).sortWithinPartitions(*cell, "word").mapInArrow(run, _PAIR)
    best = F.min(F.struct((-F.col("form_n")).alias("m"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.form").alias("form"), (-F.col("b.m")).alias("form_n"))


def variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """For each row of ``word_counts``: ``form``, the commonest near word if ``ratio`` times as frequent, and ``root``.

    ``root`` follows the forms to the last one; it is the word itself if it has no
    form.  ``n_near`` counts the near words, ``form_n`` is the form's ``n``.
    """
    words = stored(words, "words")
    near = near_words(words)
    formed = F.col("form_n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("form_n")).alias("form_n")), "word_forms")
    roots = follow_to_root(found, "word", "form").select(F.col("node").alias("word"), "root")
    return found.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
