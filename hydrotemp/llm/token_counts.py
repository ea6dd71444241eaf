"""Token counts of whole texts from a two-tier lookup of word lengths.

The number of tokens of a text is the sum over its words (the parts that no
token crosses).  A compact table of the corpus's frequent words and their
lengths goes to every worker; other words are looked up among those that the
worker met before and, failing that, go to the tokenizer.  Words never leave the
worker, so the job has no shuffle.  The tables only save time: a count is the
same whatever they hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotemp.llm.texts import map_texts
from hydrotemp.llm.tokens import ByteTokenizer, read_tokenizer, text_pieces, worker_tokenizer

#: Words in the shared table, documents whose words it is chosen from, and the words that one task may offer for it.
SHARED, SAMPLE, OFFERED = 50_000, 4_000, 20_000
#: Words that a worker remembers besides, before it starts anew; longer ones than this are not remembered.
REMEMBERED, LONGEST = 100_000, 48


class WordLengths(dict):
    """Tokens per word: the shared table itself, then the worker's own memory, then the tokenizer."""

    met: dict[str, int] = {}  # one memory for all tasks of a worker

    def __init__(self, shared: dict[str, int], tokenizer: ByteTokenizer):
        super().__init__(shared)
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> int:
        found = self.met.get(word)
        if found is None:
            found = len(self.tokenizer.full.encode(word, add_special_tokens=False).ids)
            if len(word) <= LONGEST:
                if len(self.met) >= REMEMBERED:
                    self.met.clear()
                self.met[word] = found
        return found

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it counts as one."""
        return sum(
            1 if special is not None else sum(map(self.__getitem__, self.tokenizer.words(piece)))
            for part, special in self.tokenizer.between_special(text) for piece in text_pieces(part))


def frequent_words(docs: DataFrame, definition: str, text_col: str = "text") -> dict[str, int]:
    """Lengths of at most ``SHARED`` frequent words, chosen from about ``SAMPLE`` documents of all parts of the table."""
    share = SAMPLE / max(docs.count(), 1)
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    definition_sent = docs.sparkSession.sparkContext.broadcast(definition)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition_sent.value, ByteTokenizer)
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for piece in text_pieces(text.as_py()):
                    counts.update(tokenizer.words(piece))
                    if len(counts) > 10 * OFFERED:
                        counts = Counter(dict(counts.most_common(OFFERED)))
        top = [(w, n) for w, n in counts.most_common(OFFERED) if n > 1 and len(w) <= LONGEST]
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in top], "n": [n for _, n in top]},
                                         pa.schema([("word", pa.string()), ("n", pa.int64())]))

    offered = (texts.sample(share, seed=5) if share < 1 else texts).mapInArrow(offer, "word string, n long")
    total = offered.toArrow().group_by("word").aggregate([("n", "sum")]).sort_by([("n_sum", "descending"), ("word", "ascending")])
    words = total["word"].slice(0, SHARED).to_pylist()
    tokenizer = worker_tokenizer(definition, ByteTokenizer)
    return {w: len(e.ids) for w, e in zip(words, tokenizer.full.encode_batch(words, add_special_tokens=False), strict=True)}


def count_tokens(
    docs: DataFrame, definition: str, keep: Sequence[str], limit: int, text_col: str = "text"
) -> DataFrame:
    """``row`` (the kept columns) and ``result``: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Special strings in a text count as the tokenizer takes them by default: one
    token each.  Null and empty texts have no bytes and no tokens; repeated rows
    are counted each on their own.
    """
    sent = docs.sparkSession.sparkContext.broadcast((definition, frequent_words(docs, definition, text_col)))
    fields = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("over_limit", T.BooleanType())])

    def run(texts: pa.Array) -> dict:
        lengths = WordLengths(sent.value[1], worker_tokenizer(sent.value[0], ByteTokenizer))
        tokens = np.array([lengths.count(t.as_py() or "") for t in texts], np.int64)
        return {"n_bytes": pc.binary_length(texts).fill_null(0), "n_tokens": tokens, "over_limit": tokens > limit}

    return map_texts(docs, text_col, keep, run, fields)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1,024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, read_tokenizer("byte_bpe_50k.json"), ["doc_id"], 1024).select("row.doc_id", "result.*")
