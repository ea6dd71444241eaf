"""Packing, archives, chats and mixing: exact round trips and sums."""

from __future__ import annotations

import hashlib
import io
import json
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hydrotemp.llm import archives, chats, mixing, packing, tokens
from hydrotemp.llm.tokens import ByteTokenizer, WordTokenizer, read_tokenizer
from hydrotemp.session import fresh_table_path


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


# Made-up texts with awkward characters.
AWKWARD = [
    "It's DON'T, we'll; end... of.", "Été à l'École—ÉTÉ. ÇA!", "a b　c ́x é.", "12,5 A1b2 x_y  ½x ²", "ΣΑΣ Σ. İI ß ẞ",
    "&&& the### 日本語。 🙂! \x1c x \0 \x85y", "straße. naïve, œuvre!\r\n\n  two", "a<|endoftext|>'s<|ENDOFTEXT|> x<|startoftext|><|", "",
    " ", "<|endoftext|>", "ŉ ǅ ſ ĳ Ÿ µ", "  'S 's’s “q” €5", "x\u200by\u2028z\ufeff",
]


def test_words_equal_the_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "PIECE", 5)
    definition = read_tokenizer("word_bpe_49k.json")
    full, own = Tokenizer.from_str(definition), WordTokenizer(definition)
    for text in AWKWARD + [chr(c) + "a" + chr(c) for c in range(0x250)] + [" ".join(AWKWARD)]:
        ids = np.frombuffer(own.ids(text), own.width).tolist()
        assert ids == full.encode(text, add_special_tokens=False).ids, text


def test_merges_equal_the_tokenizer():
    """Every run of letters in the vocabulary, alone and joined to the next one."""
    for name, kind in (("word_bpe_49k.json", WordTokenizer), ("byte_bpe_50k.json", ByteTokenizer)):
        definition = read_tokenizer(name)
        full, own = Tokenizer.from_str(definition), kind(definition)
        words = [w for t in full.get_vocab() if (w := t.removesuffix("</w>").removeprefix("Ġ")).isascii() and w.isalpha()]
        text = " ".join(words + [a + b for a, b in zip(words, words[1:], strict=False)])
        assert own.piece_ids(text) == full.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_piece(docs, empty):
    definition = read_tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, definition, size=256).collect()
    full = Tokenizer.from_str(definition)
    expected = [(r.doc_id, full.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()]
    sequences, bodies = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        bodies.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert all(s == 256 or s & (s - 1) == 0 for s in sizes)
    # Two rows share the id 203, so their pieces cannot be told apart here.
    whole = [sum((x for _, x in sorted(parts)), []) for key, parts in bodies.items() if key[0] != 203]
    assert sorted(whole) == sorted(ids for i, ids in expected if i != 203)
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in expected)
    assert packing.pack_documents(empty, definition).count() == 0


def test_zip_directory_with_zip64_fields():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("a.bin", "w", force_zip64=True) as f:
            f.write(b"abc")
        z.writestr(zipfile.ZipInfo("b.txt"), "packed" * 50, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    file = pa.BufferReader(out.getvalue())
    first, second = archives.zip_members(file)
    assert archives.read_range(file, first.start, first.size) == b"abc"
    assert (first.name, first.is_stored, second.name, second.is_stored) == ("a.bin", True, "b.txt", False)


def test_pages_survive_the_archive(spark):
    long = "<p>größe</p>" * 30
    html = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "", 0: long, 7: "x" * 3_000_000}
    df = spark.createDataFrame([(i, f"http://a/ü {i}\r\nX: y" if i != 3 else None, h) for i, h in html.items()],
                               "page_id long, url string, html string")
    back = archives.read_archives(archives.write_archives(df, fresh_table_path(spark, "zips"))).collect()
    assert len(back) == len(html)
    for r in back:
        payload = (html[r.page_id] or "").encode()
        copy = r.page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 0) if copy else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.payload == (None if copy else payload)
    assert archives.read_archives(archives.write_archives(df.limit(0), fresh_table_path(spark, "zips"))).count() == 0


def test_pages_without_an_id_and_many_reading_tasks(spark, monkeypatch):
    monkeypatch.setattr(archives, "TASK_BYTES", 500)
    long = "<p>page</p>" * 30
    rows = [(None, "u", long), (None, "u", "a"), (4, "u", long), (4, "u", long), (5, "u", long), *[(i, "u", str(i)) for i in range(10, 60)]]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = archives.read_archives(archives.write_archives(df, fresh_table_path(spark, "zips")))
    back = read.select("page_id", "record_type", "refers_to", F.spark_partition_id().alias("task")).collect()
    kinds = sorted((r.page_id or -1, r.record_type, r.refers_to) for r in back if (r.page_id or 0) < 10)
    assert kinds == [(-1, "response", None)] * 2 + [(4, "response", None)] * 2 + [(5, "revisit", 4)]
    assert len(back) == len(rows) and len({r.task for r in back}) > 5


def test_chat_layouts_round_trip(spark):
    # Made-up turns that look like control strings.
    odd = "a <|turn|>user\n<|end|>\n <\\| <\\\\| \\ <"
    records = {
        1: {"messages": [{"role": "system", "content": ""}, {"role": "user", "content": odd}, {"role": "assistant", "content": odd}]},
        2: {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}, {"from": "gpt", "value": odd}]},
        3: {"prompt": odd, "completion": "é\n"},
        4: {"instruction": "do", "input": "this", "output": odd},
        5: {"something": {"else": 1}},
    }
    rows = [(i, json.dumps(r)) for i, r in records.items()] + [(6, None), (7, "{broken")]
    df = spark.createDataFrame(rows, "id long, record string")
    out = chats.format_records(df, "id").select(
        "*", chats.read_turns(F.col("formatted")).alias("turns"), chats.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r.id: r for r in out.collect()}
    assert [tuple(t) for t in found[1].turns] == [("system", ""), ("user", odd), ("assistant", odd)] and found[1].loss == odd
    assert [tuple(t) for t in found[2].turns] == [("user", "q"), ("assistant", ""), ("assistant", odd)] and found[2].loss == odd
    assert [tuple(t) for t in found[3].turns] == [("user", odd), ("assistant", "é\n")] and found[3].loss == "é\n"
    assert [tuple(t) for t in found[4].turns] == [("user", "do\n\nthis"), ("assistant", odd)]
    assert all((found[i].layout, found[i].formatted) == ("unknown", None) for i in (5, 6, 7))
    assert chats.format_records(df.limit(0), "id").count() == 0


def test_very_long_chats_are_written_or_refused(spark):
    # A made-up answer, longer than the JSON parser takes.
    answer = F.repeat(F.lit('a "b"\n'), 3_500_000)
    turns = F.array(F.struct(F.lit("assistant").alias("role"), answer.alias("text")))
    long = spark.range(1).select("id", F.lit(None).cast("string").alias("record"), turns.alias("turns"))
    row = chats.format_records(long, "id", turns_col="turns").select("layout", F.col("loss_spans")[0].length.alias("n")).first()
    assert tuple(row) == ("turns", 21_000_000)
    record = F.to_json(F.struct(F.lit("q").alias("prompt"), answer.alias("completion")))
    with pytest.raises(Exception, match="too large for the JSON parser"):
        chats.format_records(spark.range(1).select("id", record.alias("record")), "id").select("layout").collect()
    broken = spark.range(1).select("id", F.concat(F.lit("{"), record).alias("record"))
    assert chats.format_records(broken, "id").first().layout == "unknown"


def test_rates_meet_targets(docs, empty):
    weights = {"de": 0.5, "en": 0.25, "fr": 0.25}
    plain = docs.where("doc_id < 90")
    rates = mixing.mix(plain, plain, "lang", weights=weights)
    rows = rates.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("rate")).alias("n"), F.min("copies").alias("least")).collect()
    total = sum(r.n for r in rows)
    assert all(abs(r.n / total - weights[r.domain]) < 0.02 and r.least >= 1 for r in rows)
    assert mixing.mix(docs, docs, "lang").where("rate < 1 OR copies < 1 OR tokens IS NULL").count() == 0
    assert mixing.mix(empty, empty, "lang").count() == 0
    assert {r.rate for r in mixing.mix(plain, empty, "lang").collect()} == {1.0}
