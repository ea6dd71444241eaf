"""Token counts and alignments against the tokenizers' own results on whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from hydrotemp.llm import alignment, token_counts, tokens
from hydrotemp.llm.tokens import byte_letters, read_model, read_tokenizer

# Made-up texts with awkward characters.
AWKWARD = ["It's DON'T, we'll  end...\n\n of.", "日本語。 🙂! \x1c x ½", "a<|endoftext|>'s<|ENDOFTEXT|> x", " ", "<|endoftext|>", "▁x </s> <unk>"]


def awkward(docs):
    spark = docs.sparkSession
    return docs.unionByName(
        spark.createDataFrame([(300 + i, t) for i, t in enumerate(AWKWARD)], "doc_id long, text string"), allowMissingColumns=True)


def test_counts_equal_the_tokenizer(docs, empty, monkeypatch):
    definition = read_tokenizer("byte_bpe_50k.json")
    full = Tokenizer.from_str(definition)
    rows = awkward(docs)
    found = token_counts.count_tokens(rows, definition, ["doc_id", "text", "row", "result"], 30).collect()
    assert len(found) == rows.count()
    for r in found:
        text = r.row.text or ""
        n = len(full.encode(text, add_special_tokens=False).ids)
        assert r.result.asDict() == {"n_bytes": len(text.encode()), "n_tokens": n, "over_limit": n > 30}, text[:50]
    assert token_counts.count_tokens(empty, definition, ["doc_id"], 30).count() == 0


def test_counts_do_not_depend_on_the_tables(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    tokenizer = token_counts.worker_tokenizer(read_tokenizer("byte_bpe_50k.json"), token_counts.ByteTokenizer)
    text = "unseen wordlets " * 50 + "x" * 500
    counts = {token_counts.WordLengths(shared, tokenizer).count(text) for shared in ({}, {" wordlets": 2})}
    assert counts == {len(tokenizer.full.encode(text).ids)}


def spans(sizes):
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends))


def plain_alignment(text, full, model, letters):
    """Groups and linked id pairs of one text, from the byte ranges of all tokens of the whole text."""
    if not text:
        return "", []
    a = full.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    bytes_a = [bytes(letters[c] for c in full.id_to_token(i)) for i in a]
    pieces = [model.id_to_piece(i) for i in b]
    bytes_b = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return "", []
    span_a, span_b = spans([len(x) for x in bytes_a]), spans([len(x) for x in bytes_b])
    groups, start = [], 0
    for end in sorted({e for _, e in span_a} & {e for _, e in span_b}):
        inside = [",".join(str(i) for i, (_, e) in zip(ids, at) if start < e <= end) for ids, at in ((a, span_a), (b, span_b))]
        groups.append("|".join(inside))
        start = end
    links = [(x, y) for x, (s, e) in zip(a, span_a) for y, (t, f) in zip(b, span_b) if s < f and t < e]
    return ";".join(groups), links


@pytest.mark.parametrize("shared", [1_000_000, 40])
def test_alignment_equals_all_pairs_of_tokens(docs, shared, monkeypatch):
    definition, model = read_tokenizer("byte_bpe_50k.json"), read_model("piece_bpe_32k.model")
    full, pieces = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    full.encode_special_tokens = True
    rows = awkward(docs.where("doc_id < 60 OR doc_id BETWEEN 200 AND 203 OR doc_id IS NULL"))
    expected = [(r.doc_id, *plain_alignment(r.text, full, pieces, byte_letters())) for r in rows.collect()]
    count = Counter(p for _, _, links in expected for p in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = Counter((
        i, groups.count(";") + 1 if groups else 0, len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
        hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, groups, links in expected)
    found = alignment.align_documents(rows, definition, model, ["doc_id", "row"], shared=shared).collect()
    assert Counter((r.row.doc_id, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found) == want
    assert sum(r.n_groups == 0 for r in found) == 3  # null, empty, and a text with the character that stands for a blank


def test_pieces_do_not_change_the_alignment(monkeypatch):
    aligner = alignment.Aligner(read_tokenizer("byte_bpe_50k.json"), read_model("piece_bpe_32k.model"))
    text = "Some made-up  wordlets, naïve  ones;   and\n\nunseenlonglets. " * 40
    whole = aligner.text(text)
    monkeypatch.setattr(tokens, "PIECE", 7)
    cut = aligner.text(text)
    assert {k: list(v) if k in ("pairs", "times") else v for k, v in whole.items()} == {
        k: list(v) if k in ("pairs", "times") else v for k, v in cut.items()}


def test_alignment_of_an_empty_table(empty):
    assert alignment.align_documents(
        empty, read_tokenizer("byte_bpe_50k.json"), read_model("piece_bpe_32k.model"), ["doc_id"]).count() == 0
