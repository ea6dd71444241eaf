"""Token ids of whole texts under public byte-level tokenizers.

The ``tokenizers`` library defines the ids, but also tracks where each token lies
in the text, which takes most of its time.  Texts in Latin letters go through a
plain split and a merge table made from the same definition instead; all others go
to the library.  A text is worked through piece by piece, so a very long one needs
little more than its own size, and nothing is remembered between texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Characters of a text that are worked on at once.
PIECE = 1 << 17

# Letters, numbers and white space below U+0180, where every release of Unicode agrees.
LETTERS, NUMBERS, BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
# Any other character than those, common signs and dashes; the zero character and the dotted capital I need the library.
_UNUSUAL = re.compile("[^\x01-\u012f\u0131-\u017f\u2010-\u2027\u2030-\u205e\u20ac]")
# Pieces that the byte-level tokenizers never merge across, with and without the blank before them.
_SPACED = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{BLANKS}{LETTERS}{NUMBERS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")
_SINGLE = re.compile(f"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{NUMBERS}]|[^{BLANKS}{LETTERS}{NUMBERS}]+")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def read_model(file: str, folder: str | None = None) -> bytes:
    """A tokenizer's file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """The definition of a tokenizer that is kept as JSON."""
    return read_model(file, folder).decode()


def text_pieces(text: str) -> Iterator[str]:
    """Slices of about ``PIECE`` characters; each but the first begins with a single blank between two words."""
    start = 0
    while start < len(text):
        blank = _CUT.search(text, start + PIECE)
        stop = blank.start() if blank else len(text)
        yield text[start:stop]
        start = stop


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level BPE: printable ones as they are, the others from U+0100 on."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(definition: str, end_mark: str | None = None) -> dict[bytes, int]:
    """The bytes behind each ordinary token; ``end_mark`` at its end becomes a zero byte."""
    parsed = json.loads(definition)
    special = {t["content"] for t in parsed["added_tokens"]}
    back = byte_letters()
    found = {}
    for token, i in parsed["model"]["vocab"].items():
        if token not in special:
            ended = end_mark is not None and token.endswith(end_mark)
            found[bytes(back[c] for c in (token.removesuffix(end_mark) if ended else token)) + b"\0" * ended] = i
    return found


class ByteTokenizer:
    """A byte-level BPE whose definition has neither normalizer nor added blank, as ``byte_bpe_50k.json``."""

    #: What the merge table splits on, and the mark that ends a token at the end of a piece.
    pattern, end_mark = _SPACED.pattern, None

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        self.special = {t.content: i for i, t in self.full.get_added_tokens_decoder().items() if t.special}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.full.encode_special_tokens = True  # special strings are found before anything else
        self.merges = tiktoken.Encoding(
            "merges", pat_str=self.pattern, mergeable_ranks=token_bytes(definition, self.end_mark), special_tokens={})

    def _encoded(self, piece: str) -> list[int]:
        return self.merges.encode_ordinary(piece)

    def piece_ids(self, piece: str) -> list[int]:
        """Ids of one of ``text_pieces``; special strings in it are plain text."""
        if _UNUSUAL.search(piece):
            return self.full.encode(piece, add_special_tokens=False).ids
        return self._encoded(piece)

    def words(self, piece: str) -> list[str]:
        """The parts of a piece that no token crosses."""
        if _UNUSUAL.search(piece):
            return [piece[a:b] for _, (a, b) in self.full.pre_tokenizer.pre_tokenize_str(piece)]
        return _SPACED.findall(piece)

    def between_special(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text cut at special strings: (plain text, None) or (special string, its id)."""
        if not any(s in text for s in self.special):
            yield text, None
            return
        for part in self.split_special.split(text):
            yield part, self.special.get(part)


class WordTokenizer(ByteTokenizer):
    """A lower-casing byte-level BPE that drops white space and marks word ends, as ``word_bpe_49k.json``."""

    pattern, end_mark = r"[^\x00]+\x00", "</w>"

    def __init__(self, definition: str):
        super().__init__(definition)
        self.width = np.dtype("<u2" if self.full.get_vocab_size() <= 1 << 16 else "<u4")

    def _encoded(self, piece: str) -> list[int]:
        words = _SINGLE.findall(piece.lower())
        return self.merges.encode_ordinary("\0".join(words) + "\0") if words else []

    def ids(self, text: str | None) -> bytes:
        """All ids of a text, packed as ``width``; special strings in it become their own ids."""
        return b"".join([
            np.array([special] if special is not None else self.piece_ids(piece), dtype=self.width).tobytes()
            for part, special in self.between_special(text or "") for piece in text_pieces(part)])


_TOKENIZERS: dict[tuple[type, int], ByteTokenizer] = {}


def worker_tokenizer(definition: str, kind: type[ByteTokenizer] = WordTokenizer) -> ByteTokenizer:
    """The process's own tokenizer for a definition."""
    key = kind, hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = kind(definition)
    return _TOKENIZERS[key]
