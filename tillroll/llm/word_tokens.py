"""Token ids of pieces of text, with the tokenizer's model asked once for each distinct word.

A tokenizer spends most of its time on normalising and cutting, and a corpus has far
more pieces ("word", "Word," and "word.") than words.  For tokenizers that lower-case
text and cut it by one pattern, pieces of plain characters are therefore cut here, and
only words not seen before go to the model.  All other pieces go through the whole
tokenizer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from tokenizers import Tokenizer

from tillroll.llm.bpe import byte_letters
from tillroll.llm.words import PieceCache

# Letters that stay single letters when they are normalised and lower-cased.
_LETTERS = "a-zß-öø-ÿœ"
# What pieces of plain characters consist of; `<` begins special tokens.
_PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿŒœ]*")
_NORMALISERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"}]


def word_pattern(spec: dict) -> re.Pattern | None:
    """How a tokenizer cuts plain lower-case text into words, if one pattern says so."""
    try:
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        fits = (spec["normalizer"]["normalizers"] == _NORMALISERS and level["type"] == "ByteLevel"
                and not level["add_prefix_space"] and not level["use_regex"]
                and split["type"] == "Split" and split["invert"] and split["behavior"] == "Removed"
                and all("<" in t["content"] for t in spec["added_tokens"]))
        pattern = split["pattern"]["Regex"]
    except (KeyError, TypeError, ValueError):
        return None
    return re.compile(pattern.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", "0-9")) if fits else None


class WordTokens:
    """Encodes blank-free pieces to little-endian ids of ``width`` bytes."""

    def __init__(self, tokenizer_json: str, width: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pattern = word_pattern(json.loads(tokenizer_json))
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.packed = [i.to_bytes(width, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words = PieceCache(self._encode_words, limit=500_000)

    def _encode_words(self, new: list[str]) -> Iterator[bytes]:
        for word in new:
            if not word.isascii():
                word = "".join([self.letters[b] for b in word.encode()])
            yield b"".join([self.packed[t.id] for t in self.model.tokenize(word)])

    def _encode_whole(self, pieces: list[str]) -> Iterator[bytes]:
        for k in range(0, len(pieces), 2_000):
            for x in self.tokenizer.encode_batch_fast(pieces[k:k + 2_000], add_special_tokens=False):
                yield b"".join([self.packed[i] for i in x.ids])

    def __call__(self, pieces: list[str]) -> list[bytes]:
        if self.pattern is None:
            return list(self._encode_whole(pieces))
        plain, cut_up = _PLAIN.fullmatch, self.pattern.findall
        cut = [cut_up(p.lower()) if plain(p) else None for p in pieces]
        self.words.forget_if_full()
        self.words.learn(w for ws in cut if ws for w in ws)
        others = self._encode_whole([p for p, ws in zip(pieces, cut) if ws is None])
        look = self.words.__getitem__
        return [next(others) if ws is None else look(ws[0]) if len(ws) == 1 else b"".join(map(look, ws))
                for ws in cut]
