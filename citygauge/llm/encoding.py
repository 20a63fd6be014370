"""Fast, exact token ids for whole texts with a ``tokenizers`` vocabulary file.

Byte-level BPE never merges across the boundary before a blank or line break
that is followed by a visible character. A text is therefore cut there, and
the ids of each distinct chunk are looked up in a bounded cache, so that only
new chunks reach the BPE model. Ids equal ``Tokenizer.encode`` on the whole text;
texts that contain an added token, such as "<|endoftext|>", are left to it.
"""

from __future__ import annotations

import os
from functools import lru_cache
from string import punctuation

import regex
from tokenizers import Tokenizer

PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Above this character the pattern is left to the vocabulary's own library,
# whose Unicode tables may be of another version.
LAST_LATIN = "ɏ"
ODD_CHARACTER = regex.compile(r"[^\t\n\r -~ -ɏ]")


def _byte_alphabet() -> dict[int, str]:
    """Byte-level BPE spells printable Latin-1 bytes as themselves and shifts the others past U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(shifted)}


class _Chunks(dict):
    """Ids by chunk without its leading blank; None for a chunk that the cut does not cover."""

    def __init__(self, encode, word, marks, capacity: int):
        super().__init__()
        self.encode, self.word, self.marks, self.capacity = encode, word, marks, capacity

    def __missing__(self, chunk: str) -> bytes | None:
        if len(self) >= self.capacity:
            self.clear()
        broken = chunk[:1] == "\n"
        if chunk.isascii():  # most new chunks are one word, perhaps with marks behind it
            bare = chunk.rstrip(punctuation)
            word = bare[1:] if broken else bare
            if word.isalpha():
                ids = self.word(word, True) if broken else self.get(word) or self.word(word)
                if len(bare) < len(chunk):
                    ids += self.marks(chunk[len(bare):])
                self[chunk] = ids
                return ids
        first = chunk[1:2] if broken else chunk[:1]
        if not first or first.isspace() or chunk[-1].isspace():
            ids = None
        else:
            ids = self.encode(chunk if broken else " " + chunk)
        self[chunk] = ids
        return ids


class Encoder:
    """Token ids of whole texts, as bytes of little-endian unsigned 32-bit ids.

    ``cached_chunks`` bounds the memory: about 180 bytes for each chunk. With
    ``spell_special``, text that spells a special token is ordinary text; else
    it becomes that token, as the library has it by default.
    """

    def __init__(self, path: str, cached_chunks: int = 1_000_000, spell_special: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = spell_special
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()
                      if not (spell_special and t.special)]
        pre = self.tokenizer.pre_tokenizer
        self.byte_level = (type(pre).__name__ == "ByteLevel" and not pre.add_prefix_space and pre.use_regex
                           and self.tokenizer.normalizer is None)
        alphabet = _byte_alphabet()
        self.spelling = {i: alphabet[i] for i in range(256)}
        self.model = self.tokenizer.model
        self.tokenize = self.model.tokenize
        if self.byte_level:
            self.model._resize_cache(0)  # this class keeps its own
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.blank = alphabet[ord(" ")]
        self.line_break = self._merged("\n") if self.byte_level else b""
        self.chunks = _Chunks(self._chunk, self._word, lru_cache(4096)(self._merged), cached_chunks)

    def _whole(self, text: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _word(self, word: str, broken: bool = False) -> bytes:
        """A word of ASCII letters or digits after a blank, or after a line break."""
        packed = self.packed
        if broken:
            return self.line_break + b"".join([packed[t.id] for t in self.tokenize(word)])
        return b"".join([packed[t.id] for t in self.tokenize(self.blank + word)])

    def _merged(self, token: str) -> bytes:
        if token.isascii() and token[1:].isalnum() and token[0] == " ":
            return self._word(token[1:])
        spelled = token.encode().decode("latin-1").translate(self.spelling)
        return b"".join([self.packed[t.id] for t in self.tokenize(spelled)])

    def _chunk(self, text: str) -> bytes:
        if not text.isascii() and ODD_CHARACTER.search(text):
            return self._whole(text)
        if text[0] == " " and text[1:].isalpha():
            return self._merged(text)
        return b"".join([self._merged(token) for token in PRE_TOKENS.findall(text)])

    def ids(self, text: str | None) -> bytes:
        """The ids of one text; a null text has none."""
        if not text:
            return b""
        if not self.byte_level:
            return self._whole(text)
        for token in self.added:
            if token in text:
                return self._whole(text)
        head, *rest = text.replace("\n", " \n").split(" ")
        try:
            if head and not head[-1].isspace():
                return self._chunk(head) + b"".join(map(self.chunks.__getitem__, rest))
        except TypeError:  # blanks in a row, or at the end
            pass
        return self._chunk(text)


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, spell_special: bool = False) -> Encoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    if (path, spell_special) not in _encoders:
        _encoders[path, spell_special] = Encoder(path, spell_special=spell_special)
    return _encoders[path, spell_special]


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
