"""Fast whole-text encoding with a byte-level BPE file of the ``tokenizers`` library.

The pre-tokenizer never joins what stands before a space to it, so a text is
cut there and every distinct cut is encoded by the library only once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: Pre-tokens of byte-level BPE: contractions, words, numbers, symbols and white space.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SPACES, BEFORE_SPACE = re.compile(r"\s\s"), re.compile(r"(?<=\S)(?= )")
#: Characters that every Unicode version since 8 puts into the same class.  Letters and digits elsewhere may be newer than
#: the library's tables, which then split them as symbols, so texts with other characters go to the library.
SETTLED = re.compile("[^\\0-\u052f\u0621-\u064a\u0660-\u0669\u0904-\u0939\u1e00-\u2bff\u3000-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e\U0001f300-\U0001faff]")
#: Marks that often end a word.
MARKS = (".", ",", "!", "?", ":", ";")
#: Distinct cuts and pre-tokens that a worker remembers; when full, it starts anew.
REMEMBERED = 700_000


def is_settled(text: str) -> bool:
    """Whether all characters are SETTLED; most texts are Latin-1, which is quickly seen."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SETTLED.search(text) is None
    return True


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}


class Remembered(dict):
    """Results by key; an unknown key is worked out."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = found = self.find(key)
        return found


class ByteTokenizer:
    """Ids of a byte-level BPE file; without ``find_special``, names of special tokens in a text are plain text."""

    def __init__(self, path: str, find_special: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not find_special
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()] if find_special else []
        self.space = self.letters[ord(" ")]
        self.pre_tokens = Remembered(self._pre_token)
        self.plain = Remembered(self._cut)
        self.spaced = Remembered(self._spaced)
        probe = "It's 12 é\n\n x  y字!"
        if self.encode(probe).tolist() != self.tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def _pre_token(self, text: str) -> bytes:
        letters = text.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return array(self.dtype.char, [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _cut(self, text: str) -> bytes:
        return b"".join(map(self.pre_tokens.__getitem__, PATTERN.findall(text)))

    def _spaced(self, cut: str) -> bytes:
        """Ids of a cut after a space; most are a word with or without a mark behind it, which need no pattern."""
        if cut.isalpha():
            if cut.isascii():  # these letters stand for themselves
                return array(self.dtype.char, [token.id for token in self.model.tokenize(self.space + cut)]).tobytes()
            return self._pre_token(" " + cut)
        if cut[-1:] in MARKS and cut[:-1].isalpha():
            return self._spaced(cut[:-1]) + self.pre_tokens[cut[-1]]
        return self._cut(" " + cut)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids that the library gives for the whole text, without added ones; none for null."""
        text = text or ""
        if any(special in text for special in self.special) or not is_settled(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        if SPACES.search(text):
            found = map(self.plain.__getitem__, BEFORE_SPACE.split(text))
            return np.frombuffer(b"".join(found), self.dtype)
        first, *rest = text.split(" ")
        return np.frombuffer(self.plain[first] + b"".join(map(self.spaced.__getitem__, rest)), self.dtype)


@lru_cache(maxsize=2)
def load_byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)
