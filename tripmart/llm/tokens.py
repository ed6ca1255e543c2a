"""Token ids of whole texts, with the ids of recurring words kept in each worker."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

# The pattern of tokenizers whose tokens are letters, one digit or other characters, without white space.
_LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-zÀ-ÖØ-öø-įı-ɏ"  # without İ, whose lower case ends in a combining dot
_LATIN = "0-9" + _LETTERS
_MARKS = r"!-/:-@\[-`{-~"
# White space and what follows it, up to the next white space or the next ASCII mark after a Latin letter or digit.
_PIECES = re.compile(rf"[{_SPACE}]*[^{_SPACE}{_LATIN}]*[{_LATIN}]*(?:[^{_SPACE}{_LATIN}{_MARKS}][^{_SPACE}{_LATIN}]*[{_LATIN}]*)*")

# Pieces that are one pre-token for every tokenizer that pieces suit.
_WORD = re.compile(rf" ?[{_LETTERS}]+")

# Byte-level models read printable bytes as Latin-1 characters and the others, in order, as those from U+0100 on.
_UNPRINTED = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte)]
BYTE_LEVEL = {byte: 256 + place for place, byte in enumerate(_UNPRINTED)}


def _splits(parts: dict) -> bool:
    """Whether no token of this tokenizer reaches over the ends of pieces."""
    before, folded = parts["pre_tokenizer"] or {}, parts["normalizer"]
    if any(x["normalized"] or x["lstrip"] or x["rstrip"] for x in parts["added_tokens"]):
        return False
    if before.get("type") == "ByteLevel":
        return before["use_regex"] and not before["add_prefix_space"] and not folded
    step, *after = before.get("pretokenizers", [{}])
    folds = {x["type"] for x in (folded or {}).get("normalizers", [])}
    if [(x["type"], x["add_prefix_space"], x["use_regex"]) for x in after] != [("ByteLevel", False, False)]:
        return False
    return step.get("pattern") == {"Regex": _LETTER_RUNS} and step["invert"] and folds <= {"NFC", "Replace", "Lowercase"}


class _Recurring(dict):
    """Ids by string, found when first asked for.

    At ``held`` strings a new generation begins; what is not asked for again during it is forgotten.
    Long strings are never kept, which bounds the memory.
    """

    def __init__(self, find: Callable[[str], bytes], held: int):
        self._find, self._held = find, held
        self._before: dict[str, bytes] = {}

    def __missing__(self, string: str) -> bytes:
        if len(self) >= self._held:
            self._before = dict(self)
            self.clear()
        ids = self._before.get(string)
        if ids is None:
            ids = self._find(string)
        if len(string) <= 64:
            self[string] = ids
        return ids


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, the same ids as encoding each text as a whole.

    A text's ids are those of its pieces in turn.  Ids of recurring pieces are kept
    from text to text, at most twice ``held`` of them.  Texts that spell out a special
    token, and all texts of tokenizers of another build, are encoded as a whole.  With
    ``ordinary`` the strings of special tokens are text like any other.
    """

    def __init__(self, path: str, held: int = 250_000, ordinary: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = ordinary
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self._split = _splits(parts)
        self._special = [] if ordinary else [x["content"] for x in parts["added_tokens"]]
        self._model = self._tokenizer.model
        self._spaces = (parts["pre_tokenizer"] or {}).get("type") == "ByteLevel"  # else words lose their space
        self._lower = '"Lowercase"' in json.dumps(parts["normalizer"])
        self._pieces = _Recurring(self._piece, held)

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if not _WORD.fullmatch(piece):
            return self._whole(piece)
        if not self._spaces:
            piece = piece.lstrip(" ")
        if self._lower:
            piece = piece.lower()
        found = self._model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LEVEL))
        return array("I", [x.id for x in found]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null counts as empty."""
        text = text or ""
        if not self._split or any(x in text for x in self._special):
            return self._whole(text)
        return b"".join(map(self._pieces.__getitem__, _PIECES.findall(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return WordEncoder(path)
