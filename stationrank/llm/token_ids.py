"""Token ids of whole texts, encoded part by part through a bounded cache.

Byte-pair tokenizers cut a text by a pattern before they merge anything, and
merge each part on its own.  A text is therefore cut by the tokenizer's own
pattern, and a part met before costs one dictionary lookup.  Letters and digits
that not every version of Unicode knows as such could be cut differently.  A text
that holds some is cut at single blanks and line breaks instead, which always
part words, or encoded in one go if it has runs of white space.  All ways give
the same ids.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

# Parts a cache holds before the older half of them is dropped; about 100 MB.
CACHED_PARTS = 500_000
# Longer parts are encoded each time, so that none can fill the memory.
LONGEST_CACHED = 200
# White space other than single blanks and line breaks between other characters.
_OTHER_SPACE = re.compile(r"[^\S \n]|[ \n][ \n]")
_PIECE = re.compile(r" ?[^ \n]+|[ \n]")
# Control characters that only some patterns take for white space.
_SPACE_TO_SOME = (0x1C, 0x1D, 0x1E, 0x1F, 0x85)
# Where byte-level tokenizers cut if their file names no pattern.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _steps(part: dict | None, group: str) -> list[dict]:
    return [] if part is None else part.get(group, [part])


def _ranges(numbers: Iterable[int]) -> str:
    """Ascending code points as the inside of a character class."""
    runs: list[list[int]] = []
    for n in numbers:
        if runs and runs[-1][1] == n - 1:
            runs[-1][1] = n
        else:
            runs.append([n, n])
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in runs)


def _compiled(pattern: str) -> re.Pattern | None:
    """A pattern with the classes of letters and numbers written out, or None if it has others."""
    for kind in "LN":
        name, members = rf"\p{{{kind}}}", _ranges(n for n in range(0x10000) if unicodedata.category(chr(n))[0] == kind)
        pattern = re.sub(r"\[(?:\\.|[^\]\\])*\]", lambda found: found[0].replace(name, members), pattern).replace(name, f"[{members}]")
    try:
        return re.compile(pattern)
    except re.error:
        return None


def _cutter(settings: dict) -> re.Pattern | None:
    """The pattern whose matches the tokenizer encodes one by one, or None if it cuts in another way."""
    for step in _steps(settings["normalizer"], "normalizers"):
        if step["type"] not in ("NFC", "Lowercase") and (step["type"], step.get("pattern"), step.get("content")) != ("Replace", {"Regex": r"\s+"}, " "):
            return None
    steps = _steps(settings["pre_tokenizer"], "pretokenizers")
    if not steps or steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"]:
        return None
    if len(steps) == 1 and steps[0]["use_regex"] and not settings["normalizer"]:
        return _compiled(_BYTE_LEVEL)
    if len(steps) == 2 and steps[0]["type"] == "Split" and not steps[1]["use_regex"]:
        if steps[0]["behavior"] == "Removed" and steps[0]["invert"] and "Regex" in steps[0]["pattern"]:
            return _compiled(steps[0]["pattern"]["Regex"])
    return None


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(others)}


@functools.cache
def _unsure(normalized: bool) -> re.Pattern:
    """Finds characters that Unicode versions class, or with ``normalized`` compose or lower-case, differently."""
    old = unicodedata.ucd_3_2_0

    def kind(category: str) -> str:
        return category[0] if category[0] in "LNZ" else ""

    def sure(c: str) -> bool:
        now = unicodedata.category(c)
        return now not in ("Cn", "Cs") and kind(now) == kind(old.category(c))

    def plain(c: str) -> bool:
        parts = unicodedata.category(c)[0] == "M" or "ᄀ" <= c <= "ᇿ" or unicodedata.normalize("NFC", c) != c
        return not parts and c != "Σ" and (c.lower() == c or (len(c.lower()) == 1 and sure(c.lower())))

    found = _ranges(n for n in range(0x10000) if n in _SPACE_TO_SOME or not sure(chr(n)) or (normalized and not plain(chr(n))))
    # Beyond these, only emoji are sure.
    return re.compile(f"[{found}\U00010000-\U0001f1ff\U0001fb00-\U0010ffff]")


class _Cache(dict):
    """Ids by text; new ones are made by ``encode``, and those not asked for lately are dropped."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, text: str) -> bytes:
        ids = self._older.get(text)
        if ids is None:
            ids = self._encode(text)
            if len(text) > LONGEST_CACHED:
                return ids
        if len(self) >= CACHED_PARTS // 2:
            self._older = self.copy()
            self.clear()
        self[text] = ids
        return ids


class TextEncoder:
    """Encodes texts with one tokenizer file; ids come as little-endian 32-bit integers.

    Strings of special tokens inside a text count as ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merge, self._letters = self._tokenizer.model.tokenize, _byte_letters()
        settings = json.loads(self._tokenizer.to_str())
        self._cut = _cutter(settings)
        self._unsure = _unsure(bool(settings["normalizer"]))
        self._lowers = any(step["type"] == "Lowercase" for step in _steps(settings["normalizer"], "normalizers"))
        self._parts, self._pieces = _Cache(self._merged), _Cache(self._piece)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _merged(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._merge(letters)]).tobytes()

    def _by_parts(self, text: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, self._cut.findall(text.lower() if self._lowers else text)))

    def _piece(self, piece: str) -> bytes:
        return self._whole(piece).tobytes() if self._cut is None or self._unsure.search(piece) else self._by_parts(piece)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, four bytes each; a null text has none."""
        if not text:
            return b""
        if self._cut and not self._unsure.search(text):
            return self._by_parts(text)
        if _OTHER_SPACE.search(text):
            return self._whole(text).tobytes()
        return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, one per Python process, so that its cache outlives a task."""
    return TextEncoder(path)
