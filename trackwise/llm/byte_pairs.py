"""Byte-level BPE ids of whole texts, from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# The usual split of byte-level BPE: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts without runs of white space.  It needs no look-ahead, which halves the time.
PATTERN_WITHOUT_RUNS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""

_RUN = re.compile(r"\s\s")
# The look-ahead fails on runs of about a million; longer ones than this are encoded by themselves.
LONG_RUN = 100_000
# White space as the split understands it, which is less than Python's.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUN = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{LONG_RUN},}}")


def _bytes_by_letter() -> dict[str, int]:
    """Letters that stand for bytes in the file: printable ones for themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """Gives the ids that ``tokenizers`` gives with ``add_special_tokens=False``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        letters = _bytes_by_letter()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merged = [model["vocab"][a + b] for a, b in merges]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        ranks = {
            bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if i <= merged[-1] and letters.keys() >= set(token)
        }
        added = [t for t in content.get("added_tokens") or [] if t["content"]]
        self.added = {t["content"]: t["id"] for t in added}
        # Where several added tokens start at one place, the longest counts.
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")").split if added else lambda text: [text]
        # Tokens that take in white space, or only count as whole words, are left to the library.
        self.library = Tokenizer.from_file(path) if any(t[o] for t in added for o in ("single_word", "lstrip", "rstrip", "normalized")) else None
        self.size = max(*model["vocab"].values(), *self.added.values()) + 1
        self.with_runs = tiktoken.Encoding("byte_pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        self.without_runs = tiktoken.Encoding("byte_pairs_lone", pat_str=PATTERN_WITHOUT_RUNS, mergeable_ranks=ranks, special_tokens={})
        self.only_runs = tiktoken.Encoding("byte_pairs_space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> array:
        """Ids of ``text`` as an array of unsigned 32-bit integers; strings of added tokens get those tokens' ids."""
        parts = self.split(text)
        if len(parts) == 1:
            return self.encode_plain(text)
        if self.library:
            return array("I", self.library.encode(text, add_special_tokens=False).ids)
        ids = self.encode_plain(parts[0])
        for token, part in zip(parts[1::2], parts[2::2]):
            ids.append(self.added[token])
            ids.extend(self.encode_plain(part))
        return ids

    def encode_plain(self, text: str) -> array:
        """Like ``encode``, but strings of added tokens are ordinary text."""
        ids, start = array("I"), 0
        for run in _LONG_RUN.finditer(text) if len(text) >= LONG_RUN else ():
            end = run.end() - (run.end() < len(text))  # the last character goes with what follows
            ids.extend(self._encode_short_runs(text[start : run.start()]))
            ids.extend(array("I", self.only_runs.encode_ordinary(text[run.start() : end])))
            start = end
        ids.extend(self._encode_short_runs(text[start:]))
        return ids

    def _encode_short_runs(self, text: str) -> array:
        encoding = self.with_runs if _RUN.search(text) else self.without_runs
        return array("I", encoding.encode_ordinary(text))

    def decode(self, ids) -> str:
        return self.with_runs.decode_bytes(list(ids)).decode("utf-8")


@lru_cache(maxsize=4)
def encoder(path: str) -> BytePairEncoder:
    """One encoder per worker process and file."""
    return BytePairEncoder(path)
