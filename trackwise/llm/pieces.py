"""SentencePiece encoding that keeps where each piece came from, and decoding.

A text is first normalised with the model's compiled character map: at each
place the longest key of the map is replaced, and every byte that results
remembers the byte it came from.  Pieces of the normalised text are then
projected back to byte spans of the original text.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
_SPACE_BYTES = SPACE.encode()
# Normaliser settings that leave a text as it is: no map, no space added, removed or replaced.
_AS_IT_IS = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])


def message_fields(message: bytes):
    """Numbers and values of a protocol buffer message's fields."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at : at + size]
            at += size


class CharacterMap:
    """Longest-prefix replacement with a compiled map: a double-array trie, then its texts."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest key at ``start``, and what replaces it."""
        if not self.units:
            return None
        found, node = None, self._children(self.units[0])
        for at in range(start, len(text)):
            node ^= text[at]
            unit = self.units[node]
            if unit & 0x800000FF != text[at]:
                break
            node ^= self._children(unit)
            if unit & 0x100:
                found = at + 1 - start, self.units[node] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])])


@dataclass
class Pieces:
    """Ids of a text and, for each, the bytes of the original text that it covers."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """Encodes as the ``sentencepiece`` library does, for BPE models with byte fallback."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = file.read()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.as_it_is = sentencepiece.SentencePieceProcessor(model_proto=model + _AS_IT_IS)
        settings = {n: v for number, spec in message_fields(model) if number == 3 for n, v in message_fields(spec)}
        self.map = CharacterMap(settings.get(2, b""))
        self.adds_space, self.trims = bool(settings.get(3, 1)), bool(settings.get(4, 1))
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        if not any(self.library.is_byte(i) for i in ids):
            raise ValueError("the model must have byte fallback")
        self.sizes = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.names = [str(i) for i in ids]

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The text that pieces are taken from, and each of its bytes' place in the original.

        One more place, the original's length, stands at the end.
        """
        raw = text.encode()
        if not self.map.units and not self.trims:
            plain = np.frombuffer(raw, np.uint8)
            places = np.repeat(np.arange(len(raw) + 1), np.append(np.where(plain == 0x20, len(_SPACE_BYTES), 1), 1))
            out = text.replace(" ", SPACE)
            if self.adds_space and text:
                return SPACE + out, np.concatenate([np.zeros(len(_SPACE_BYTES), int), places])
            return out, places
        return self._mapped(raw)

    def _mapped(self, raw: bytes) -> tuple[str, np.ndarray]:
        parts: list[tuple[bytes, int]] = []
        at, after_space = 0, self.trims
        while at < len(raw):
            width = 1 if raw[at] < 0x80 else 2 if raw[at] < 0xE0 else 3 if raw[at] < 0xF0 else 4
            size, new = self.map.longest(raw, at) or (width, raw[at : at + width])
            if self.trims and after_space:
                new = new.lstrip(b" ")
            if new:
                parts.append((new, at))
                after_space = self.trims and new.endswith(b" ")
            at += size
        end = len(raw)
        while self.trims and parts and parts[-1][0].endswith(b" "):
            new, end = parts.pop()
            if new := new.rstrip(b" "):
                parts.append((new, end))
                break
        if self.adds_space and parts:
            parts.insert(0, (b" ", parts[0][1]))
        out = [new.replace(b" ", _SPACE_BYTES) for new, _ in parts]
        places = np.repeat([place for _, place in parts] + [end], [*map(len, out), 1])
        return b"".join(out).decode(), places

    def encode(self, text: str) -> Pieces:
        normal, places = self.normalised(text)
        ids = self.as_it_is.encode_as_numpy(normal).astype(np.int32)
        ends = np.cumsum(self.sizes[ids])
        return Pieces(ids, places[ends - self.sizes[ids]], places[ends])

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=4)
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and file."""
    return PieceEncoder(path)


def encode_pieces(text: Column, model: str) -> Column:
    """Arrays ``ids``, ``starts`` and ``ends`` of a text's pieces; a null text counts as empty.

    ``starts`` and ``ends`` are byte places in the original text.
    """

    @F.arrow_udf("ids array<int>, starts array<int>, ends array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        rows = [encoder(model).encode(t or "") for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([getattr(r, name).astype(np.int32) for r in rows], pa.list_(pa.int32())) for name in ("ids", "starts", "ends")],
            ["ids", "starts", "ends"],
        )

    return encode(text)


def digest_pieces(text: Column, model: str) -> Column:
    """Digests of a text's ids with the end id, and of the text decoded from them.

    ``n_tokens`` counts the ids, ``ids_sha256`` is taken of the decimal ids joined
    by spaces, ``decoded_sha256`` of the decoded text, and ``covered_bytes`` says
    how far into the original text the pieces reach.  A null text counts as empty.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
    def digest(texts: pa.Array) -> pa.Array:
        coder, rows = encoder(model), []
        for text in texts:
            pieces = coder.encode(text.as_py() or "")
            ids = [*pieces.ids.tolist(), coder.library.eos_id()]
            rows.append(
                {
                    "n_tokens": len(ids),
                    "ids_sha256": sha256(" ".join(map(coder.names.__getitem__, ids)).encode()).hexdigest(),
                    "decoded_sha256": sha256(coder.decode(ids).encode()).hexdigest(),
                    "covered_bytes": int(pieces.ends[-1]) if len(pieces.ends) else 0,
                }
            )
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("covered_bytes", pa.int64())]))

    return digest(text)
