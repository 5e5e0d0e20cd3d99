"""Documents as token ids, packed into training sequences by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankcast.llm import text_arrays as ta

WINDOW = 4096
END_ID = 2
CACHED_WORDS = 500_000
GROUP_WINDOWS = 256
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Token ids (little-endian 32-bit) of words, for a tokenizer that never joins text across white space.

    Words repeat, so each is encoded once and kept; the first ``CACHED_WORDS``
    are, among which the common ones soon are. Words of Latin letters go to the
    tokenizer's model piece by piece; all others through the whole tokenizer,
    which also normalizes them.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.pieces: dict[str, bytes] = {}

    def ids(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            plain = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
            found = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(plain)])
            if len(self.pieces) < CACHED_WORDS:
                self.pieces[piece] = found
        return found

    def __missing__(self, word: str) -> bytes:
        if not (word.isascii() or max(word) < "\u0250" and "\u0130" not in word):
            found = self.ids(word)
        elif word.isalpha():
            found = self.piece(word.lower())
        elif word[:-1].isalpha() and word[-1] in ".,":
            found = self.piece(word[:-1].lower()) + self.piece(word[-1])
        else:
            found = b"".join(map(self.piece, SPLIT.findall(word.lower())))
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split, but not to the tokenizer
            return self.ids(text)
        return b"".join([self[word] for word in text.split()])


_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Every document's ids with ``end_id`` after them, cut into full windows and a rest.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). A
    null text is empty and gives ``end_id`` alone. Rows with a null id are left
    out. The tokenizer's file must be found under the same path on executors.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(tokenizer_path, None) or WordEncoder(tokenizer_path)
        _encoders[tokenizer_path] = encoder
        end = np.array([end_id], "<u4").tobytes()
        for part in ta.slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                ids = encoder.encode(text or "") + end
                rows += [(doc_id, at // 4, len(piece) // 4, len(ids) // 4, piece) for at in range(0, len(ids), 4 * window) if (piece := ids[at : at + 4 * window])]
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


class OpenWindows:
    """Open windows by the room left in them; a segment tree over the room finds the tightest fit."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        if room:
            self.at[room].append(sequence)
            self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The window with the least room that still holds ``size``, as (room, sequence)."""
        node = size + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.at[room].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence (counted from 0) and its offset there."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, count = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fit = windows.take(size)
        if fit is None:
            fit, count = (window, count), count + 1
        room, sequences[i] = fit
        offsets[i] = window - room
        windows.add(room - size, int(sequences[i]))
    return sequences, offsets


def pack_sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and a ``length`` of 1 to ``window``.

    Pieces are dealt into groups of about ``GROUP_WINDOWS`` windows of ids that
    pack on their own. Pieces of half a window or less leave at most one window
    of a group less than half full, however short they are. The ids are counted
    first, so pass a written table rather than one that is dear to compute.
    """
    groups = max(1, round((pieces.agg(F.sum("length")).first()[0] or 0) / (GROUP_WINDOWS * window)))

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequences, offsets = best_fit_decreasing(group.column("length").to_numpy(), window)
        out = group.drop_columns(["packing_group"])
        return out.append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequences)).append_column("offset", pa.array(offsets))

    grouped = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return grouped.groupBy("packing_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")
