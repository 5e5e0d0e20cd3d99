"""Byte-level BPE encoding and decoding with one global encoding of every distinct word.

Texts are split into words by the tokenizer's pattern. The distinct words of
each chunk of documents are sent to a bucket by their hash, where the words of
all chunks meet and each distinct one is encoded once. The ids return to the
chunks and are put together again in the order of the words' positions.
Decoding looks ids up in the table of token bytes, whose size the vocabulary
fixes.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from rankcast.llm.chunks import document_chunks, pack, text_bytes, unpack

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BUCKET_BYTES = 16 << 20

# The same splits for texts of Latin letters with the standard library's faster patterns, and what those would split otherwise.
LATIN_PATTERN = r""" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
NOT_LATIN = re.compile("[\x1c-\x1f²³¹¼½¾\u0250-\U0010ffff]")


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """The function that splits a text into words."""
    split = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return split
    latin = re.compile(LATIN_PATTERN).findall
    return lambda text: split(text) if NOT_LATIN.search(text) else latin(text)


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given spans of ``flat``, one after another."""
    return flat[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))]


def in_buckets(words: Iterable[str], buckets: int) -> list[list[str]]:
    """Words by the bucket of their hash, sorted."""
    out: list[list[str]] = [[] for _ in range(buckets)]
    for word in sorted(words):
        out[zlib.crc32(word.encode()) % buckets].append(word)
    return out


@dataclass(frozen=True)
class Vocabulary:
    """Token ids by their bytes, and the pattern that splits a text into words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @staticmethod
    def read(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """From a file with a base64 token and its id on each line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def __hash__(self) -> int:
        return hash((len(self.ranks), self.pattern))


@lru_cache(maxsize=2)
def _encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids array<int>) for every row with an id; a null text has no ids. Other columns are ignored."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    size = text_bytes(docs)
    buckets = max(8, size // BUCKET_BYTES)
    chunks = document_chunks(docs, size)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter(shared.value.pattern)
        for batch in batches:
            for chunk, documents in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                distinct: set[str] = set()
                for text in unpack(documents).column("text"):
                    distinct.update(split(text.as_py() or ""))
                for bucket, own in enumerate(in_buckets(distinct, buckets)):
                    if own:
                        yield pa.RecordBatch.from_pylist([{"bucket": bucket, "chunk": chunk, "words": pack(pa.table({"word": own}))}])

    def answer(asked: pa.Table) -> pa.Table:
        encoder = _encoder(shared.value)._core_bpe
        known: dict[str, bytes] = {}
        out = []
        for words in asked.column("words"):
            own = unpack(words.as_py()).column("word").to_pylist()
            for word in own:
                if word not in known:
                    known[word] = np.array(encoder.encode_single_piece(word.encode()), "<u4").tobytes()
            out.append(pack(pa.table({"ids": pa.array([known[w] for w in own], pa.binary())})))
        return pa.table({"chunk": asked.column("chunk"), "bucket": asked.column("bucket"), "ids": pa.array(out, pa.binary())})

    def assemble(documents: pa.Table, answers: pa.Table) -> Iterator[pa.RecordBatch]:
        split, number = splitter(shared.value.pattern), Numbers()
        parts = [b for packed in documents.column("documents") for b in unpack(packed.as_py()).to_batches(max_chunksize=256)]
        texts = [[np.fromiter(map(number.__getitem__, split(t.as_py() or "")), np.int32) for t in part.column("text")] for part in parts]
        told = dict(zip(answers.column("bucket").to_pylist(), answers.column("ids").to_pylist(), strict=True))
        lengths, starts, flat, at = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64), [], 0
        for bucket, own in enumerate(in_buckets(number, buckets)):
            if own:
                ids = unpack(told[bucket]).column("ids").to_pylist()
                places = [number[w] for w in own]
                lengths[places] = sizes = np.array([len(i) // 4 for i in ids])
                starts[places] = at + np.cumsum(sizes) - sizes
                flat.append(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
                at += len(flat[-1])
        every = np.concatenate([np.zeros(0, np.int32), *flat])
        for part, words in zip(parts, texts, strict=True):
            ids = [gathered(every, starts[w], lengths[w]) for w in words]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])

    asked = chunks.mapInArrow(ask, "bucket long, chunk long, words binary")
    answers = asked.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(answer, "chunk long, bucket long, ids binary")
    joined = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return joined.applyInArrow(lambda a, b: pa.Table.from_batches(assemble(a, b)), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids, decoded binary): the bytes of each row's ids. Null ids give null; an unknown id fails."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value.ranks
        sizes = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        tokens = sorted((rank, token) for token, rank in ranks.items())
        sizes[[rank for rank, _ in tokens]] = [len(token) for _, token in tokens]
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(token for _, token in tokens), np.uint8)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = []
                for ids in part.column("ids"):
                    own = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                    if len(own) and (own.min() < 0 or not sizes[own].all()):
                        raise ValueError("an id stands for no token")
                    decoded.append(gathered(flat, starts[own], sizes[own]).tobytes() if ids.is_valid else None)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(lookup, "doc_id long, ids array<int>, decoded binary")
