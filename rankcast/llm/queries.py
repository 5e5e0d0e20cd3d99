"""The training-data operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.byte_bpe import Vocabulary, decode, encode
from rankcast.llm.collocations import find_collocations
from rankcast.llm.fingerprints import compare_with_next
from rankcast.llm.importance import resample
from rankcast.llm.language_id import held_out, identify, train
from rankcast.llm.licences import find_licences
from rankcast.llm.licences import train as train_licences
from rankcast.llm.near_duplicates import near_duplicates as group_near_duplicates
from rankcast.llm.near_vectors import near_vectors
from rankcast.llm.packing import pack_sequences, token_pieces
from rankcast.llm.personal_data import KINDS, find_personal_data
from rankcast.llm.personal_data import train as train_field
from rankcast.llm.repeated_spans import remove_repeated_spans
from rankcast.llm.tables import written
from rankcast.llm.url_rules import judge_urls
from rankcast.llm.whitening import whiten

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return group_near_duplicates(documents(spark, folder), shingle_size=2)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    both = decode(encode(documents(spark, folder), vocabulary), vocabulary)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier document has."""
    left = remove_repeated_spans(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document's token ids stands in sequences of 4,096."""
    pieces = token_pieces(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    digests = written(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return pack_sequences(digests)


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited copy and with the next document."""
    return compare_with_next(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    found = identify(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = documents(spark, folder)
    found = find_personal_data(docs, train_field(docs))

    def places(column: str) -> Column:
        order = F.expr(f"flatten(transform(array('email', 'ip', 'card', 'phone'), k -> filter({column}, s -> s.kind = k)))")
        return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.expr(f"filter(base, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places("base"), 256).alias("base_sha256"), places("spans").alias("spans"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much they resemble those labelled as good and not toxic."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0")
    return resample(documents(spark, folder), good)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families named in every document."""
    docs = documents(spark, folder)
    return find_licences(docs, train_licences(docs))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's url under the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return find_collocations(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four largest principal components of every embedding, scaled to unit variance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
