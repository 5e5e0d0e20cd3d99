"""A training corpus from raw documents: kept languages, no copies, no personal data, packed into sequences.

Each stage takes the documents its predecessor kept. All but the last return
the columns of ``documents``; the last returns the token ids of every piece and
its place in a sequence. ``n_chars`` follows the text where a stage changes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm import language_id, personal_data
from rankcast.llm.near_duplicates import near_duplicates
from rankcast.llm.packing import pack_sequences, token_pieces
from rankcast.llm.repeated_spans import remove_repeated_spans
from rankcast.llm.tables import written


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is one, brought in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def with_own_ids(docs: DataFrame) -> DataFrame:
    """The same rows, with an id for every text.

    Later stages tell documents apart by ``doc_id``. Of different texts under
    one id, one keeps it; the others, and texts without an id, get a hash of
    the id and text. Rows that repeat both still share their id.
    """
    text = F.xxhash64("text")
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("keeps_id"), F.max(text).alias("last")).where("keeps_id <> last")
    # Columns are named by their side, as a table may have any others.
    marked = docs.alias("docs").join(written(shared.drop("last"), "shared-ids").alias("shared"), F.col("docs.doc_id") == F.col("shared.doc_id"), "left")
    given, text = F.col("docs.doc_id"), F.xxhash64("docs.text")
    own = F.shiftrightunsigned(F.xxhash64("docs.doc_id", "docs.text"), 1).cast(docs.schema["doc_id"].dataType)
    doc_id = F.when(given.isNull() | (F.col("shared.keeps_id") != text), own).otherwise(given).alias("doc_id")
    return marked.select([doc_id if c == "doc_id" else F.col(f"docs.`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; texts without any letter go.

    Where no document names its language, all texts with a letter stay.
    Every text gets an id of its own here.
    """
    return with_own_ids(language_id.with_known_language(docs, language_id.train(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 bytes or more that an earlier one has.

    Bytes left of a character that was cut apart go too, and so does a document with nothing but white space left.
    """
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    left = remove_repeated_spans(docs).select("doc_id", text.alias("text")).dropDuplicates(["doc_id"])
    joined = docs.drop("text").join(left, "doc_id").where(F.col("text").rlike(r"\S"))
    return with_length(joined).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    return with_length(personal_data.mask_personal_data(docs, personal_data.train(docs)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in sequences of 4,096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(written(token_pieces(docs, path), "pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_spans),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
