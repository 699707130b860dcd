"""From raw documents to training sequences.

Each stage takes what the one before it kept, as Parquet, and returns the same
columns; the last returns packed sequences. ``run`` applies all of them to the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import id_key, stored, unused
from ledgerline.llm.language import UNKNOWN, identify_language, language_profiles
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.suffixes import remove_repeats
from ledgerline.sources.tables import read_table

#: Prose of a learned language scores 0.35 and more; noise shares few trigrams with any.
LEAST_LANGUAGE_SCORE = 0.15
SOURCE_WEIGHTS = (5, 2, 1)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, such as null texts, numbers or noise.

    Languages are learned from the documents that name theirs; where ``lang`` is
    null it is filled in. If no document names one, all texts with a letter stay.
    """
    profiles = stored(language_profiles(docs), "languages")
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang, score = unused(docs, "found_lang"), unused(docs, "found_score")
    found = identify_language(docs, profiles, lang_out=lang, score_out=score)
    known = (F.col(lang) != UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE_SCORE)
    return found.where(known).withColumn("lang", F.coalesce("lang", lang)).drop(lang, score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of repeated rows one stays.
    """
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        id_key("doc_id").alias("first_id")).distinct()
    key, turn = unused(docs, "key"), unused(docs, "turn")
    rows = docs.withColumn(key, id_key("doc_id"))
    same = Window.partitionBy(key, F.xxhash64("text")).orderBy("source", "lang")
    return (rows.join(first, rows[key] == first["first_id"], "leftsemi")
            .withColumn(turn, F.row_number().over(same)).where(F.col(turn) == 1).drop(key, turn))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte strings that an earlier document has; every document stays.

    A character that loses only some of its bytes goes as a whole.
    """
    cut = remove_repeats(docs)
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text"))
    count = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("text", text).withColumn("n_chars", count).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Rows with the same id are taken equally often.
    """
    mixed = mix_sources(docs, weights=SOURCE_WEIGHTS)
    copies = mixed.groupBy(id_key("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    taken = copies.where("copies > 0").select(
        "mixed_id", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return docs.join(taken, id_key("doc_id") == taken["mixed_id"]).select(
        [docs[f"`{c}`"] for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 1,024 words."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_by_weight),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences made from the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
