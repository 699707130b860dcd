"""Corpus jobs over the stored tables; each returns a full report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_pairs import decode_tokens, encode_texts
from ledgerline.llm.common import id_bucket
from ledgerline.llm.fill_in_middle import fill_in_middle, restore_texts
from ledgerline.llm.frames import with_digests
from ledgerline.llm.language import identify_language, language_profiles
from ledgerline.llm.licenses import scan_licenses
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.pages import extract_text
from ledgerline.llm.scoring import score_documents
from ledgerline.llm.suffixes import remove_repeats
from ledgerline.llm.vector_codes import compress_vectors
from ledgerline.llm.vector_search import nearest
from ledgerline.llm.winnowing import as_text, likeness, with_fingerprint, with_next
from ledgerline.sources.tables import read_table


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 words with the documents in each."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"), weights=(5, 2, 1), growth=3)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
                        "source", "copies")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = read_table(spark, base_dir, "documents")
    held_out = id_bucket("doc_id", 5) == 0
    profiles = language_profiles(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by three-word SimHash fingerprints at most two bits apart."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when 50-byte strings of earlier documents are removed."""
    cut = remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that each document names or quotes, and where."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def fingerprint_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well fingerprints recognise a document whose second half was replaced.

    The last half of each text gives way to the start of the next document's. The
    edited text should stay like the original, and the next document unlike it.
    """
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, {"next_text": "text", "next_kept": "kept"},
                     lambda df: with_fingerprint(df, "text", "kept"))
    count = F.length("text").cast("long")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    rows = with_fingerprint(rows.withColumn("edited", edited), "edited", "edited_kept")
    return rows.select(
        "doc_id", count.alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("kept")).alias("fingerprint"),
        as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten closest vectors to every hundredth one, by exact inner product."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is to models that six sevenths of the corpus trained."""
    return score_documents(read_table(spark, base_dir, "documents"), id_bucket("doc_id", 7) != 2)


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's subword ids and of the text decoded from them."""
    coded = encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return decode_tokens(coded.drop("text")).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, with what it loses."""
    return compress_vectors(read_table(spark, base_dir, "embeddings")).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")


def middles_to_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document arranged for filling in its middle, and rebuilt as a check."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    checked = restore_texts(fill_in_middle(docs))
    return with_digests(checked, {"output": "output_sha256", "restored": "restored_sha256"}).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        "output_sha256", "restored_sha256")
