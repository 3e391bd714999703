"""One function per corpus job, each taking ``(spark, tables_dir)`` and returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import (
    exact_dedup,
    jaccard_join,
    line_dedup,
    masked_lm,
    ngram_quality,
    packing,
    phrase_dedup,
    piece_lattice,
    quality_rules,
    suffix_dedup,
    token_alignment,
)
from cohortspark.session import materialize
from cohortspark.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of at most 2048 tokens."""
    packed = packing.pack_documents(documents(spark, tables_dir))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines that are boilerplate on its host."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    # Parsing costs more than all that follows, and the text is read several times.
    parsed = materialize(pages.select("page_id", "url", line_dedup.html_lines(F.col("html")).alias("lines")), "page_lines")
    kept = line_dedup.drop_boilerplate(parsed, "page_id", F.col("lines"), host)
    return kept.select("row.page_id", "row.url", F.col("kept").alias("text"), "n_lines", "n_removed")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the web text policy."""
    ledger = quality_rules.rule_ledger(documents(spark, tables_dir).select("doc_id", "text"))
    failed_base = ~quality_rules.passes(quality_rules.BASE)
    return ledger.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failures",
        failed_base.alias("base_failed"),
        (~failed_base & quality_rules.passes(quality_rules.WEB_TEXT)).alias("kept"),
    )


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of 13 or more words that an earlier document has."""
    cut = phrase_dedup.drop_repeated_phrases(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 50 or more bytes that an earlier document has."""
    cut = suffix_dedup.drop_repeated_strings(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near copies that every document belongs to, by word shingles."""
    return jaccard_join.similar_documents(documents(spark, tables_dir))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well every document's words fit between their neighbours, by a network trained on the corpus."""
    return masked_lm.pseudo_likelihood(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, by a character model of documents labelled good and not toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return ngram_quality.classify(documents(spark, tables_dir), labels.filter("quality = 1 and toxic = 0"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its exact text."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    pieces = piece_lattice.piece_table(spark)
    round_trip = piece_lattice.decode(F.col("ids"), pieces) == F.coalesce("text", F.lit(""))
    return piece_lattice.encode(docs, pieces).select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_ids"), round_trip.alias("round_trip"))


def token_alignment_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary line up in every document.

    Both vocabularies are read from the folder named by TOKENIZER_DIR.
    """
    folder = os.environ["TOKENIZER_DIR"]
    ranks, model = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    return token_alignment.align_tokens(documents(spark, tables_dir), ranks, model)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, which is the one with the largest id."""
    return exact_dedup.exact_copies(documents(spark, tables_dir))
