"""The corpus operators applied to the tables of a data folder, each with the settings used
in production. Every function takes the session and the folder and returns all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    bpe,
    embedding_duplicates,
    importance,
    language_id,
    main_text,
    near_duplicates,
    packing,
    quality,
    quality_classifier,
    url_filter,
    warc,
)
from salesmart.llm.frames import read_table
from salesmart.llm.tokens import tokenizer_file

VOCABULARY = "byte_bpe_50k.tiktoken"

# Most labelled documents are good, so only those that are clearly not fall below this.
GOOD_SCORE = 0.3

# Sites with a verdict of their own; a longer rule overrides a shorter one.
SITE_RULES = (
    url_filter.site_rule("net", "/", "block"),
    url_filter.site_rule("example.net", "/en/", "allow"),
    url_filter.site_rule("example.com", "/de/", "block"),
    url_filter.site_rule("org", "/fr/", "allow"),
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents")).drop("cleaned")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL alone."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.filter_urls(pages, [*SITE_RULES, *url_filter.SERVICE_PAGES])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. A third of them, chosen by id, is held out of
    training, so its rows measure the accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences; one row per piece, with a checksum of
    its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    return warc.archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the component of every embedding."""
    return embedding_duplicates.link_embeddings(read_table(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids and decoded again, each with a digest."""
    ranks = tokenizer_file(VOCABULARY)
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for their likeness to the benchmark's texts, ranked, among all."""
    return importance.draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one. A fifth of them, chosen by id, is held out of
    training, so its rows measure the accuracy."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    forest = quality_classifier.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = quality_classifier.score_quality(docs, forest)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
