"""The operators of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crystalsieve.llm import byte_bpe, chat_format, exact_dedup, html_text, jaccard_join, language_id, multiset_hash, packing, quality, url_filter
from crystalsieve.llm.nearest_neighbours import nearest_neighbours
from crystalsieve.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _remainder(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def neighbours_of_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    filters = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), filters)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that isn't the beginning of a longer one, in chat markup."""
    return chat_format.render_conversations(read_table(spark, data_dir, "conversations"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.jaccard_components(read_table(spark, data_dir, "documents"), width=4, percent=85)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return multiset_hash.compare_with_edits(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.declared_links(pages))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    held_out = _remainder(3) == 1
    network = quality.train(docs.join(labels.where(~held_out), "doc_id"))
    return quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), network)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of 4096 tokens as possible."""
    return packing.pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies, white space aside."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))
