"""Queries that run each operator on a full table, stored as ``<table>.parquet`` in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tripstrata.llm.decontamination import mark_contaminated
from tripstrata.llm.embedding_dedup import embedding_groups
from tripstrata.llm.language import identify_language, build_reference_texts
from tripstrata.llm.near_dedup import near_duplicate_groups
from tripstrata.llm.packing import (
    tokenize_into_pieces,
    pack_pieces,
    estimate_pool_count,
)
from tripstrata.llm.pii import find_personal_data
from tripstrata.llm.pii_rules import KINDS
from tripstrata.llm.quality import fit_quality, score_quality
from tripstrata.llm.sharding import hilbert_shards
from tripstrata.llm.style_tree import extract_main_text
from tripstrata.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tripstrata.llm.training import is_held_out
from tripstrata.session import materialized


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, excluding held-out labels."""
    return fit_toxicity(
        read_table(spark, folder, "documents"), _training_labels(spark, folder)
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and duplicate group within its label, at cosine similarity 0.98."""
    return embedding_groups(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at a threshold of 0.5."""
    docs = read_table(spark, folder, "documents")
    return _select_predictions(score_toxicity(docs, toxicity_model(spark, folder)), 0.5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by source, language and size."""
    content = coalesce("text", lit("")).cast("binary")
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        "lang",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    stored_metadata = materialized(metadata, "metadata")
    sharded = hilbert_shards(
        stored_metadata, ["source", "lang", "size"], tie_break=["text_crc32", "doc_id"]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
        "source",
        "lang",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and predicted label at a threshold of 0.3."""
    docs = read_table(spark, folder, "documents")
    return _select_predictions(
        score_quality(docs, fit_quality(docs, _training_labels(spark, folder))), 0.3
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles at 80% similarity."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and containment score."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "containment"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the rule-based spans."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(spans_col, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter("rule_spans", lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_rule_spans, KINDS),
        sha2(format_spans("rule_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return their positions and token ID checksums."""
    docs = read_table(spark, folder, "documents")
    checksum = crc32("ids").alias("ids_crc32")
    pieces = tokenize_into_pieces(docs).select(
        "doc_id", "start", "length", checksum, "doc_tokens"
    )
    return pack_pieces(pieces, estimate_pool_count(docs))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_language(
        docs, build_reference_texts(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
