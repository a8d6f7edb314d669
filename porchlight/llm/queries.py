"""Queries that run each corpus operator on its full input table. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    floor,
    get,
    lit,
    transform,
    xxhash64,
)

from porchlight.functions.arrays import typed_literal
from porchlight.llm import corpus, lattice
from porchlight.llm.block_search import is_finite
from porchlight.llm.chat import format_conversations
from porchlight.llm.clustering import cluster_vectors
from porchlight.llm.corpus import (
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    is_held_out,
    training_examples,
)
from porchlight.llm.divergence import audit_sources
from porchlight.llm.embedding_duplicates import find_embedding_duplicates
from porchlight.llm.exact_search import exact_top_k, to_sparse_columns
from porchlight.llm.hamming_search import nearest_neighbours
from porchlight.llm.language import fit_languages
from porchlight.llm.near_duplicates import near_duplicate_classes
from porchlight.llm.packing import tokenize_and_chunk, assign_to_sequences
from porchlight.llm.pieces import PieceModel
from porchlight.llm.quality import document_statistics, fit_quality
from porchlight.llm.token_counts import token_count
from porchlight.llm.toxicity import fit_toxicity
from porchlight.workspace import materialize


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return DOCUMENTS.load(spark, data_dir).select(
        "doc_id", token_count("text", _load_piece_model()).alias("n_tokens")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels outside the held-out fold."""
    docs_df = DOCUMENTS.load(spark, data_dir)
    features_df = materialize(
        docs_df.select("doc_id", document_statistics("text").alias("statistics"))
    )
    model = fit_quality(
        training_examples(
            features_df, "statistics", LABELS.load(spark, data_dir), "quality"
        )
    )
    return _to_predictions(
        features_df, model.score("statistics"), corpus.MIN_QUALITY_SCORE
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 others by inner product, flooring components to multiples of 1/64."""
    embeddings_df = EMBEDDINGS.load(spark, data_dir).filter(is_finite("embedding"))
    vectors_df = embeddings_df.select(
        col("vec_id").alias("id"), *to_sparse_columns(_quantize_embedding(64))
    )
    return exact_top_k(
        vectors_df.filter("id % 20 = 0"), vectors_df, 20
    ).withColumnRenamed("id", "vec_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find 5 approximate nearest neighbours by cosine similarity using the hash index."""
    vectors_df = EMBEDDINGS.load(spark, data_dir).selectExpr(
        "vec_id AS id", "embedding AS vector"
    )
    return nearest_neighbours(
        vectors_df.filter("id % 50 = 0"), vectors_df, 5
    ).withColumnRenamed("id", "vec_id")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on documents outside the held-out fold."""
    docs_df = DOCUMENTS.load(spark, data_dir)
    prediction = fit_languages(docs_df.filter(~is_held_out())).predict("text")
    predictions_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.language AS lang_pred", "guess.score"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the encoding round-trips."""
    model = _load_piece_model()
    return lattice.encode(DOCUMENTS.load(spark, data_dir), model).select(
        "doc_id",
        "ids",
        coalesce(array_size("ids"), lit(0)).cast("bigint").alias("n_tokens"),
        (xxhash64(lattice.decode("ids", model)) == col("xxhash64")).alias("round_trip"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, identified by the group's minimum id."""
    return near_duplicate_classes(DOCUMENTS.load(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(DOCUMENTS.load(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on labels outside the held-out fold."""
    docs_df = DOCUMENTS.load(spark, data_dir)
    model = fit_toxicity(
        training_examples(docs_df, "text", LABELS.load(spark, data_dir), "toxic")
    )
    return _to_predictions(docs_df, model.score("text"), corpus.MIN_TOXIC_SCORE)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans written by the assistant."""
    return format_conversations(CONVERSATIONS.load(spark, data_dir))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, connected component and keep flag, plus the audited recall."""
    result = find_embedding_duplicates(
        EMBEDDINGS.load(spark, data_dir).selectExpr(
            "vec_id AS id", "embedding AS vector"
        )
    )
    components_df = result.rows.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )
    return components_df.withColumn("audited_recall", lit(result.recall))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the other sources and its most overrepresented terms, per language."""
    return audit_sources(DOCUMENTS.load(spark, data_dir))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 64-dimensional embeddings, floored to multiples of 1/256, into 40 clusters over five iterations."""
    embeddings_df = EMBEDDINGS.load(spark, data_dir).filter(is_finite("embedding"))
    vectors_df = embeddings_df.select(
        col("vec_id").alias("id"), _quantize_embedding(256).alias("vector")
    )
    result = cluster_vectors(vectors_df, k=40, dimensions=64, rounds=5, seed=2)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]
    return result.assignments.select(
        col("id").alias("vec_id"),
        "cluster",
        "distance",
        get(typed_literal(result.inertias, "array<bigint>"), "cluster").alias(
            "cluster_inertia"
        ),
        lit(sum(result.inertias)).cast("bigint").alias("inertia"),
        get(typed_literal(digests, "array<string>"), "cluster").alias(
            "centroid_sha256"
        ),
    )


def packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with a checksum since a loader can re-tokenize the text."""
    tokenizer = corpus.tokenizer_path(corpus.PACKING_TOKENIZER_FILE)
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer, corpus.SEQUENCE_TOKENS, corpus.END_OF_DOCUMENT_ID
    )
    return assign_to_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        corpus.SEQUENCE_TOKENS,
    )


def _quantize_embedding(scale: int) -> Column:
    return transform(
        "embedding", lambda component: floor(scale * component.cast("double"))
    )


def _load_piece_model() -> PieceModel:
    return PieceModel.load(corpus.tokenizer_path(corpus.PIECE_MODEL_FILE))


def _to_predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
