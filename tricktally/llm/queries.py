"""Queries that run each corpus operator on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricktally.llm.collocations import mine_collocations
from tricktally.llm.embedding_dedup import embedding_components
from tricktally.llm.exact_dedup import find_copies
from tricktally.llm.jaccard_join import jaccard_classes
from tricktally.llm.language import fit_languages
from tricktally.llm.line_dedup import drop_repeated_chunks
from tricktally.llm.mixing import cyclic_weights, mix_sources
from tricktally.llm.pieces import PieceModel
from tricktally.llm.quality import fit_quality
from tricktally.llm.top_k import quantise, top_inner_products
from tricktally.llm.toxicity import fit_chain_from_verdicts
from tricktally.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tricktally.operators.parallelism import repartition_if_needed
from tricktally.sources.tables import table_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is toxic."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_chain_from_verdicts(docs, read_table(spark, data_dir, "labels"))
        .score(_ensure_parallelism(docs))
        .drop("text")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return jaccard_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = model.score(_ensure_parallelism(docs))
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "good_share"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_copies(read_table(spark, data_dir, "documents")).drop("key")


def sentencepiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and check whether it decodes to the original text."""
    return (
        PieceModel.load()
        .encode(_ensure_parallelism(read_table(spark, data_dir, "documents")))
        .drop("text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_languages(docs.filter(~is_held_out))
    return model.predict(_ensure_parallelism(docs)).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix with cyclic source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cyclic_weights(docs)).usage().drop("key")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to models trained on those rules."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return drop_repeated_chunks(read_table(spark, data_dir, "documents"))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and degree in the near-duplicate graph at cosine similarity 0.9."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most cohesive bigrams and trigrams in each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def _ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning only if there are too few partitions to use all cores."""
    return repartition_if_needed(docs.select("doc_id", "text"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
