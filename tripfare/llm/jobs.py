"""Jobs over a folder of Parquet tables; each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.llm import mixing
from tripfare.llm.centroid_clusters import cluster_vectors
from tripfare.llm.context_tree import score_texts
from tripfare.llm.decontamination import benchmark_overlaps
from tripfare.llm.fingerprints import fingerprint_string, resemblance, sketch
from tripfare.llm.fm_index import drop_repeated_windows
from tripfare.llm.html_text import main_text, train_block_tree
from tripfare.llm.jaccard_join import similar_groups
from tripfare.llm.line_dedup import drop_repeated_lines
from tripfare.llm.phrases import collocations
from tripfare.llm.quality import fit_quality_model
from tripfare.llm.suffix_dedup import drop_repeated_passages
from tripfare.llm.tables import id_bucket

#: The domains are short, medium and long texts; English comes before other languages, and sources count alike.
MIX_WEIGHTS: Mapping[str, Mapping[str, float]] = {
    "domain": {"short": 1.0, "medium": 3.0, "long": 2.0},
    "lang": {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0},
}

MIN_QUALITY = 0.7


def _sha256(text: str | Column) -> Column:
    return F.sha2((F.col(text) if isinstance(text, str) else text).cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per document and item."""
    return benchmark_overlaps(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def edit_fingerprints(edits: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited forms, for ``edits`` (doc_id, text, edited, next_text).

    Returns doc_id, n_chars, edited_sha256, both fingerprints, and how alike the
    text is to its edited form and to the next text, estimated from sketches.
    """
    sketches = edits.select("doc_id", "text", "edited", *[sketch(F.col(c)).alias(f"{c}_sketch") for c in ("text", "edited", "next_text")])
    return sketches.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        _sha256("edited").alias("edited_sha256"),
        fingerprint_string(F.col("text_sketch")).alias("fingerprint"),
        fingerprint_string(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("text_sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("text_sketch"), F.col("next_text_sketch")).alias("near_next"),
    )


def boilerplate_line_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of each document without the lines that ten or more documents hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = drop_repeated_lines(docs, min_documents=10, keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a quarter of the ids is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality_model(docs, labels.where(id_bucket("doc_id", 4) != 2))
    scores = docs.select("doc_id", (id_bucket("doc_id", 4) == 2).alias("held_out"), model.score("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Half the tokens of ``docs`` (doc_id, text, lang, source, ...), mixed by length, language and source."""
    n = F.length("text")
    domain = F.when(n < 1000, "short").when(n < 10_000, "medium").otherwise("long")
    words = F.regexp_count("text", F.lit(r"[^ \x09-\x0D]+"))
    return mixing.mix_sources(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, words, MIX_WEIGHTS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents and epochs chosen for a training mix."""
    return mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = pages.select("page_id", "url", main_text("html", train_block_tree(spark)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, min_percent=85)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of each document; a seventh of the ids is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = id_bucket("doc_id", 7) == 2
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passage_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and a digest of each document without passages of 200 bytes or more that occur elsewhere."""
    cut = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), length=200)
    return cut.select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding, with its distance and the inertia."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


def repeated_window_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of each document without runs of 35 words that occur elsewhere."""
    kept = drop_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))
