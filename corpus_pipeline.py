"""A training-corpus pipeline: filter, clean, deduplicate, decontaminate and mix the documents table.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns a DataFrame; all but the last return the columns of ``docs``. ``run``
writes each step's result to the shared folder before the next one reads it, so
a lost executor costs no more than the step at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.llm.decontamination import drop_contaminated
from tripfare.llm.jaccard_join import similar_groups
from tripfare.llm.jobs import mix_documents
from tripfare.llm.line_dedup import drop_repeated_lines
from tripfare.llm.quality import fit_quality_model
from tripfare.llm.tables import stored

#: Documents that are more likely bad than good go.
MIN_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(model.score("text") >= MIN_SCORE)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each line that ten or more documents hold, keep the first; every document stays."""
    # Other columns travel as one, so that none is taken for a count of lines.
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    kept = drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("others")), min_documents=10)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[changed[c].alias(c) if c in changed else F.col("others")[c].alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the least id, and of rows that repeat id and text, one."""
    groups = similar_groups(docs)
    copies = groups.where("component_id != doc_id").select("doc_id")
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    rows = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionAll(once)
    return rows.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents and epochs by the target weights of their length, language and source."""
    return mix_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark", drop_benchmark_text),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
