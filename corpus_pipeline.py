"""Turn raw documents into training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps, in the columns of
``documents``; the last returns the packed token pieces. ``run`` writes every stage's result as
Parquet under ``spark.checkpoint.dir`` and hands the stored table to the next, so a lost executor
costs at most the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import lines, packing, quality, simhash
from clickweave.llm.queries import certified_cutoffs
from clickweave.sources import new_work_dir, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents within the quality cutoffs certified for their language."""
    measured = quality.measure(docs)
    cutoffs = certified_cutoffs(spark, measured.select("doc_id", "lang", "__measures"), base_dir)
    return quality.judge(measured, cutoffs).where("__verdict.kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that repeat across documents from all but the last document with them."""
    runs = lines.add_in_batches(docs, lines.LineRuns.new(spark))
    cleaned = lines.drop_repeated(docs, runs).withColumn("text", F.col("__cleaned.text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group."""
    return simhash.drop_near_duplicates(spark, docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into token sequences; ``ids`` holds each piece's tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.token_pieces(docs, ranks, with_ids=True), packing.blocks_for(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{work}/stage={n}")
        docs = spark.read.parquet(f"{work}/stage={n}")
    return docs
