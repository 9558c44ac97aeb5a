"""The corpus operators applied to the landed tables of a folder.

Every function takes ``(spark, base_dir)`` and returns one row per document, page, piece or found
neighbour, with digests in place of long texts. The operators themselves return whole results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import (
    filter_audit,
    katz,
    licenses,
    lines,
    minhash,
    neighbours,
    packing,
    phrases,
    pieces,
    quality,
    sharding,
    simhash,
    urls,
)
from clickweave.llm.text import utf8_bytes, utf8_crc32
from clickweave.sources import new_work_dir, read_table

SHARDS = 16
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that carry a known licence notice."""
    return licenses.scan(read_table(spark, base_dir, "documents"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents to shards of near-equal bytes over fixed virtual slots."""
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (utf8_bytes(F.col("text")) + 1).alias("size"), utf8_crc32(F.col("text")).alias("text_crc32"), F.lit("bytes").alias("law")
    )
    loads = sharding.slot_bytes(rows, "doc_id", "size")
    slot_map = sharding.write_map(sharding.rebalance(loads, SHARDS), new_work_dir(spark, "slot-map"), version=1)
    placed = sharding.number_within_shard(sharding.assign(rows, slot_map, "doc_id"), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def certified_cutoffs(spark: SparkSession, measured: DataFrame, base_dir: str) -> DataFrame:
    """Certify quality cutoffs on the labelled documents and store them."""
    good = read_table(spark, base_dir, "labels").where("quality = 1").select("doc_id")
    path = f"{new_work_dir(spark, 'quality')}/cutoffs"
    quality.certify(measured.where(~quality.fails_base()).join(good, "doc_id", "left_semi")).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure all documents and reject those beyond the cutoffs certified for their language."""
    path = f"{new_work_dir(spark, 'quality')}/measured"
    quality.measure(read_table(spark, base_dir, "documents").select("doc_id", "lang", "text")).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    judged = quality.judge(measured, certified_cutoffs(spark, measured, base_dir))
    return judged.select("doc_id", *[f"__measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "__verdict.*")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop lines that repeat across documents, and digest what stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    runs = lines.add_in_batches(docs, lines.LineRuns.new(spark))
    return lines.drop_repeated(docs, runs).select(
        "doc_id", "__cleaned.n_lines", "__cleaned.n_dropped", F.sha2("__cleaned.text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose fingerprints are linked."""
    return simhash.near_duplicates(spark, read_table(spark, base_dir, "documents"))


def encoded_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents to subword pieces and check that they decode to their text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode(pieces.encode(docs, model), model)
    return decoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest found vectors of every hundredth one."""
    return neighbours.search(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every page's url by the allow and block rules."""
    rules = spark.createDataFrame(list(URL_RULES), "verdict string, host string, path string")
    return urls.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    docs = read_table(spark, base_dir, "documents")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.token_pieces(docs, ranks), packing.blocks_for(docs))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on six of seven documents, by a hash of their id, and score all of them."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).alias("held_out")
    docs = katz.pack(spark, read_table(spark, base_dir, "documents"), held_out)
    model = katz.train(spark, docs.where("not part"))
    return katz.score(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def filter_order_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in all orders they could run in."""
    return filter_audit.audit(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def overlapping_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share most of their word shingles."""
    return minhash.near_duplicates(spark, read_table(spark, base_dir, "documents"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(phrases.frequent_runs(spark, read_table(spark, base_dir, "documents")))
