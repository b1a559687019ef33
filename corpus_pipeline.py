"""Turn raw documents into a clean, encoded training corpus.

The stages run in order, each on everything the one before it kept: toxic
documents go, one document of each near-duplicate group stays, documents that
repeat benchmark passages go, personal data is masked, and the texts are encoded.  Every
stage is written as Parquet to the cluster's checkpoint folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankeval.functions.lineage import checkpointed
from rankeval.llm import decontamination, near_duplicates, personal_data, sentence_pieces, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below their language's threshold."""
    _, model = toxicity.classify(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).filter("NOT toxic").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group (five-word shingles, 0.8)."""
    groups = near_duplicates.near_duplicates(docs, shingle_words=5, similarity=0.8)
    return docs.join(groups.filter("component_id <> doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    found = decontamination.benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    copies = found.filter("n_hit > 0 AND 20 * n_hit >= n_words")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, without the text."""
    return sentence_pieces.encode(docs, sentence_pieces.model_bytes()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
