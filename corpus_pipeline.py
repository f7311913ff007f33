"""From raw documents to token ids: the stages of the training-data pipeline.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcrm.llm import byte_bpe, language, mixing, near_duplicates, repeats
from fleetcrm.operators.key_filter import with_possible
from fleetcrm.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose language is recognised. NULL texts, texts without a letter and unclear ones go."""
    model = language.fit(docs, F.lit(True))
    judged = language.identify(docs, model, to="_language", score="_sure")
    return judged.where(F.col("_language") != language.UNKNOWN).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest key of each group that shares four fifths of its five-word sequences.

    Rows are told apart by key and text, so texts that share a key or have none are compared like all others.
    Documents without a key come last in their group. Of rows that repeat both key and text one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicate_groups(rows, key="_row").groupBy("_row").agg(F.min("component_id").alias("_group"))
    keys = rows.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("_times"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first")
    kept = keys.join(groups, "_row").groupBy("_group").agg(first).select("_first._row", F.lit(True).alias("_kept"))
    # Most rows stay and are the only ones of their kind. The others are few, so only their texts are shuffled.
    path = run_dir(spark, "unsettled")
    keys.join(kept, "_row", "left").where("_kept is null or _times > 1").select("_row", F.coalesce("_kept", F.lit(False)).alias("_kept")).write.parquet(path)
    unsettled = spark.read.parquet(path)
    marked = with_possible(rows, unsettled, ["_row"], "_possible")
    place = F.row_number().over(Window.partitionBy("_row").orderBy(F.xxhash64(*docs.columns)))
    settled = marked.where("_possible").join(unsettled, "_row", "left").where("coalesce(_kept, true)").withColumn("_place", place).where("_place = 1")
    return marked.where("not _possible").select(*docs.columns).union(settled.select(*docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that an earlier document has. Documents of which nothing is left go."""
    text = repeats.as_text(F.col("kept"))
    cut = repeats.remove_repeats(docs).where("n_removed < n_bytes or n_bytes = 0")
    return cut.withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("text"))) \
        .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, little-endian unsigned 32-bit integers, in place of its text."""
    encoded = byte_bpe.encode(docs, byte_bpe.read_ranks(byte_bpe.default_ranks()))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("source_mix", weighted_sources),
    ("byte_bpe", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
