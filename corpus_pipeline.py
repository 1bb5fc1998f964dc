"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage
before it kept and ``root`` holds the other tables, and returns the documents
that it keeps, with their columns; the last returns packed pieces instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.llm import near_duplicates, packing, substrings, toxicity
from autowatch.llm.tokens import tokenizer_file
from autowatch.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the models fitted on ``labels`` find ordinary."""
    models = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.without_toxic(docs, models)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: the one with the smallest id.

    Rows are told apart by their place in the stored table, as ids may be repeated or missing.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = near_duplicates.group_near_duplicates(rows, key="_row", shingle=5, similarity=0.8).select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
    kept = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
                .select(F.col("first._row").alias("_row")))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages of 35 words or more that occur again elsewhere."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = substrings.remove_repeats(docs, length=35, one_space=False, others=others)
    return (cut.withColumnRenamed("kept", "text").withColumn("n_chars", F.char_length("text").cast("long"))
               .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in pieces, each with its place in a sequence of 1,024 tokens."""
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=1024, end_id=2)
    # Ten thousand pieces with four bytes a token take some 40 MB in one task.
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")), packing.expected_pieces(docs, 1024),
                          capacity=1024, group_pieces=10_000)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is a table in a new folder of the work folder."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
