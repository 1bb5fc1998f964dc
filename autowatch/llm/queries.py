"""The operators applied to stored tables, with the parameters used in production.

Each query takes ``(spark, root)``, where ``root`` holds the tables, and
returns one row per document, page or vector: what the operator decided, and
digests of the texts that it made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.llm import (bpe, language_model, lexical_search, licenses, near_duplicates, packing, substrings,
                           toxicity, vectors, warc, web_text)
from autowatch.llm.tokens import tokenizer_file
from autowatch.session import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    docs = _table(spark, root, "documents")
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=1024, end_id=2)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(digests, packing.expected_pieces(docs, 1024), capacity=1024).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur again anywhere."""
    found = substrings.remove_repeats(_table(spark, root, "documents"), length=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _remainder(key: str, divisor: int):
    """A fixed fold of ids: the remainder of the CRC-32 of the id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(divisor))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of being toxic; ids with remainder 0 of 5 are held out from learning."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    models = toxicity.fit(docs, labels.filter(_remainder("doc_id", 5) != 0))
    return toxicity.score(docs, models).select(
        "doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents"), shingle=2, similarity=0.8)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document by a lower-case vocabulary with word ends, and what they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode_texts(_table(spark, root, "documents"), path)
    return bpe.decode_ids(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return web_text.main_text(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the web pages to WARC files, and tell from these what became of each page."""
    folder = new_run_dir(spark, "warc") + "/captures"
    warc.write_captures(_table(spark, root, "pages"), folder)
    response, fields = F.col("response"), F.col("metadata.content")
    stored = response["type"] == "response"
    return warc.read_captures(spark, folder).select(
        warc.field(fields, "key").cast("long").alias("page_id"),
        F.when(stored, F.octet_length(response["content"])).otherwise(warc.field(response["head"], "Content-Length"))
         .cast("long").alias("payload_bytes"),
        F.when(stored, warc.base32_sha1(response["content"])).otherwise(response["digest"]).alias("payload_digest"),
        response["type"].alias("record_type"),
        warc.field(fields, "revisits-key").cast("long").alias("refers_to"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors linked with others of their label at a cosine of 0.93 or more."""
    return vectors.link_vectors(_table(spark, root, "embeddings"), least=0.93)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document; ids with remainder 2 of 7 are held out from learning."""
    scored = language_model.score(_table(spark, root, "documents"), _remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in each document or known by the wording of their notices."""
    found = licenses.label_documents(_table(spark, root, "documents"))
    places, starts = F.col("places"), F.col("places.start")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(places["label"])), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
