"""Data-dictionary documents: the field table that names a flat file's columns.

A dictionary is free text followed by a table headed ``Field#  Name
Type/Size  Description`` and four dash rules (6, 10, 9 and 31 dashes).  Its
columns are separated by runs of two or more white-space characters; only
lines with exactly four parts are fields, so continuation lines and notes
drop out.  Everything runs as column expressions; only the ordered names of
one dictionary are ever brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Header words and the four dash rules of the field table, white space between.
FIELD_TABLE_START = (r"(?s)Field#\s+Name\s+Type/Size\s+Description\s+"
                     r"-{6}\s+-{10}\s+-{9}\s+-{31}(?!-)(.*)$")


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def extract_dictionary(docs: DataFrame) -> DataFrame:
    """Ordered field rows of each document: doc_id, pos, field_no, name, type_size, description."""
    table = _strip(F.regexp_extract("text", FIELD_TABLE_START, 1))
    lines = docs.select("doc_id", F.posexplode(F.split(table, "\n")).alias("line_no", "line"))
    parts = lines.select("doc_id", "line_no", F.split(_strip(F.col("line")), r"\s{2,}").alias("p"))
    kept = parts.filter(F.size("p") == 4)
    w = Window.partitionBy("doc_id").orderBy("line_no")
    return kept.select(
        "doc_id", F.row_number().over(w).cast("int").alias("pos"),
        F.col("p")[0].alias("field_no"), F.col("p")[1].alias("name"),
        F.col("p")[2].alias("type_size"), F.col("p")[3].alias("description"))


def field_names(docs: DataFrame, doc_name: str) -> list[str]:
    """The ordered field names of one dictionary (a few dozen strings)."""
    d = extract_dictionary(docs.filter(F.col("doc_name") == doc_name))
    return [r.name for r in d.orderBy("pos").select("name", "pos").collect()]
