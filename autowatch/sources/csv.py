"""CSV export and import in the published exports' dialect.

Headers, no index column, quotes doubled inside quoted fields, booleans
written ``True``/``False``, null and empty text both written as an empty
field, and whitespace kept as it is.  Exports are written as part files of
one folder (a single file would force all rows through one task); the
readers take the folder as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _text_booleans(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name)
        if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
        for f in df.schema.fields])


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV part files under ``path``.

    ``single_file=True`` writes one part file (for consumers that need one
    file); it sends every row through one task, so it is for small exports.
    A sorted export keeps its order either way: parts are written in range
    order, and a single file is written after a global sort.
    """
    out = _text_booleans(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema (quoted newlines kept)."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


# The yearly parent-company sales file as published: a header row with these
# names, a comma list of member makes in Automaker.
SALES_FILE_SCHEMA = T.StructType([
    T.StructField("Automaker", T.StringType()),
    T.StructField("Umbrella", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Sold Autos", T.LongType()),
    T.StructField("Status", T.StringType()),
    T.StructField("World Rank", T.IntegerType()),
])


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sales CSV with the stored table's column names (quoted commas kept)."""
    df = (spark.read.schema(SALES_FILE_SCHEMA).option("header", "true").option("quote", '"')
          .option("escape", '"').option("mode", "FAILFAST").csv(path))
    return df.withColumnsRenamed({"Sold Autos": "Sold_Autos", "World Rank": "World_Rank"})


def read_delimited(spark: SparkSession, path: str, names: list[str], sep: str = "\t",
                   null_tokens: tuple[str, ...] = ("", "N/A", "NA", "NULL")) -> DataFrame:
    """Headerless delimited text files as all-text columns named ``names``.

    Quoted fields may span lines (``multiLine``); the null tokens become
    nulls.  Short rows leave their last columns null.
    """
    if not names:
        raise ValueError("no column names")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = (spark.read.schema(schema).option("sep", sep).option("header", "false")
          .option("quote", '"').option("escape", '"').option("multiLine", "true").csv(path))
    return df.select(*[F.when(F.col(f"`{n}`").isin(*null_tokens), F.lit(None).cast("string"))
                       .otherwise(F.col(f"`{n}`")).alias(n) for n in names])
