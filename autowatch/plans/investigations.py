"""Defect investigations: the flat file, its dictionary, and links to recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autowatch.functions.columns import parse_compact_date
from autowatch.operators import dedup
from autowatch.operators.graph import connected_components
from autowatch.session import new_run_dir
from autowatch.sources.archives import read_archives, write_archives
from autowatch.sources.dictionary import extract_dictionary as _extract
from autowatch.sources.dictionary import field_names
from autowatch.sources.tables import read_table

INVESTIGATIONS_DICTIONARY = "INV.txt"
# Field values the flat file uses for "no value".
NULL_TOKENS = ("", "N/A", "NA", "NULL")
ACTION = "NHTSA ACTION NUMBER"


class DictionaryError(ValueError):
    """The dictionary gives no fields, or not as many as the file has."""


def _no_cr(col):
    return F.regexp_replace(col, "\r$", "")


def field_count(line_col) -> F.Column:
    """Tab-separated fields of a line; tabs inside a quoted field don't split.

    A field is quoted only if it begins with the quote, so inch marks inside
    a field mean nothing.  The pattern never backtracks, whatever the length.
    """
    unquoted = F.regexp_replace(_no_cr(line_col), r'(^|\t)"[^"]*+(?:""[^"]*+)*+"', "$1")
    return F.size(F.split(unquoted, "\t", -1)).cast("int")


def parse_lines(lines: DataFrame, names: list[str],
                null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Headerless TSV lines as all-text columns named by the dictionary.

    Quoted fields may hold tabs and doubled quotes; a short line leaves its
    last fields null; the null tokens become nulls.
    """
    if not names:
        raise DictionaryError("the dictionary yields no fields")
    tmp = [f"_c{i}" for i in range(len(names))]
    schema = T.StructType([T.StructField(t, T.StringType()) for t in tmp])
    rec = F.from_csv(_no_cr(F.col("line")), schema.simpleString(),
                     {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    parsed = lines.select(rec.alias("_r"))
    return parsed.select(*[
        F.when(F.col(f"_r.{t}").isin(*null_tokens), F.lit(None).cast("string"))
        .otherwise(F.col(f"_r.{t}")).alias(n) for t, n in zip(tmp, names)])


def check_width(lines: DataFrame, names: list[str]) -> None:
    """Fail when the file's usual field count is not the dictionary's.

    A dictionary that lost or gained a field would silently shift every
    column, so the most common field count over all lines must equal the
    number of names.  The count per width is partially aggregated, so only
    a handful of rows reach the driver.  Lines of another width are listed
    by the width check; they do not fail the load on their own.
    """
    if not names:
        raise DictionaryError("the dictionary yields no fields")
    counts = (lines.select(field_count(F.col("line")).alias("n"))
              .groupBy("n").count().orderBy(F.desc("count"), "n").limit(1).collect())
    if counts and counts[0]["n"] != len(names):
        raise DictionaryError(f"lines have {counts[0]['n']} fields, the dictionary names {len(names)}")


def load_investigations_from(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Parse flat-file lines with the names the investigations dictionary gives."""
    names = field_names(docs, INVESTIGATIONS_DICTIONARY)
    check_width(lines, names)
    return parse_lines(lines, names)


def load_investigations_from_archives(spark: SparkSession, archive_dir: str,
                                      docs: DataFrame) -> DataFrame:
    """The investigations table straight from the published ZIP archives."""
    lines = read_archives(spark, archive_dir).select(F.col("line_no").alias("line_id"), "line")
    return load_investigations_from(lines, docs)


def load_investigations(spark: SparkSession, root: str) -> DataFrame:
    """The investigations table: every flat-file line, named by its dictionary."""
    return load_investigations_from(read_table(spark, root, "investigation_lines"),
                                    read_table(spark, root, "dictionary_docs"))


def extract_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return _extract(read_table(spark, root, "dictionary_docs"))


def investigation_width_check(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose field count differs from the dictionary's width.

    Fails when the dictionary gives no fields; the bad lines are also
    written to a quarantine table.
    """
    width = len(field_names(read_table(spark, root, "dictionary_docs"), INVESTIGATIONS_DICTIONARY))
    if width == 0:
        raise DictionaryError("the investigations dictionary yields no fields")
    lines = read_table(spark, root, "investigation_lines")
    bad = (lines.select("line_id", field_count(F.col("line")).alias("n_fields"))
                .filter(F.col("n_fields") != width)
                .withColumn("expected", F.lit(width)))
    bad.write.mode("errorifexists").parquet(
        f"{new_run_dir(spark, 'quarantine')}/investigation_lines.parquet")
    return bad


def investigations_zip_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Pack the lines into one ZIP per archive, then unpack them again."""
    out = new_run_dir(spark, "archives")
    lines = read_table(spark, root, "investigation_lines")
    write_archives(lines, out).collect()
    return read_archives(spark, out)


def investigation_durations(spark: SparkSession, root: str) -> DataFrame:
    """Closed cases per component: count, mean and longest days open."""
    inv = load_investigations(spark, root)
    o, c = parse_compact_date("ODATE"), parse_compact_date("CDATE")
    cases = (inv.select(ACTION, "ODATE", "CDATE", "COMPNAME", o.alias("_o"), c.alias("_c"))
                .filter(F.col("_o").isNotNull() & F.col("_c").isNotNull() & (F.col("_c") >= F.col("_o"))
                        & F.col("COMPNAME").isNotNull())
                .select(ACTION, "ODATE", "CDATE", "COMPNAME",
                        F.datediff("_c", "_o").alias("days"))
                .distinct())
    return cases.groupBy("COMPNAME").agg(
        F.count(F.lit(1)).alias("cases"), F.avg("days").alias("mean_days"),
        F.max("days").cast("int").alias("max_days"))


def recall_investigation_links(spark: SparkSession, root: str) -> DataFrame:
    """Each deduplicated recall with the number of investigation rows it names."""
    rec = dedup.dedup_recalls(read_table(spark, root, "recalls"), prefer_linked=True)
    inv = load_investigations(spark, root)
    per_action = inv.filter(F.col(ACTION).isNotNull()).groupBy(ACTION).agg(
        F.count(F.lit(1)).alias("investigation_rows"))
    j = rec.join(per_action, rec.NHTSAActionNumber == per_action[ACTION], "left")
    return j.select("NHTSACampaignNumber", "ModelYear", "Make", "Model", "NHTSAActionNumber",
                    F.coalesce("investigation_rows", F.lit(0)).alias("investigation_rows"))


def campaign_investigation_links(spark: SparkSession, root: str) -> DataFrame:
    """Each (action, campaign) named by an investigation, with stored recall rows."""
    inv = load_investigations(spark, root)
    pairs = (inv.filter(F.col(ACTION).isNotNull() & F.col("CAMPNO").isNotNull())
                .select(F.col(ACTION).alias("action"), F.col("CAMPNO").alias("campaign")).distinct())
    per_campaign = (read_table(spark, root, "recalls").groupBy("NHTSACampaignNumber")
                    .agg(F.count(F.lit(1)).alias("recall_rows")))
    j = pairs.join(per_campaign, pairs.campaign == per_campaign.NHTSACampaignNumber, "left")
    return j.select("action", "campaign", F.coalesce("recall_rows", F.lit(0)).alias("recall_rows"))


def case_link_groups(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns and actions linked directly or through one another."""
    rec = read_table(spark, root, "recalls")
    inv = load_investigations(spark, root)
    e1 = (rec.filter(F.col("NHTSACampaignNumber").isNotNull() & F.col("NHTSAActionNumber").isNotNull())
             .select(F.concat(F.lit("C:"), "NHTSACampaignNumber").alias("src"),
                     F.concat(F.lit("A:"), "NHTSAActionNumber").alias("dst")))
    e2 = (inv.filter(F.col(ACTION).isNotNull() & F.col("CAMPNO").isNotNull())
             .select(F.concat(F.lit("A:"), F.col(ACTION)).alias("src"),
                     F.concat(F.lit("C:"), "CAMPNO").alias("dst")))
    comp = connected_components(e1.unionByName(e2).distinct())
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "group_id").select("node", "group_id", "group_size")


# ---- SQL stating the results -------------------------------------------------

EXTRACT_DICTIONARY_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(regexp_extract(text,
      'Field#\s+Name\s+Type/Size\s+Description\s+-{6}\s+-{10}\s+-{9}\s+-{31}([^-][\s\S]*)$', 1),
      '^\s+|\s+$', '', 'g') AS body FROM dictionary_docs),
l AS (SELECT doc_id, g.line_no, g.line FROM t,
      LATERAL (SELECT unnest(string_split(body, chr(10))) AS line,
                      generate_subscripts(string_split(body, chr(10)), 1) AS line_no) g),
p AS (SELECT doc_id, line_no,
             regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s{2,}') AS parts
      FROM l)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS INTEGER) AS pos,
       parts[1] AS field_no, parts[2] AS name, parts[3] AS type_size, parts[4] AS description
FROM p WHERE len(parts) = 4
"""
