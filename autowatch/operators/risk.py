"""Complaints set against recalls, investigations, safety ratings and sales lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autowatch.functions.columns import parse_compact_date, parse_day_first_date, parse_us_date
from autowatch.operators.analytics import component_items
from autowatch.operators.metrics import complaint_counts, sales_members

_VEHICLE = ["modelYear", "make", "model"]


def _matching(survivors: DataFrame, vehicles: DataFrame, case: str) -> DataFrame:
    """``case`` and each complaint on one of its vehicles and components, once.

    ``vehicles`` holds ``case``, the vehicle and ``component``.  A complaint that
    matches a case by several rows is folded before the shuffle by case.
    """
    complaints = survivors.select("odiNumber", *_VEHICLE, F.explode(component_items(F.col("components"))).alias("component"),
                                  parse_us_date("dateComplaintFiled").alias("filed"), "crash", "numberOfInjuries")
    return (complaints.join(vehicles.dropna().distinct(), [*_VEHICLE, "component"])
                      .select(case, "odiNumber", "filed", "crash", "numberOfInjuries").distinct())


def _total(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def _number(when: Column) -> Column:
    return F.count(F.when(when, 1))


def recall_early_warning(survivors: DataFrame, recalls: DataFrame) -> DataFrame:
    """Per campaign, the matching complaints filed before the recall was received, and the first one's lead."""
    campaign = "NHTSACampaignNumber"
    received = (recalls.groupBy(campaign).agg(F.min(parse_day_first_date("ReportReceivedDate")).alias("received"))
                       .filter("received is not null"))
    vehicles = recalls.select(campaign, F.col("ModelYear").alias("modelYear"), F.col("Make").alias("make"),
                              F.col("Model").alias("model"), F.col("Component").alias("component"))
    early = (_matching(survivors, vehicles, campaign).join(received, campaign).filter("filed < received")
             .groupBy(campaign).agg(F.count("*").alias("n"), _number(F.col("crash")).alias("crashes"),
                                    F.min("filed").alias("first_filed")))
    return received.join(early, campaign, "left").select(
        campaign, "received", F.coalesce("n", F.lit(0)).alias("complaints_before"),
        F.coalesce("crashes", F.lit(0)).alias("crashes_before"), "first_filed",
        F.datediff("received", "first_filed").alias("lead_days"))


def open_investigation_complaints(survivors: DataFrame, investigations: DataFrame) -> DataFrame:
    """Per open investigation, the complaints on its vehicles and components, those since it opened among them."""
    rows = investigations.withColumnRenamed("NHTSA ACTION NUMBER", "action").filter("action is not null")
    opened = (rows.groupBy("action").agg(F.count("CDATE").alias("closed"), F.min(parse_compact_date("ODATE")).alias("opened"))
                  .filter("closed = 0 and opened is not null").drop("closed"))
    vehicles = rows.join(opened, "action", "left_semi").select(
        "action", F.col("YEAR").alias("modelYear"), F.col("MAKE").alias("make"), F.col("MODEL").alias("model"),
        F.col("COMPNAME").alias("component"))
    return (opened.join(_matching(survivors, vehicles, "action"), "action", "left").groupBy("action", "opened")
                  .agg(F.count("odiNumber").alias("complaints"),
                       _number(F.col("filed") >= F.col("opened")).alias("since_opened"),
                       _number(F.col("crash")).alias("crashes"), _total("numberOfInjuries").alias("injuries")))


def investigation_outcomes(investigations: DataFrame, recalls: DataFrame) -> DataFrame:
    """Per investigation, when it opened and closed, the recall campaigns it led to, and how soon the first came.

    Investigation and recall rows may each name the other; either link counts.
    """
    rows = investigations.withColumnRenamed("NHTSA ACTION NUMBER", "action").filter("action is not null")
    cases = rows.groupBy("action").agg(F.min(parse_compact_date("ODATE")).alias("opened"),
                                       F.max(parse_compact_date("CDATE")).alias("closed"))
    named = recalls.select(F.col("NHTSAActionNumber").alias("action"), F.col("NHTSACampaignNumber").alias("campaign"))
    links = rows.select("action", F.col("CAMPNO").alias("campaign")).union(named).dropna().distinct()
    dates = recalls.select(F.col("NHTSACampaignNumber").alias("campaign"),
                           parse_day_first_date("ReportReceivedDate").alias("received")).distinct()
    found = cases.join(links.join(dates, "campaign"), "action", "left").groupBy("action", "opened", "closed").agg(
        F.count_distinct("campaign").alias("campaigns"),
        F.min(F.when(F.col("received") >= F.col("opened"), F.col("received"))).alias("first_recall"))
    return found.withColumn("days_to_recall", F.datediff("first_recall", "opened"))


def complaints_by_star_rating(survivors: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Complaints, crashes and injuries on the models that hold each overall rating."""
    models = latest_ratings.select("OverallRating", F.col("ModelYear").cast("string").alias("modelYear"),
                                   F.col("Make").alias("make"), F.col("Model").alias("model")
                                   ).filter("OverallRating is not null").distinct()
    counts = survivors.groupBy(*_VEHICLE).agg(F.count("*").alias("n"), _number(F.col("crash")).alias("crashes"),
                                              _total("numberOfInjuries").alias("hurt"))
    return (models.join(counts, _VEHICLE, "left").groupBy("OverallRating")
                  .agg(F.count("*").alias("models"), _total("n").alias("complaints"),
                       _total("crashes").alias("crash_complaints"), _total("hurt").alias("injuries"))
                  .withColumn("complaints_per_model", F.col("complaints") / F.col("models")))


def sales_list_gaps(complaints: DataFrame, sales: DataFrame) -> DataFrame:
    """Makes with complaints that no sales list of the year names, and the member that was likely meant."""
    members = sales_members(sales).select(F.col("Year").cast("string").alias("modelYear"), F.col("member").alias("make")).distinct()
    years = sales.select(F.col("Year").cast("string").alias("modelYear")).distinct()
    likely = members.groupBy("modelYear", F.upper(F.trim("make")).alias("plain")).agg(F.min("make").alias("likely_member"))
    return (complaint_counts(complaints).join(years, "modelYear", "left_semi")
            .join(members, ["modelYear", "make"], "left_anti").withColumn("plain", F.upper(F.trim("make")))
            .join(likely, ["modelYear", "plain"], "left")
            .select("modelYear", "make", F.col("n").alias("complaints"), "likely_member"))
