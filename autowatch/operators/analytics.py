"""Safety analytics over the deduplicated stores.

All of these are aggregations that Spark combines map-side before the
shuffle, so a make or model holding a third of the rows never lands whole in
one task; the few per-group collections (component sets, percentile
buffers) are bounded by the number of distinct values, not by rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autowatch.functions.columns import parse_us_date


def _n(pred):
    return F.count(F.when(pred, F.lit(1)))


def vehicle_safety_profile(survivors: DataFrame, recalls: DataFrame) -> DataFrame:
    """Complaints, crash complaints, campaigns and park-it campaigns per vehicle.

    ``recalls`` holds one row per (campaign, vehicle), so per vehicle every
    row is a distinct campaign and the campaign counts are plain sums (no
    distinct-count expansion).  Both sides are stacked and grouped once (no
    join), so a vehicle found on only one side still gets zeros on the
    other.
    """
    c = survivors.select("modelYear", "make", "model", F.lit(1).alias("_c"),
                         F.when(F.col("crash"), 1).otherwise(0).alias("_crash"),
                         F.lit(0).alias("_camp"), F.lit(0).alias("_park"))
    r = recalls.select(F.col("ModelYear").alias("modelYear"), F.col("Make").alias("make"),
                       F.col("Model").alias("model"), F.lit(0).alias("_c"), F.lit(0).alias("_crash"),
                       F.when(F.col("NHTSACampaignNumber").isNotNull(), 1).otherwise(0).alias("_camp"),
                       F.when(F.col("NHTSACampaignNumber").isNotNull()
                              & F.coalesce(F.col("parkIt") | F.col("parkOutSide"), F.lit(False)), 1)
                       .otherwise(0).alias("_park"))
    both = c.unionByName(r).dropna(subset=["modelYear", "make", "model"])
    return both.groupBy("modelYear", "make", "model").agg(
        F.sum("_c").cast("bigint").alias("complaints"),
        F.sum("_crash").cast("bigint").alias("crash_complaints"),
        F.sum("_camp").cast("bigint").alias("campaigns"),
        F.sum("_park").cast("bigint").alias("park_it_campaigns"))


def repeat_vin_complaints(survivors: DataFrame) -> DataFrame:
    d = parse_us_date("dateComplaintFiled")
    return (survivors.filter(F.col("vin").isNotNull())
            .groupBy("vin").agg(F.count(F.lit(1)).alias("n"), F.min(d).alias("first_filed"),
                                F.max(d).alias("last_filed"))
            .filter(F.col("n") >= 2))


def complaint_review_sample(survivors: DataFrame, per_make: int = 100) -> DataFrame:
    """Up to ``per_make`` complaints per make, chosen by md5 of the number.

    ``row_number() <= k`` plans with a partial group limit before the
    shuffle, so each task ships at most k rows per make.
    """
    h = F.md5(F.col("odiNumber").cast("string"))
    w = Window.partitionBy("make").orderBy(h, F.col("odiNumber"))
    return (survivors.select("make", "odiNumber")
            .withColumn("pick", F.row_number().over(w).cast("int"))
            .filter(F.col("pick") <= per_make))


def top_models_by_complaints(survivors: DataFrame, k: int = 10) -> DataFrame:
    counts = survivors.groupBy("modelYear", "make", "model").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("modelYear").orderBy(F.col("n").desc(), F.col("make").asc_nulls_last(),
                                                F.col("model").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("modelYear", "rank", "make", "model", "n"))


def component_items(col) -> F.Column:
    """Distinct trimmed, non-empty items of a comma list."""
    items = F.transform(F.split(col, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(items, lambda x: x != ""))


def complaints_by_component(survivors: DataFrame) -> DataFrame:
    return (survivors.filter(F.col("components").isNotNull())
            .select(F.explode(component_items(F.col("components"))).alias("component"), "modelYear")
            .groupBy("component", "modelYear").agg(F.count(F.lit(1)).alias("n")))


def injury_death_totals(survivors: DataFrame) -> DataFrame:
    return survivors.groupBy("make", "modelYear").agg(
        F.count(F.lit(1)).alias("complaints"), _n(F.col("crash")).alias("crashes"),
        _n(F.col("fire")).alias("fires"),
        F.coalesce(F.sum("numberOfInjuries"), F.lit(0)).cast("bigint").alias("injuries"),
        F.coalesce(F.sum("numberOfDeaths"), F.lit(0)).cast("bigint").alias("deaths"))


def filing_lags(survivors: DataFrame) -> DataFrame:
    """Days from incident to filing, where both dates are valid and lag >= 0."""
    lag = F.datediff(parse_us_date("dateComplaintFiled"), parse_us_date("dateOfIncident"))
    return (survivors.select("make", lag.alias("lag"))
            .filter(F.col("lag").isNotNull() & (F.col("lag") >= 0)))


def filing_lag_stats(survivors: DataFrame) -> DataFrame:
    """Per make: count, mean, lower median and maximum lag.

    The median is exact: ``percentile_disc`` keeps a value -> count map, so
    its buffer grows with the distinct lags (days), not with the rows.
    """
    return filing_lags(survivors).groupBy("make").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lag").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_days"),
        F.max("lag").cast("int").alias("max_days"))


def approx_filing_lag_quantiles(survivors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per make: exact count, approximate median and 90th percentile (sketch)."""
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (filing_lags(survivors).groupBy("make")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("make", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def filing_month(col="dateComplaintFiled") -> F.Column:
    return F.date_format(parse_us_date(col), "yyyy-MM")


def monthly_complaint_filings(survivors: DataFrame) -> DataFrame:
    return (survivors.select(filing_month().alias("month"), "make")
            .filter(F.col("month").isNotNull())
            .groupBy("month", "make").agg(F.count(F.lit(1)).alias("n")))


def complaint_spike_months(survivors: DataFrame, min_n: int = 10, factor: float = 3.0,
                           window_months: int = 6) -> DataFrame:
    """Months whose filings exceed ``factor`` times the mean of the prior months.

    The baseline is a range window over a month index, so months without
    filings count as zero without being materialised.
    """
    d = parse_us_date("dateComplaintFiled")
    monthly = (survivors.select("make", "model", d.alias("d")).filter(F.col("d").isNotNull())
               .groupBy("make", "model", (F.year("d") * 12 + F.month("d") - 1).alias("mi"))
               .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("make", "model").orderBy("mi").rangeBetween(-window_months, -1)
    base = F.coalesce(F.sum("n").over(w), F.lit(0)) / F.lit(float(window_months))
    month = F.format_string("%04d-%02d", (F.col("mi") / 12).cast("int"), (F.col("mi") % 12 + 1).cast("int"))
    return (monthly.withColumn("baseline", base.cast("double"))
            .filter((F.col("n") >= min_n) & (F.col("n") > factor * F.col("baseline")))
            .select("make", "model", month.alias("month"), "n", "baseline"))


def approx_distinct_vins(complaints: DataFrame, rsd: float = 0.01, exact_below: int = 50) -> DataFrame:
    """Estimated distinct VINs per make (HyperLogLog++), exact for small makes.

    Makes whose estimate is near ``exact_below`` are recounted exactly; only
    their rows are shuffled a second time.
    """
    rows = complaints.select("make", "vin").filter(F.col("vin").isNotNull())
    est = rows.groupBy("make").agg(F.approx_count_distinct("vin", rsd).alias("est"))
    small = est.filter(F.col("est") < int(exact_below * 1.2) + 5).select("make")
    exact = (rows.join(small, "make", "left_semi").groupBy("make")
             .agg(F.countDistinct("vin").alias("exact")))
    return (est.join(exact, "make", "left")
            .select("make", F.coalesce("exact", "est").cast("double").alias("vins")))


def ratings_distribution(latest: DataFrame) -> DataFrame:
    counts = latest.groupBy("ModelYear", "OverallRating").agg(F.count(F.lit(1)).alias("vehicles"))
    total = F.sum("vehicles").over(Window.partitionBy("ModelYear"))
    return counts.withColumn("share", F.col("vehicles") / total)


def recall_campaign_summary(recalls: DataFrame) -> DataFrame:
    vehicle = F.when(F.col("ModelYear").isNotNull() & F.col("Make").isNotNull()
                     & F.col("Model").isNotNull(), F.struct("ModelYear", "Make", "Model"))
    return recalls.groupBy("NHTSACampaignNumber").agg(
        F.countDistinct(vehicle).alias("vehicles"),
        F.array_join(F.array_sort(F.collect_set("Component")), "; ").alias("components"),
        F.countDistinct("Make").alias("makes"),
        F.coalesce(F.max(F.col("NHTSAActionNumber").isNotNull()), F.lit(False)).alias("linked"),
        F.coalesce(F.max(F.col("parkIt") == F.lit(True)), F.lit(False)).alias("park_it"))


def year_class(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isNull(), "null").when(c == "9999", "unknown")
             .when(c.rlike(r"^[0-9]{4}\z"), "valid").otherwise("invalid"))


def model_year_check(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name"), year_class(col).alias("year_class"))
             for name, (df, col) in tables.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("table_name", "year_class").agg(F.count(F.lit(1)).alias("rows"))


def invalid_year_rows(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows whose model year is no year: table name, the year as it stands and the row as JSON."""
    return reduce(DataFrame.unionByName, (
        df.filter(year_class(col) == "invalid").select(
            F.lit(name).alias("table_name"), F.col(col).alias("model_year"), F.to_json(F.struct("*")).alias("row"))
        for name, (df, col) in tables.items()))


def models_without_complaints(car_models: DataFrame, complaints: DataFrame) -> DataFrame:
    v = car_models.dropna(subset=["modelYear", "make", "model"])
    # Distinct vehicles first: combined map-side, so the anti-join shuffles
    # one row per vehicle, not one per complaint.
    seen = complaints.select("modelYear", "make", "model").dropna().distinct()
    return v.join(seen, ["modelYear", "make", "model"], "left_anti")




def rating_changes(ratings: DataFrame) -> DataFrame:
    """Versions at which a vehicle's overall rating changed.

    Versions stamped at the same time are first reduced to one (the newest
    rating rule's tie-break), then each is compared with the one before it;
    a vehicle's first version is not a change.  A window per VehicleId holds
    one vehicle's few versions.
    """
    from autowatch.operators.dedup import keep_first
    v = keep_first(ratings, ["VehicleId", "rating_updated_on"], [])
    w = Window.partitionBy("VehicleId").orderBy("rating_updated_on")
    prev = F.lag("OverallRating").over(w)
    first = F.row_number().over(w) == 1
    return (v.select("VehicleId", "ModelYear", "Make", "Model", "rating_updated_on",
                     prev.alias("previous_rating"), F.col("OverallRating").alias("overall_rating"),
                     first.alias("_first"))
            .filter(~F.col("_first") & ~F.col("previous_rating").eqNullSafe(F.col("overall_rating")))
            .drop("_first"))


def recalled_vehicle_complaints(survivors: DataFrame, recalls: DataFrame) -> DataFrame:
    """Per recall campaign: vehicles covered and the complaints filed on them.

    Complaints are counted per vehicle before the join, so the join sees one
    row per vehicle however many complaints a popular model has.
    """
    per_vehicle = survivors.groupBy("modelYear", "make", "model").agg(
        F.count(F.lit(1)).alias("_n"), _n(F.col("crash")).alias("_crash"))
    covered = (recalls.select("NHTSACampaignNumber", F.col("ModelYear").alias("modelYear"),
                              F.col("Make").alias("make"), F.col("Model").alias("model"))
               .dropna().distinct())
    j = covered.join(per_vehicle, ["modelYear", "make", "model"], "left")
    return j.groupBy("NHTSACampaignNumber").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("complaints"),
        F.coalesce(F.sum("_crash"), F.lit(0)).cast("bigint").alias("crash_complaints"))


def recall_component_trends(recalls: DataFrame) -> DataFrame:
    """Distinct recall campaigns per component and month the report was received.

    Rows without a component or a valid ``DD/MM/YYYY`` report date are left
    out.  The distinct count plans as two aggregations (campaigns per
    component and month first), both combined map-side.
    """
    from autowatch.functions.columns import parse_day_first_date
    month = F.date_format(parse_day_first_date("ReportReceivedDate"), "yyyy-MM")
    return (recalls.select(F.col("Component").alias("component"), month.alias("month"),
                           "NHTSACampaignNumber")
            .filter(F.col("component").isNotNull() & F.col("month").isNotNull())
            .groupBy("component", "month")
            .agg(F.countDistinct("NHTSACampaignNumber").alias("campaigns")))
