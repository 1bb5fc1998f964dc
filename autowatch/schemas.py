"""Declared schemas of the stores, the landed responses and the API records.

Names follow the API (and the published exports) so that exported CSV
headers need no renaming.  Model years are text for complaints and recalls
(the API returns them as text and ``9999`` means unknown) and an integer for
ratings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one complaint record as the complaints endpoint returns it, in
# export order.  make, model and modelYear come from the request, not the
# payload.
COMPLAINT_FIELDS = [
    ("odiNumber", T.LongType()),
    ("manufacturer", T.StringType()),
    ("crash", T.BooleanType()),
    ("fire", T.BooleanType()),
    ("numberOfInjuries", T.LongType()),
    ("numberOfDeaths", T.LongType()),
    ("dateOfIncident", T.StringType()),
    ("dateComplaintFiled", T.StringType()),
    ("vin", T.StringType()),
    ("components", T.StringType()),
    ("summary", T.StringType()),
    ("products", T.StringType()),
]
VEHICLE_KEY_FIELDS = [
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("modelYear", T.StringType()),
]
COMPLAINT_COLUMNS = [n for n, _ in COMPLAINT_FIELDS + VEHICLE_KEY_FIELDS]
COMPLAINT_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in COMPLAINT_FIELDS + VEHICLE_KEY_FIELDS]
    + [T.StructField("fetched_at", T.TimestampType())])

# The 14 stored recall columns, in export order.
RECALL_FIELDS = [
    ("Manufacturer", T.StringType()),
    ("NHTSACampaignNumber", T.StringType()),
    ("parkIt", T.BooleanType()),
    ("parkOutSide", T.BooleanType()),
    ("ReportReceivedDate", T.StringType()),
    ("Component", T.StringType()),
    ("Summary", T.StringType()),
    ("Consequence", T.StringType()),
    ("Remedy", T.StringType()),
    ("Notes", T.StringType()),
    ("ModelYear", T.StringType()),
    ("Make", T.StringType()),
    ("Model", T.StringType()),
    ("NHTSAActionNumber", T.StringType()),
]
RECALL_COLUMNS = [n for n, _ in RECALL_FIELDS]
RECALL_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in RECALL_FIELDS]
    + [T.StructField("fetched_at", T.TimestampType())])
RECALL_KEY = ["NHTSACampaignNumber", "ModelYear", "Make", "Model"]

# The 24 whitelisted rating columns, in export order.  Three of them are
# spelled with '-' by the API; the store uses '_'.
RATING_FIELDS = [
    ("OverallRating", T.StringType()),
    ("OverallFrontCrashRating", T.StringType()),
    ("FrontCrashDriversideRating", T.StringType()),
    ("FrontCrashPassengersideRating", T.StringType()),
    ("OverallSideCrashRating", T.StringType()),
    ("SideCrashDriversideRating", T.StringType()),
    ("SideCrashPassengersideRating", T.StringType()),
    ("combinedSideBarrierAndPoleRating_Front", T.StringType()),
    ("combinedSideBarrierAndPoleRating_Rear", T.StringType()),
    ("sideBarrierRating_Overall", T.StringType()),
    ("RolloverRating", T.StringType()),
    ("RolloverRating2", T.StringType()),
    ("RolloverPossibility", T.DoubleType()),
    ("RolloverPossibility2", T.DoubleType()),
    ("dynamicTipResult", T.StringType()),
    ("SidePoleCrashRating", T.StringType()),
    ("NHTSAElectronicStabilityControl", T.StringType()),
    ("NHTSAForwardCollisionWarning", T.StringType()),
    ("NHTSALaneDepartureWarning", T.StringType()),
    ("ModelYear", T.IntegerType()),
    ("Make", T.StringType()),
    ("Model", T.StringType()),
    ("VehicleDescription", T.StringType()),
    ("VehicleId", T.LongType()),
]
RATING_COLUMNS = [n for n, _ in RATING_FIELDS]
RATING_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in RATING_FIELDS]
    + [T.StructField("rating_updated_on", T.TimestampType())])
# Field names the API spells with '-', mapped to the stored '_' names.
RATING_DASHED_NAMES = {
    "combinedSideBarrierAndPoleRating-Front": "combinedSideBarrierAndPoleRating_Front",
    "combinedSideBarrierAndPoleRating-Rear": "combinedSideBarrierAndPoleRating_Rear",
    "sideBarrierRating-Overall": "sideBarrierRating_Overall",
}

# Landed raw responses: one row per request, written before any parsing so a
# retried task or a second action never repeats a request.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("modelYear", T.StringType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("VehicleId", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
RESPONSE_COLUMNS = RESPONSE_SCHEMA.fieldNames()

# Landed lists of the upper catalog levels: model years, makes and rating models.
CATALOG_RESPONSE_SCHEMA = T.StructType([f for f in RESPONSE_SCHEMA if f.name not in ("model", "VehicleId")])

# Endpoints whose envelope spells the list field 'Results'.
UPPER_RESULTS_ENDPOINTS = ("ratings", "rating_variants", "rating_years", "rating_makes", "rating_models")

CATALOG_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("modelYear", T.StringType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("VehicleId", T.LongType()),
    T.StructField("VehicleDescription", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
CATALOG_KEY = ["source", "modelYear", "make", "model", "VehicleId", "VehicleDescription"]

TRACKER_SCHEMA = T.StructType([
    T.StructField("tracker", T.StringType()),
    T.StructField("modelYear", T.StringType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("VehicleId", T.LongType()),
    T.StructField("VehicleDescription", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("item_count", T.IntegerType()),
    T.StructField("fetched", T.BooleanType()),
    T.StructField("rated", T.BooleanType()),
])

SALES_SCHEMA = T.StructType([
    T.StructField("Automaker", T.StringType()),
    T.StructField("Umbrella", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Sold_Autos", T.LongType()),
    T.StructField("Status", T.StringType()),
    T.StructField("World_Rank", T.IntegerType()),
])

INVESTIGATION_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line", T.StringType()),
])

DICTIONARY_DOC_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Declared schemas of the stored tables, by table name.
TABLE_SCHEMAS = {
    "complaints": COMPLAINT_SCHEMA,
    "recalls": RECALL_SCHEMA,
    "ratings": RATING_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "catalog_responses": CATALOG_RESPONSE_SCHEMA,
    "vehicle_catalog": CATALOG_SCHEMA,
    "fetch_tracker": TRACKER_SCHEMA,
    "parent_sales": SALES_SCHEMA,
    "investigation_lines": INVESTIGATION_LINE_SCHEMA,
    "dictionary_docs": DICTIONARY_DOC_SCHEMA,
}

# The seven refresh trackers and the key columns each one uses.
TRACKER_KEYS = {
    "complaints_model_download_tracker": ["modelYear", "make"],
    "complaints_download_tracker": ["modelYear", "make", "model"],
    "ratings_model_download_tracker": ["modelYear", "make", "VehicleId"],
    "ratings_model_variants_download_tracker": ["modelYear", "make", "model", "VehicleId"],
    "ratings_download_tracker": ["VehicleId"],
    "recalls_model_download_tracker": ["modelYear", "make"],
    "recalls_download_tracker": ["modelYear", "make", "model"],
}
