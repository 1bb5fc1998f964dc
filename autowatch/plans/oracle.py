"""Reusable pieces of the DuckDB SQL that states what the jobs return.

The jobs are checked against plain SQL over the same stored tables
(registered as views under their table names).  The survivor rules are long,
so they are written once here.
"""

from autowatch.schemas import COMPLAINT_COLUMNS, RATING_COLUMNS, RECALL_COLUMNS


def _nulls_last(cols):
    return ", ".join(f'"{c}" ASC NULLS LAST' for c in cols)


_COMPLAINT_REST = [c for c in COMPLAINT_COLUMNS
                   if c not in ("odiNumber", "modelYear", "make", "model")]

# One row per odiNumber: latest fetched_at, then smallest vehicle, then the
# remaining columns in column order, nulls last.
SURVIVING_COMPLAINTS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY odiNumber
    ORDER BY fetched_at DESC NULLS LAST, modelYear ASC NULLS LAST, make ASC NULLS LAST,
             model ASC NULLS LAST, {_nulls_last(_COMPLAINT_REST)}) AS _rn
  FROM complaints) WHERE _rn = 1
"""

_RATING_REST = [c for c in RATING_COLUMNS if c != "VehicleId"]

# Newest rating version per VehicleId.
LATEST_RATINGS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY VehicleId
    ORDER BY rating_updated_on DESC NULLS LAST, {_nulls_last(_RATING_REST)}) AS _rn
  FROM ratings) WHERE _rn = 1
"""

_RECALL_KEY = ["NHTSACampaignNumber", "ModelYear", "Make", "Model"]
_RECALL_REST = [c for c in RECALL_COLUMNS if c not in _RECALL_KEY and c != "NHTSAActionNumber"]


def recalls_survivors_sql(prefer_linked: bool) -> str:
    """One recall per campaign and vehicle; null action number first unless linked."""
    nulls = "NULLS LAST" if prefer_linked else "NULLS FIRST"
    return f"""
SELECT {", ".join(f'"{c}"' for c in RECALL_COLUMNS)}, fetched_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY NHTSACampaignNumber, ModelYear, Make, Model
    ORDER BY NHTSAActionNumber DESC {nulls}, fetched_at DESC NULLS LAST,
             {_nulls_last(_RECALL_REST)}) AS _rn
  FROM recalls) WHERE _rn = 1
"""
