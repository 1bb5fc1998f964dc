"""autowatch: vehicle-safety data jobs on Spark.

Complaints, recalls, crash-test ratings and defect investigations are landed
from a public API and from flat files, merged into deduplicated stores,
refreshed incrementally through key trackers, measured (complaints per
vehicle sold and a family of safety analytics) and exported as CSV.

Every job is a ``DataFrame -> DataFrame`` function (or a thin writer around
one) so that Catalyst plans the whole pipeline; clocks, seeds and budgets are
parameters, never read from the environment.
"""

__all__ = ["session", "schemas"]
