"""Run one job from the command line.

    python -m autowatch JOB ROOT [--out PATH] [--show N] [--master URL]

ROOT is the folder holding the stored tables as ``<name>.parquet``.  With
``--out`` the result is written there as Parquet; otherwise the first rows
are shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from autowatch.plans import (analytics, catalog_lists, daily, exports, history, investigations, learn, live, rates,
                             refresh, responses, risk, stores, trackers)
from autowatch.streaming import due
from autowatch.streaming import jobs as streams

MODULES = (rates, stores, trackers, responses, refresh, history, catalog_lists, exports, investigations, analytics,
           risk, learn, daily, live, streams, due)


def jobs() -> dict:
    """Public ``(spark, root)`` jobs of the plan and streaming modules, by name."""
    found = {}
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != m.__name__:
                continue
            try:
                params = list(inspect.signature(fn).parameters.values())
            except (TypeError, ValueError):
                continue
            if ([q.name for q in params[:2]] == ["spark", "root"]
                    and all(q.default is not inspect.Parameter.empty for q in params[2:])):
                found[name] = fn
    for tracker_job in ("due_complaint_models", "due_complaints", "due_rating_models",
                        "due_rating_variants", "due_ratings", "due_recall_models", "due_recalls"):
        found[tracker_job] = getattr(trackers, tracker_job)
    return found


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="autowatch", description="Run one vehicle-safety job.")
    p.add_argument("job", help="job name, or 'list'")
    p.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--master", help="Spark master URL (default: from the environment)")
    p.add_argument("--store", help="folder of a lasting store (jobs that keep one)")
    p.add_argument("--as-of", type=lambda v: dt.datetime.fromisoformat(v).replace(tzinfo=None),
                   help="run time in UTC, such as 2026-12-31T12:00 (jobs that depend on it)")
    a = p.parse_args(argv)
    table = jobs()
    if a.job == "list":
        print("\n".join(sorted(table)))
        return
    if a.job not in table or not a.root:
        p.error(f"unknown job {a.job!r} or missing ROOT; try 'list'")
    given = {k: v for k, v in (("store", a.store), ("as_of", a.as_of)) if v is not None}
    if unknown := given.keys() - inspect.signature(table[a.job]).parameters.keys():
        p.error(f"{a.job} takes no {', '.join(sorted(unknown))}")
    from autowatch.session import get_spark
    spark = get_spark(f"autowatch-{a.job}", master=a.master)
    df = table[a.job](spark, a.root, **given)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=60)


if __name__ == "__main__":
    main()
