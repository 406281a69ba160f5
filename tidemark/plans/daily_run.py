"""The scheduled daily run: land recent days, load the fact, extend metrics, check, publish.

The run works on a warehouse folder holding:

* ``landing/`` - price days landed by the run (``price_date=`` partitions);
  the feed is the given base feed plus these days;
* ``fact/`` - the daily price fact, loaded by high-water mark;
* ``metrics/`` - the movement metrics, extended by the new days;
* ``dimension/`` - the printing dimension, replaced in full;
* ``state/`` - the printings seen so far and the tail of the metrics.

Only days above the fact's mark are staged, checked and loaded, so a run costs what its new
days cost, however long the history is. An error-severity failure publishes nothing and
the report says why. Days that land behind the mark are left to the repair of late days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import checks as C
from tidemark.plans import quality
from tidemark.plans.metric_updates import StoredMetrics
from tidemark.plans.warehouse import Warehouse, card_printings, metric_population, observed_printings
from tidemark.session import materialize
from tidemark.sources import landing, sinks
from tidemark.sources.documents import read_archive_prices
from tidemark.sources.tables import RawTables, read_price_partitions
from tidemark.sources.versions import VersionedTables

REPORT_SCHEMA = "step string, item string, severity string, failures long, status string"


def _feed(spark: SparkSession, base: DataFrame, landing_root: str) -> DataFrame:
    landed = sinks.read_table_or_none(spark, landing_root)
    if landed is None:
        return base
    return base.unionByName(read_price_partitions(spark, landing_root))


def days_to_load(feed: DataFrame, mark: dt.date | None) -> DataFrame:
    """Feed rows above the fact's high-water mark; all rows on a first run."""
    return feed if mark is None else feed.where(F.col("price_date") > F.lit(mark))


def _boundary_check(new: DataFrame, mark: dt.date | None) -> list[C.TableChecks]:
    """The first new day must follow the last stored one."""
    if mark is None:
        return []
    days = new.select("price_date").unionByName(new.sparkSession.createDataFrame([(mark,)], "price_date date"))
    first = days.distinct().orderBy("price_date").limit(2)
    return [C.TableChecks("daily_price_fact", new, rules=[C.Rule("price_date", "follows_stored_days", C.ERROR, violations=C.date_gaps(first))])]


def run_daily_refresh(
    spark: SparkSession,
    raw: RawTables,
    warehouse_root: str,
    as_of: dt.date | str,
    lookback_days: int = 3,
    publish_despite_errors: bool = False,
) -> DataFrame:
    """Run one scheduled refresh and return its report (one row per step and check).

    ``raw.price_docs`` supplies the archive documents of days not yet landed
    in ``[as_of - lookback_days, as_of]``. An error-severity check failure
    stops the run before publishing unless ``publish_despite_errors`` is set
    (an operator's recorded override; the report then says so).
    """
    as_of = dt.date.fromisoformat(str(as_of)[:10])
    start = as_of - dt.timedelta(days=lookback_days)
    report: list[tuple] = []
    landing_root = f"{warehouse_root}/landing"

    feed = _feed(spark, raw.prices, landing_root)
    pending = landing.pending_landing_dates(feed, start, as_of, as_of)
    rows = landing.rows_to_land(read_archive_prices(raw.price_docs), feed, start, as_of)
    landed = landing.land_prices(rows, landing_root)
    n_landed = landed.count()
    report.append(("land", "price_days", None, pending.count(), "pass"))
    report.append(("land", "rows_landed", None, n_landed, "pass"))

    feed = _feed(spark, raw.prices, landing_root)
    fact_path = f"{warehouse_root}/fact"
    mark = sinks.high_water_mark(sinks.read_table_or_none(spark, fact_path))
    new_days = days_to_load(feed, mark)
    tables = VersionedTables(spark, f"{warehouse_root}/state")
    wh = Warehouse(replace(raw, prices=new_days), write_once=True)
    observed = observed_printings(wh.staged_prices)
    if (seen := tables.read("observed_printings")) is not None:
        observed = observed.unionByName(seen).distinct()
    wh = wh.with_models(staged_with_landing=wh.staged_with_landing, printings=materialize(card_printings(observed, wh.products), spark, "printings"))
    declared = quality.source_checks(new_days, raw.products, raw.card_sets) + quality.model_checks(wh)
    checks = C.summarize(declared + _boundary_check(wh.fact, mark)).collect()
    report += [("check", r["check_name"], r["severity"], r["failures"], r["status"]) for r in checks]
    fresh = C.freshness(feed, "price_date", dt.datetime.combine(as_of, dt.time())).first()
    report.append(("freshness", str(fresh["newest_price_date"]), C.WARN, int(fresh["age_hours"]), fresh["status"]))

    n_errors = sum(1 for r in checks if r["status"] == C.ERROR)
    if n_errors and not publish_despite_errors:
        report.append(("publish", "run", C.ERROR, n_errors, "failed"))
        return spark.createDataFrame(report, REPORT_SCHEMA)

    appended = sinks.incremental_append(wh.fact, fact_path)
    report.append(("fact", "rows_appended", None, appended, "pass"))
    sinks.overwrite_table(wh.dimension, f"{warehouse_root}/dimension")
    tables.publish([tables.write("observed_printings", observed)])
    newest = wh.fact.agg(F.max("price_date")).first()[0]
    added = StoredMetrics(tables, f"{warehouse_root}/metrics").extend(metric_population(wh.fact_enriched), newest)
    report.append(("metrics", "rows_added", None, added.count(), "pass"))
    report.append(("publish", "run", C.ERROR if n_errors else None, n_errors, "published"))
    return spark.createDataFrame(report, REPORT_SCHEMA)
