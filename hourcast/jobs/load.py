"""Load: upsert tidy batches into the forecast table, atomically per run."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.jobs.reporting import log_findings
from hourcast.operators.ranking import number_rows
from hourcast.operators.upsert import (
    ARRIVAL,
    IS_NEW,
    collapse_runs,
    mark_new_keys,
    new_keys,
    revise,
)
from hourcast.plans.batch_checks import (
    filter_accepted_rows,
    validate_runs,
    first_violation,
)
from hourcast.schema import GEO_COLUMNS, KEY, UPDATE_COLUMNS
from hourcast.session import (
    run_concurrently,
    new_scratch_path,
    stash,
    stash_compressed,
    materialise_partitioned,
    tasks_sized_for,
)
from hourcast.sources.files import append_report
from hourcast.sources.forecast_table import ForecastTable, added_variables, highest_id
from hourcast.sources.inputs import read_input
from hourcast.sources.versioned import Snapshot

log = logging.getLogger(__name__)

# Up to this many updated rows may be broadcast, which avoids shuffling the existing rows.
MAX_BROADCAST_ROWS = 50_000


@dataclass(frozen=True)
class StagedUpsert:
    """An uncommitted upsert: the rewritten partitions, inserted rows and highest assigned id."""

    parts: dict[str, str]
    inserted: DataFrame
    highest_id: int


def stage_upsert(
    table: ForecastTable,
    base: Snapshot,
    incoming: DataFrame,
    partitions: Collection[str],
    by_run_id: bool = False,
) -> StagedUpsert:
    """Upsert the output of `collapse_runs` into a staged copy of the affected `partitions`.

    Only incoming rows are materialized, partitioned into inserts and updates because no later
    step needs both. Existing rows are rewritten directly from their files to new ones.
    """
    existing = table.read(base, partitions)
    incoming = materialise_partitioned(mark_new_keys(existing, incoming), IS_NEW)
    inserts = new_keys(existing, incoming)
    updates = incoming.filter(~F.col(IS_NEW))
    inserted, last_id = number_rows(
        inserts, ARRIVAL, "id", highest_id(base), stash_compressed
    )
    # Unlike a count, this stops reading at the first row beyond the limit.
    if updates.select(IS_NEW).offset(MAX_BROADCAST_ROWS).take(1):
        updates = updates.hint("merge")
    rows = revise(existing, updates, by_run_id).unionByName(
        inserted, allowMissingColumns=True
    )
    return StagedUpsert(table.stage(rows, partitions), inserted, last_id)


def load_batches(
    table: ForecastTable,
    batches: DataFrame,
    empty_runs: DataFrame | None = None,
    commits: int = 1,
) -> None:
    """Upsert uncommitted runs into the table, as if applied in ascending `run_id` order.

    One constraint violation rejects the entire run, which is validated again if resubmitted.
    `empty_runs` (`run_id`, `reason`) lists runs without rows, which are also recorded as rejected.
    A large backlog can be split into several `commits`, so a crash loses only the one in progress.
    """
    run_results = validate_runs(batches, table.part)
    if empty_runs is not None:
        run_results = run_results.unionByName(empty_runs, allowMissingColumns=True)
    recorded_runs = table.ledger().select(
        "run_id", F.coalesce("reason", "status").alias("outcome")
    )
    is_committed = F.col("outcome").eqNullSafe("committed")
    run_results = stash(
        run_results.join(recorded_runs, "run_id", "left")
        .withColumn(
            "reason", F.when(is_committed, F.col("outcome")).otherwise(F.col("reason"))
        )
        .withColumn("is_news", ~(F.col("outcome") == F.col("reason")).eqNullSafe(True))
    )

    for run_filter in _split_run_ranges(run_results.filter("is_news"), commits):
        _commit_runs(table, batches.filter(run_filter), run_results.filter(run_filter))
    rejected = run_results.filter(F.isnotnull("reason") & ~is_committed).select(
        "run_id", "reason"
    )
    log_findings(log, "Run rejected", rejected, "the table's ledger")


def _split_run_ranges(runs: DataFrame, num_ranges: int) -> list[Column]:
    """Return ordered `run_id` predicates that split `runs` into ranges of roughly equal size."""
    quantiles = [step / num_ranges for step in range(1, num_ranges + 1)]
    min_id, max_id, cutoffs = runs.agg(
        F.min("run_id"), F.max("run_id"), F.percentile_approx("run_id", quantiles)
    ).first()
    if min_id is None:
        return []
    bounds = sorted(
        {min_id - 1, max_id, *(cut for cut in cutoffs[:-1] if min_id <= cut < max_id)}
    )
    return [
        F.col("run_id").between(prev_end + 1, end) for prev_end, end in pairwise(bounds)
    ]


def _commit_runs(
    table: ForecastTable, batches: DataFrame, run_results: DataFrame
) -> None:
    """Upsert the accepted runs and record all new `run_results` in the ledger, in one commit."""
    base = table.snapshot()
    rows, partitions = filter_accepted_rows(batches, run_results)
    variables = [name for name in added_variables(base) if name in rows.columns]
    is_accepted = F.isnull("reason")
    existing_count, (incoming_count,) = run_concurrently(
        table.spark,
        table.read(base, partitions).count,
        run_results.filter(is_accepted).agg(F.sum("keys")).first,
    )
    with tasks_sized_for(table.spark, existing_count + (incoming_count or 0)):
        staged = stage_upsert(
            table, base, collapse_runs(rows, variables=variables), partitions
        )
    insert_counts = staged.inserted.groupBy("first_run_id").count()
    entries = (
        run_results.filter("is_news")
        .join(insert_counts.toDF("run_id", "rows_inserted"), "run_id", "left")
        .withColumn("status", F.when(is_accepted, "committed").otherwise("rejected"))
        .withColumn("rows_upserted", F.when(is_accepted, F.col("keys")))
        .fillna(0, ["rows_upserted", "rows_inserted"])
    )
    ledger = table.stage_ledger(base, entries)
    snapshot = table.commit(
        base, staged.parts, highest_id=staged.highest_id, ledger=ledger
    )
    new_rows = staged.highest_id - highest_id(base)
    log.info(
        "Committed version %d of %s with %d new rows",
        snapshot.version,
        table.path,
        new_rows,
    )


def backfill_table(
    table: ForecastTable, batches: DataFrame, quarantine_dir: str
) -> None:
    """Backfill a new table from a full backlog, regardless of run order.

    Unlike an incremental load, this keeps the latest fetch of each hour, so a late-arriving run
    never overwrites a fresher forecast, and it quarantines invalid rows without rejecting their
    runs. Ids are assigned from 1 in arrival order.
    """
    recency = F.struct("fetched_at", F.bitwise_not("row_id"))
    deduplicated = (
        batches.filter(first_violation().isNull())
        .groupBy(*KEY)
        .agg(
            F.min(F.struct("row_id", *GEO_COLUMNS)).alias("first"),
            F.max_by(F.struct(*UPDATE_COLUMNS), recency).alias("newest"),
        )
        .select(*KEY, "first.*", "newest.*")
    )
    invalid_rows = batches.withColumn("reason", first_violation()).filter(
        F.isnotnull("reason")
    )
    run_concurrently(
        table.spark,
        lambda: append_report(invalid_rows, quarantine_dir),
        lambda: table.import_rows(number_rows(deduplicated, ["row_id"], "id")[0]),
    )


def query_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batches into a copy of the stored table, and return that table."""
    table = ForecastTable.scratch(
        spark, read_input(spark, data_dir, "weather_forecast")
    )
    load_batches(table, read_input(spark, data_dir, "forecast_batches"))
    return table.forecasts()


def query_backfill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new table from only the pending batches, and return it."""
    table = ForecastTable.scratch(spark)
    batches = read_input(spark, data_dir, "forecast_batches")
    backfill_table(table, batches, new_scratch_path(spark, "quarantine"))
    return table.forecasts()
