"""Recovery: restore a lost table or resume an interrupted load."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.jobs.backup import restore_backup
from hourcast.jobs.load import load_batches
from hourcast.session import run_concurrently, new_scratch_path
from hourcast.sources.forecast_table import ForecastTable
from hourcast.sources.inputs import read_input, read_inputs
from hourcast.sources.versioned import Snapshot

log = logging.getLogger(__name__)


class SimulatedCrash(Exception):
    """The failure injected during a recovery drill."""


class _CrashOnSecondWrite(ForecastTable):
    """A table that crashes on its second commit, leaving files staged but unpublished."""

    _committed = False

    def commit(self, *args: Any, **properties: Any) -> Snapshot:
        if self._committed:
            raise SimulatedCrash(self.path)
        self._committed = True
        return super().commit(*args, **properties)


def restore_and_catch_up(
    table: ForecastTable,
    backup_lines: DataFrame,
    batches: DataFrame,
    quarantine_dir: str,
) -> None:
    """Restore a backup, then load the pending batches. A rerun skips completed steps."""
    if table.snapshot().version == 0:
        restore_backup(table, backup_lines, quarantine_dir)
    load_batches(table, batches)


def validate_row_growth(table: ForecastTable, since: Snapshot) -> None:
    """Raise if the change in row count differs from the inserts recorded in the ledger."""

    def count_inserted(snapshot: Snapshot) -> int:
        return table.ledger(snapshot).agg(F.sum("rows_inserted")).first()[0] or 0

    latest = table.snapshot()
    changed = latest.changed_since(since)
    actual, expected = run_concurrently(
        table.spark,
        lambda: table.read(latest, changed).count()
        - table.read(since, changed).count(),
        lambda: count_inserted(latest) - count_inserted(since),
    )
    if actual != expected:
        raise RuntimeError(
            f"{table.path} grew by {actual} rows, but its ledger has {expected}"
        )


def run_recovery_drill(table: ForecastTable, batches: DataFrame) -> None:
    """Verify crash recovery: interrupt a load mid-write, restart it, and reconcile row counts.

    The restart relies only on persisted state. It skips the runs in the ledger and never reads
    the orphaned files from the failed write, because no manifest references them.
    """
    before = table.snapshot()
    crashing_table = _CrashOnSecondWrite(table.spark, table.path, table.database)
    try:
        load_batches(crashing_table, batches, commits=2)
    except SimulatedCrash:
        log.warning("The drill stopped the load of %s; restarting it", table.path)
    reopened_table = ForecastTable.open(table.spark, table.path, table.database)
    load_batches(reopened_table, batches)
    validate_row_growth(reopened_table, before)


def reconcile_runs(table: ForecastTable, since: Snapshot | None = None) -> DataFrame:
    """Return the ledger with `rows_current`, the number of rows last written by each run.

    If `since` is given, runs already committed in that snapshot are excluded. All other runs have
    rows only in partitions that have changed since, so the rest of the table is not scanned.
    """
    latest = table.snapshot()
    since = since or Snapshot()
    rows = table.read(latest, latest.changed_since(since))
    current_counts = rows.groupBy("last_run_id").count().toDF("run_id", "rows_current")
    runs = table.ledger(latest).join(table.committed_runs(since), "run_id", "left_anti")
    return runs.join(current_counts, "run_id", "left").fillna(0, ["rows_current"])


def query_resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill on a copy of the stored table, and reconcile every run."""
    table = ForecastTable.scratch(
        spark, read_input(spark, data_dir, "weather_forecast")
    )
    before_loads = table.snapshot()
    run_recovery_drill(table, read_input(spark, data_dir, "forecast_batches"))
    return reconcile_runs(table, before_loads).drop("reason")


def query_restore_and_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table from the backup and the pending batches, and return it."""
    table = ForecastTable.scratch(spark)
    backup_lines, batches = read_inputs(
        spark, data_dir, "backup_lines", "forecast_batches"
    )
    restore_and_catch_up(
        table, backup_lines, batches, new_scratch_path(spark, "quarantine")
    )
    return table.forecasts()
