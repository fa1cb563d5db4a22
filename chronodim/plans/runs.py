"""Scheduled runs that write their results as new table versions.

The jobs in the other plan modules return DataFrames. The functions here run
them the way a schedule does: each run writes a new version folder of every
table it produces (Parquet cannot be changed in place), records what it
consumed, and skips input consumed by an earlier run. Output folders are
``<out_root>/<table>/run=<n>``; the newest finished run is the current table.
A run reads only what earlier runs wrote, so one that stopped half-way can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.functions.timeutil import ts_literal
from chronodim.operators import changes as ch
from chronodim.operators import facts as fx
from chronodim.operators import scd
from chronodim.operators import versioning as vs
from chronodim.operators.staging import unique_lines
from chronodim.plans.versioning import RUN_TIME
from chronodim.sources import landing as ld
from chronodim.sources.tables import read_table
from chronodim.spec import CUSTOMER
from chronodim.streaming.store import BatchStore


def _store(spark: SparkSession, out_root: str) -> BatchStore:
    return BatchStore(spark, out_root)


def _next_run(store: BatchStore, name: str) -> int:
    last = store.latest(name)
    return 0 if last is None else last + 1


def current(spark: SparkSession, out_root: str, name: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version of table ``name``, of a run below ``before`` if given."""
    store = _store(spark, out_root)
    last = store.latest(name, before)
    return None if last is None else store.read(name, last)


class InputRun:
    """One run over an input that grows: its new ``rows`` and the tables to apply them to.

    Table ``mark`` records up to which time earlier runs consumed the input, and how many
    rows that were. Rows that arrive late, or complete a batch already consumed, change that
    number; then this run applies the whole input to the starting tables again.
    """

    def __init__(self, spark: SparkSession, out_root: str, mark: str, rows: DataFrame, ids: DataFrame, time: str):
        self.store = _store(spark, out_root)
        self.mark = mark
        self.number = _next_run(self.store, mark)
        self.consumed = ids.agg(F.max(time).alias("through"), F.count("*").alias("rows"))
        done = self.store.read(mark, self.number - 1).first() if self.number else None
        self.anew = done is None or done["through"] is None
        if not self.anew:
            through = ts_literal(done["through"])
            self.anew = ids.where(F.col(time) <= through).count() != done["rows"]
        self.rows = rows if self.anew else rows.where(F.col(time) > through)

    def previous(self, name: str, start: DataFrame) -> DataFrame:
        """Table ``name`` as the run before left it."""
        last = self.store.latest(name, self.number)
        return start if last is None else self.store.read(name, last)

    def base(self, name: str, start: DataFrame) -> DataFrame:
        """Table ``name`` that this run's rows apply to."""
        return start if self.anew else self.previous(name, start)

    def write(self, name: str, df: DataFrame) -> None:
        self.store.write(name, self.number, df)

    def finish(self) -> int:
        """Record the input as consumed; until then the run counts as not done."""
        self.write(self.mark, self.consumed)
        return self.number


def _staging_run(spark: SparkSession, base_dir: str, out_root: str) -> InputRun:
    staged = read_table(spark, base_dir, "staged_customers")
    return InputRun(spark, out_root, "_consumed_staging", staged, unique_lines(staged, "file_time"), "file_time")


def scheduled_type1_run(spark: SparkSession, base_dir: str, out_root: str) -> int:
    """One scheduled Type 1 run: apply the staged batches not consumed yet to
    the current dimension, then write the dimension and the counts of the batches
    applied. Returns the run number."""
    run = _staging_run(spark, base_dir, out_root)
    dim = run.base("dim_customer", read_table(spark, base_dir, "dim_customer"))
    run.write("dim_customer", scd.type1_load(dim, run.rows, CUSTOMER, "blank"))
    run.write("load_counts", scd.type1_batch_counts(dim, run.rows, CUSTOMER, "blank"))
    return run.finish()


def scheduled_type3_run(spark: SparkSession, base_dir: str, out_root: str) -> int:
    """One scheduled Type 3 run: new staged batches into the previous-email table."""
    run = _staging_run(spark, base_dir, out_root)
    table = run.base("dim_customer_prev", read_table(spark, base_dir, "dim_customer_prev"))
    out = scd.type3_load(table, run.rows, CUSTOMER, "previous_email", "email", "any_change")
    run.write("dim_customer_prev", out.select(*table.columns))
    return run.finish()


def type4_chain_run(spark: SparkSession, base_dir: str, out_root: str, now=RUN_TIME) -> int:
    """One Type 4 run: the current table restamped by the new staged batches,
    written before the separate history, which versions every touched key.
    The history starts with the pending change feed applied."""
    run = _staging_run(spark, base_dir, out_root)
    start = read_table(spark, base_dir, "customer_versions")
    start = vs.merge_change_set(start, vs.scd4_change_set(read_table(spark, base_dir, "customer_changes"), start, now))
    dim = run.base("dim_customer", read_table(spark, base_dir, "dim_customer"))
    run.write("dim_customer", scd.type1_load(dim, run.rows, CUSTOMER, "always"))
    run.write("customer_history", vs.version_events(run.base("customer_history", start), vs.touch_events(run.rows)))
    return run.finish()


def type2_chain_run(spark: SparkSession, base_dir: str, out_root: str, now=RUN_TIME) -> int:
    """One Type 2 run: the Type 1 load of the new staged batches, written
    before the history that versions its changes, plus the net change feed
    between the dimension before and after. The history starts with the pending
    change feed applied."""
    run = _staging_run(spark, base_dir, out_root)
    start = read_table(spark, base_dir, "customer_versions")
    start = vs.merge_change_set(start, vs.scd2_change_set(read_table(spark, base_dir, "customer_changes"), start, now))
    stored = read_table(spark, base_dir, "dim_customer")
    dim = run.base("dim_customer", stored)
    run.write("dim_customer", scd.type1_load(dim, run.rows, CUSTOMER, "blank"))
    after = run.store.read("dim_customer", run.number)
    run.write("customer_changes", ch.capture_changes(run.previous("dim_customer", stored), after))
    events = vs.type1_change_events(dim, run.rows, CUSTOMER, "blank")
    run.write("customer_versions", vs.version_events(run.base("customer_versions", start), events))
    return run.finish()


def type2_refresh_run(spark: SparkSession, base_dir: str, out_root: str, now=RUN_TIME) -> int:
    """One Type 2 refresh: apply feed rows not consumed yet to the current
    history and write the new history. History rows are never removed."""
    feed = read_table(spark, base_dir, "customer_changes")
    run = InputRun(spark, out_root, "_consumed_feed", feed, ch.unique_changes(feed), CUSTOMER.commit)
    history = run.base("customer_versions", read_table(spark, base_dir, "customer_versions"))
    run.write("customer_versions", vs.merge_change_set(history, vs.scd2_change_set(run.rows, history, now)))
    return run.finish()


def landing_load_run(spark: SparkSession, base_dir: str, out_root: str) -> int:
    """One landing load: parse the first version of every selected path not
    loaded by an earlier run, append its rows to the staging table, write the
    quarantine report of rejected files and record the paths as loaded."""
    store = _store(spark, out_root)
    run = _next_run(store, "_loaded_paths")
    lines = ld.first_versions(read_table(spark, base_dir, "landing_lines"))
    seen = current(spark, out_root, "_loaded_paths", run)
    if seen is not None:
        lines = lines.join(seen, "file_path", "left_anti")
    staged = current(spark, out_root, "staged_customers", run)
    rows = ld.parse_customer_lines(lines)
    store.write("staged_customers", run, rows if staged is None else staged.unionByName(rows))
    store.write("rejected_files", run, ld.rejected_files(lines))
    paths = lines.select("file_path").distinct()
    store.write("_loaded_paths", run, paths if seen is None else seen.unionByName(paths))
    return run


def fact_load_run(spark: SparkSession, base_dir: str, out_root: str) -> int:
    """One fact load: validate purchases not loaded yet (redelivered ids are
    dropped, also across runs) and write the fact table with them added."""
    store = _store(spark, out_root)
    run = _next_run(store, "purchase_facts")
    loaded = current(spark, out_root, "purchase_facts")
    new = fx.validated_facts(read_table(spark, base_dir, "purchase_facts"))
    if loaded is not None:
        new = new.join(loaded.select("purchase_id"), "purchase_id", "left_anti")
        new = loaded.unionByName(new)
    store.write("purchase_facts", run, new)
    return run
