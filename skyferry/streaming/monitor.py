"""Streaming jobs that monitor a running migration."""

from pyspark.sql import DataFrame, SparkSession

from skyferry.catalogs import Catalogs
from skyferry.functions.sql import join_with_commas
from skyferry.functions.times import VALID_YEAR
from skyferry.operators.columns import add_source_prefix
from skyferry.operators.lookup import (
    Lookup,
    join_lookup,
    key_range_exprs,
    prefilter_by_key_hash,
    filter_by_lookup_keys,
    filter_by_key_ranges,
)
from skyferry.operators.normalize import add_time_columns
from skyferry.operators.relational import aggregate, shuffle_join, sum_by_key, union_all
from skyferry.schemas import FACT_KEY, LINE_SCHEMA, PLACE_KEY, RUN_KEY
from skyferry.settings import rows_per_task
from skyferry.sources.load_files import LoadFiles
from skyferry.sources.scratch import materialize
from skyferry.sources.store import build_run_lookup
from skyferry.sources.table import WriteTransaction, Table
from skyferry.streaming.job import StreamJob, append_delta, merge_into


def _time_bucket_expr(time_col: str, interval: str) -> str:
    """Return SQL for the index of the fixed-width time bucket containing a timestamp, counted from year 1."""
    return f"(({time_col} - TIMESTAMP_NTZ '0001-01-01') DIV {interval})"


def _read_rows_for_runs(table: Table, runs: Lookup) -> DataFrame:
    return filter_by_lookup_keys(table.read(runs.measures["years"]), runs, RUN_KEY)


class LoadProgress(StreamJob):
    """Track the count and valid-time range of stored facts per provider in hourly tumbling windows."""

    keeps_state = True

    KEY = {"dataprovider": "string", "window_start": "timestamp_ntz"}
    SCHEMA = {
        **KEY,
        "fact_count": "bigint",
        "first_valid": "timestamp_ntz",
        "last_valid": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = self.table(
            "hours", self.SCHEMA, "year(window_start) * 100 + month(window_start)"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return aggregate(
            stream_df,
            ["dataprovider", "window(stored_at, '1 hour')"],
            "count(*) AS fact_count",
            "min(valid_from) AS first_valid",
            "max(valid_from) AS last_valid",
        ).selectExpr("* EXCEPT (window)", "window.start AS window_start")

    def apply(self, batch_df: DataFrame, txn: WriteTransaction) -> None:
        def get_latest_totals(hourly_df: DataFrame) -> DataFrame:
            return aggregate(
                hourly_df,
                self.KEY,
                "max(fact_count) AS fact_count",
                "min(first_valid) AS first_valid",
                "max(last_valid) AS last_valid",
            )

        merge_into(self.hours, batch_df, self.KEY, get_latest_totals, txn)

    def result(self) -> DataFrame:
        return self.hours.read()


class LoadSessions(StreamJob):
    """Sessionize loads per provider and place, ending a session after more than ``GAP`` of inactivity.

    State is kept in the table itself because Spark's session windows need a watermark to emit output, and a late
    row may merge two sessions that ended long ago. Rows in the same ``GAP``-wide time bucket always share a
    session, so they are pre-aggregated before the shuffle to avoid skew from high-volume places.
    """

    GAP = "INTERVAL 30 MINUTES"
    SCHEMA = {
        **PLACE_KEY,
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "fact_count": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 8):
        super().__init__(spark, folder)
        self.sessions = self.table(
            "sessions",
            self.SCHEMA,
            f"int(pmod(xxhash64({join_with_commas(PLACE_KEY)}), {buckets}))",
        )

    def apply(self, batch_df: DataFrame, txn: WriteTransaction) -> None:
        spans_df = aggregate(
            batch_df,
            [*PLACE_KEY, f"{_time_bucket_expr('stored_at', self.GAP)} AS stretch"],
            "min(stored_at) AS session_start",
            "max(stored_at) AS session_end",
            "count(*) AS fact_count",
        )
        merge_into(
            self.sessions, spans_df.drop("stretch"), PLACE_KEY, self._join_spans, txn
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _join_spans(self, spans_df: DataFrame) -> DataFrame:
        window_spec = (
            f"PARTITION BY {join_with_commas(PLACE_KEY)} ORDER BY session_start"
        )
        prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        sessionized_df = spans_df.selectExpr(
            "*", f"session_start > {prev_max_end} + {self.GAP} AS opens"
        ).selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS session")
        return aggregate(
            sessionized_df,
            [*PLACE_KEY, "session"],
            "min(session_start) AS session_start",
            "max(session_end) AS session_end",
            "sum(fact_count) AS fact_count",
        )


class RunCompleteness(StreamJob):
    """Track how much of each forecast run has reached the source.

    A *slot* is a (lead time, level) pair. A run is complete if no run in its table has more slots, so one row can
    change the status of every run in a table. Each batch therefore appends only its slots and the updated totals
    of its runs, and completeness is computed at read time.
    """

    RUN = {"table_name": "string", "reference_time": "timestamp_ntz"}
    SLOT = {**RUN, "prog": "int", "niva": "int"}
    SCHEMA = {**RUN, "row_count": "bigint", "slot_count": "bigint", "max_lead": "int"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.slots = self.table(
            "slots",
            {**self.SLOT, "row_count": "bigint"},
            "year(reference_time)",
            ["table_name"],
        )
        self.runs = self.table("runs", self.SCHEMA, cluster_by=["table_name"])

    def apply(self, batch_df: DataFrame, txn: WriteTransaction) -> None:
        timestamped_df = add_time_columns(add_source_prefix(batch_df)).where(
            "reference_time IS NOT NULL"
        )
        years_expr = "collect_set(year(reference_time)) AS years"
        batch_slots = Lookup.of(
            aggregate(timestamped_df, self.SLOT, "count(*) AS row_count"),
            years_expr,
            *key_range_exprs(self.RUN),
        )
        append_delta(
            self.slots, batch_slots.rows, lambda df: sum_by_key(self.SLOT, df), txn
        )
        affected_runs = batch_slots.select(*self.RUN).distinct()
        slots_df = sum_by_key(
            self.SLOT,
            filter_by_lookup_keys(
                self.slots.read(batch_slots.measures["years"]), affected_runs, self.RUN
            ),
        )
        agg_exprs = (
            "sum(row_count) AS row_count",
            "count(*) AS slot_count",
            "max(prog) AS max_lead",
        )
        append_delta(
            self.runs, aggregate(slots_df, self.RUN, *agg_exprs), self._latest, txn
        )

    def result(self) -> DataFrame:
        runs_df = self.runs.read()
        max_slots = Lookup.of(
            aggregate(runs_df, ["table_name"], "max(slot_count) AS most_slots")
        )
        return join_lookup(self._latest(runs_df), max_slots, ["table_name"]).selectExpr(
            *self.SCHEMA, "slot_count = most_slots AS complete"
        )

    def _latest(self, runs_df: DataFrame) -> DataFrame:
        """Return the latest totals for each run. Totals never decrease, so the maximum is the latest value."""
        return aggregate(
            runs_df,
            self.RUN,
            *(f"max({name}) AS {name}" for name in self.SCHEMA if name not in self.RUN),
        )


class LoadConfirmation(StreamJob):
    """Reconcile staged facts with store writes. Takes a stream of load lines and a stream of stored facts.

    A fact is confirmed if its key is written within ``DEADLINE`` after its file was written. Writes are aggregated
    to the first and last in each ``DEADLINE``-wide period: a confirmation window spans two periods, and matches if
    it contains the last write of the earlier or the first write of the later. This avoids a many-to-many join when
    a key repeats on both sides. All writes are retained for late-arriving files, but only those that could confirm
    a pending fact are compared.
    """

    DEADLINE = "INTERVAL 14 DAYS"
    STAGED = {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        **FACT_KEY,
        "copies": "bigint",
    }
    WRITES = {**FACT_KEY, "stored_at": "timestamp_ntz"}

    def __init__(self, spark: SparkSession, folder: str, catalogs: Catalogs):
        super().__init__(spark, folder)
        self.models = catalogs.models
        self.staged = self.table("staged", self.STAGED, VALID_YEAR, PLACE_KEY)
        self.writes = self.table("writes", self.WRITES, VALID_YEAR, PLACE_KEY)
        self.confirmed = self.table("confirmed", self.STAGED, VALID_YEAR, PLACE_KEY)

    def apply(self, batch_df: DataFrame, txn: WriteTransaction) -> None:
        staged_key = ["file_path", "modified_at", *FACT_KEY]
        staged_years = self.staged.written_partitions()
        files = LoadFiles.staged(
            batch_df.where("file_path IS NOT NULL").selectExpr(*LINE_SCHEMA),
            self.models,
        )
        self.staged.append(
            aggregate(files.facts(), staged_key, "count(*) AS copies"), txn
        )
        self.writes.append(batch_df.where("stored_at IS NOT NULL"), txn)

        # New facts supply their own run keys. Those of new writes are only needed to find previously staged facts.
        runs = build_run_lookup(
            union_all(
                self.staged.last_written(), self.writes.last_written_to(staged_years)
            )
        )
        pending_df = materialize(
            shuffle_join(
                _read_rows_for_runs(self.staged, runs),
                _read_rows_for_runs(self.confirmed, runs),
                staged_key,
                "anti",
            )
        )
        self.confirmed.append(
            self._met_deadline(pending_df, self._awaited_runs(pending_df)), txn
        )

    def result(self) -> DataFrame:
        """Return total and confirmed fact counts, and whether they match, for each valid load file with facts."""
        return sum_by_key(
            ["file_path"],
            self.staged.read().selectExpr("file_path", "copies AS fact_count"),
            self.confirmed.read().selectExpr("file_path", "copies AS confirmed_count"),
        ).selectExpr("*", "fact_count = confirmed_count AS ok")

    def _awaited_runs(self, pending_df: DataFrame) -> Lookup:
        """Return the runs with pending facts, each with a window from its earliest file to its latest deadline."""
        run_windows_df = aggregate(
            pending_df,
            [*RUN_KEY, f"{VALID_YEAR} AS year"],
            "min(modified_at) AS opens",
            f"max(modified_at) + {self.DEADLINE} AS closes",
            "count(*) AS run_size",
        )
        max_size_expr = "coalesce(max(run_size), 0) AS largest"
        return Lookup.of(
            run_windows_df,
            "collect_set(year) AS years",
            max_size_expr,
            *key_range_exprs(RUN_KEY),
        )

    def _timely_writes(self, runs: Lookup) -> DataFrame:
        """Return the writes to the pending runs that fall within each run's confirmation window."""
        writes_df = filter_by_key_ranges(
            self.writes.read(runs.measures["years"]), runs.measures, RUN_KEY
        )
        matched_df = join_lookup(
            writes_df.selectExpr("*", f"{VALID_YEAR} AS year"), runs, [*RUN_KEY, "year"]
        )
        return matched_df.where("stored_at BETWEEN opens AND closes").selectExpr(
            *self.WRITES
        )

    def _met_deadline(self, pending_df: DataFrame, runs: Lookup) -> DataFrame:
        periods_df = aggregate(
            self._timely_writes(runs),
            [*FACT_KEY, f"{_time_bucket_expr('stored_at', self.DEADLINE)} AS period"],
            "min(stored_at) AS first_write",
            "max(stored_at) AS last_write",
        )
        first_period = _time_bucket_expr("modified_at", self.DEADLINE)
        probe_df = pending_df.selectExpr(
            "*", f"explode(array({first_period}, {first_period} + 1)) AS period"
        )
        return (
            self._with_writes(probe_df, Lookup.of(periods_df), runs.measures["largest"])
            .where(
                f"last_write >= modified_at AND first_write <= modified_at + {self.DEADLINE}"
            )
            .selectExpr(*self.STAGED)
            .distinct()
        )

    def _with_writes(
        self, probe_df: DataFrame, periods: Lookup, max_run_size: int
    ) -> DataFrame:
        """Join on fact key and period. Before a shuffle, try to prune rows whose run has no write in their period."""
        join_key = [*FACT_KEY, "period"]
        run_period_key = [*RUN_KEY, "period"]
        if periods.fits_broadcast:
            return join_lookup(probe_df, periods, join_key)
        written_periods = Lookup.of(periods.rows.selectExpr(*run_period_key).distinct())
        if written_periods.hashes_fit_broadcast:
            probe_df = prefilter_by_key_hash(probe_df, written_periods, run_period_key)
        # A key has at most as many probe rows as its run has facts, so hot-key detection only pays off for large runs.
        if max_run_size > rows_per_task(self.spark):
            return join_lookup(probe_df, periods, join_key)
        return shuffle_join(probe_df, periods.rows, join_key)
