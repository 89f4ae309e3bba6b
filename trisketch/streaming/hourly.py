"""Hourly event-time reports that stay correct under arbitrarily late data.

A watermark would drop rows depending on read order, so these jobs persist a histogram per hour instead.
After each micro-batch they recompute only the report periods affected by its hours. All tables are partitioned
by day, so a micro-batch reads the histograms and rewrites the ``report`` for the relevant days only.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.clock import hour_number, hour_start, explode_hour_offsets
from trisketch.operators.frequency.histogram import item_frequencies, merge_frequencies
from trisketch.operators.frequency.sketch import SketchSpec
from trisketch.operators.frequency.windows import (
    SkewRule,
    hourly_moments,
    skew_alerts,
    sliding_top_items,
)
from trisketch.sources.running_tables import MergeOnReadTable, overwrite_periods
from trisketch.sources.table_store import Transaction, TableLayout, Snapshot, TableStore
from trisketch.streaming.runner import AVAILABLE_NOW, TriggerPolicy, run_stream
from trisketch.validation import require_positive
from trisketch.workspace import store

_HISTOGRAM_LAYOUT = TableLayout({"day": "floor(hour / 24)"}, ["hour"])


def follow_hourly_moments(
    items: DataFrame,
    spec: SketchSpec,
    grace_minutes: int,
    path: str,
    keys: Sequence[str] = (),
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> Snapshot:
    """Report the exact and sketch-estimated second moment for each hour.

    A row received more than ``grace_minutes`` after the end of its hour is late. Late rows are counted
    separately and copied to the ``late_rows`` table.
    """
    report = _HourlyReport(lambda freqs: hourly_moments(freqs, spec, keys), keys)
    late_rows_table = MergeOnReadTable(
        "late_rows", layout=_build_daily_layout("received_at")
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        late_rows_table.add(txn, batch_df.filter("late").select(*items.columns))
        report.update(item_frequencies(batch_df, [*keys, "hour", "late"]), txn)

    settings = {
        "sketch": spec.as_settings(),
        "grace_minutes": grace_minutes,
        "keys": keys,
    }
    stream = _with_hour(items).withColumn(
        "late", F.col("received_at") > hour_start("hour", 60 + grace_minutes)
    )
    return run_stream(
        stream, TableStore(items.sparkSession, path, settings), process_batch, trigger
    )


def follow_sliding_top_items(
    items: DataFrame,
    window_hours: int,
    k: int,
    path: str,
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> Snapshot:
    """Report the top ``k`` items in sliding windows of ``window_hours``, with one window starting on each hour."""
    require_positive(window_hours=window_hours, k=k)
    report = _HourlyReport(
        lambda freqs: sliding_top_items(freqs, window_hours, k),
        period="window_start",
        reads=range(window_hours),
    )
    return report.follow(
        items,
        TableStore(items.sparkSession, path, {"window_hours": window_hours, "k": k}),
        trigger,
    )


def follow_skew_alerts(
    items: DataFrame,
    rule: SkewRule,
    path: str,
    keys: Sequence[str] = (),
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> Snapshot:
    """Report the hours in which a single item dominates a stream. Late rows can raise, update or retract an alert."""
    report = _HourlyReport(
        lambda freqs: skew_alerts(freqs, rule, keys),
        keys,
        reads=range(-rule.baseline_hours, 1),
    )
    return report.follow(
        items,
        TableStore(items.sparkSession, path, {"rule": asdict(rule), "keys": keys}),
        trigger,
    )


@dataclass(frozen=True)
class _HourlyReport:
    """A report computed from hourly histograms. ``reads`` holds the hour offsets that each ``period`` depends on."""

    compute: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()
    period: str = "hour_start"
    reads: range = range(1)

    def follow(
        self, items: DataFrame, state_store: TableStore, trigger: TriggerPolicy
    ) -> Snapshot:
        hour_keys = [*self.keys, "hour"]

        def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
            self.update(item_frequencies(batch_df, hour_keys), txn)

        return run_stream(
            _with_hour(items).select(*hour_keys, "item"),
            state_store,
            process_batch,
            trigger,
        )

    def update(self, freqs: DataFrame, txn: Transaction) -> None:
        """Persist a micro-batch's histograms and recompute the affected report periods."""
        group_keys = freqs.drop("item", "freq").columns
        layout = _build_daily_layout(self.period)
        histograms = MergeOnReadTable(
            "histograms",
            lambda df: merge_frequencies(df, keys=group_keys),
            _HISTOGRAM_LAYOUT,
        )
        new_freqs = histograms.add(txn, freqs)
        if not txn.has_table("report"):
            txn.replace("report", self.compute(new_freqs), layout)
            return
        hour_keys = [*self.keys, "hour"]
        stale_hours = store(
            self._shift(
                new_freqs.select(*hour_keys).distinct(),
                range(-self.reads[-1], 1 - self.reads[0]),
            )
        )
        input_hours = store(
            self._shift(stale_hours.rows, self.reads),
            since="min(hour)",
            until="max(hour)",
        )
        # Literal bounds are pushed down to the scan, which then also skips row groups and pages of a day's other hours.
        in_bounds = F.col("hour").between(
            *(input_hours.figures[bound] or 0 for bound in ("since", "until"))
        )
        input_freqs = txn.read(
            histograms.name,
            in_bounds,
            _HISTOGRAM_LAYOUT.partitions_of(input_hours.rows),
        )
        stale_periods = replace(
            stale_hours,
            rows=stale_hours.rows.select(
                *self.keys, hour_start("hour").alias(self.period)
            ),
        )
        recomputed = self.compute(
            input_freqs.join(input_hours.for_join(), hour_keys, "left_semi")
        )
        updates = recomputed.join(
            stale_periods.for_join(), stale_periods.rows.columns, "left_semi"
        ).select(*recomputed.columns)
        overwrite_periods(txn, "report", layout, stale_periods, updates)

    def _shift(self, hours: DataFrame, offsets: range) -> DataFrame:
        return hours.select(
            *self.keys, explode_hour_offsets("hour", offsets).alias("hour")
        ).distinct()


def _with_hour(items: DataFrame) -> DataFrame:
    return items.dropna(subset=["item", "emitted_at"]).withColumn(
        "hour", hour_number("emitted_at")
    )


def _build_daily_layout(timestamp_column: str) -> TableLayout:
    return TableLayout(
        {"day": f"unix_date(date({timestamp_column}))"}, [timestamp_column]
    )
