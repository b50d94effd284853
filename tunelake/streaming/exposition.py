"""Live gauges in the Prometheus text exposition format, for a textfile collector or Pushgateway."""

from __future__ import annotations

from pyspark.sql.functions import col

from tunelake.operators.ranking import last_row
from tunelake.sources.lakehouse import Lakehouse
from tunelake.streaming.kpis import gauge_table
from tunelake.streaming.progress import progress_table

# Metric names queried by dashboards. The listening gauge names match their column names.
LISTENING_GAUGES = (
    "total_listeners",
    "paid_users_ratio",
    "avg_song_duration_seconds",
    "total_song",
)
STREAM_GAUGES = {
    "spark_consumer_lag": "offsets_behind",
    "spark_consume_rate_per_minute": "messages_per_minute",
}


def render_gauges(lake: Lakehouse, window_kind: str = "newest") -> str:
    """Render the listening gauges for `window_kind`, and the lag and throughput of each stream's latest batch."""
    gauge_rows = gauge_table(lake).read(col("kind") == window_kind).collect()
    progress = progress_table(lake)
    recent_progress_df = progress.read_partitions(progress.partitions()[-1:])
    latest_batches = sorted(
        last_row(recent_progress_df, ["query_name"], ["started_at"]).collect()
    )

    lines = []
    for name in LISTENING_GAUGES:
        lines += [
            f"# TYPE {name} gauge",
            *(f"{name} {row[name]}" for row in gauge_rows),
        ]
    for name, column in STREAM_GAUGES.items():
        batches_with_metric = (
            batch for batch in latest_batches if batch[column] is not None
        )
        lines += [
            f"# TYPE {name} gauge",
            *(
                f'{name}{{query="{batch.query_name}"}} {batch[column]}'
                for batch in batches_with_metric
            ),
        ]
    return "\n".join(lines) + "\n"
