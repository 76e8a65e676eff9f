"""Collect input, shuffle and output metrics from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

UNUSED_EVENTS = [
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@dataclass
class WorkloadMetrics:
    read_by_stage: Counter = field(default_factory=Counter)
    shuffled: int = 0
    written: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0

    def passes_over(self, row_count: int) -> int:
        """Count full scans of a table with `row_count` rows, assuming all other tables are much smaller."""
        return sum(
            records_read // row_count for records_read in self.read_by_stage.values()
        )


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Aggregate metrics for tasks run inside the `with` block. The metrics are populated only after it exits."""
    log_dir = spark.sparkContext.getConf().get("spark.eventLog.dir")
    (log_path,) = Path(unquote(urlsplit(log_dir).path)).glob("*.inprogress")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    totals = WorkloadMetrics()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield totals
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as file:
        file.seek(start_offset)
        for event in (
            json.loads(line)
            for line in file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ):
            if metrics := event.get("Task Metrics"):
                totals.read_by_stage[event["Stage ID"]] += metrics["Input Metrics"][
                    "Records Read"
                ]
                totals.shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals.written += metrics["Output Metrics"]["Records Written"]
                totals.shuffled_bytes += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals.written_bytes += metrics["Output Metrics"]["Bytes Written"]
