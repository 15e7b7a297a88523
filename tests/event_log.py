"""Capture Spark's event log for a block of code to inspect its shuffles and scans."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


class CapturedEvents(list):
    """Spark listener events captured while a block of code ran."""

    def _tasks(self) -> list[dict]:
        return [event for event in self if event["Event"] == "SparkListenerTaskEnd"]

    def largest_shuffle_read(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        read_metrics = (
            task["Task Metrics"]["Shuffle Read Metrics"] for task in self._tasks()
        )
        return max(metrics["Total Records Read"] for metrics in read_metrics)

    def shuffled_bytes(self) -> int:
        """Return the total shuffle bytes written across all tasks."""
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in self._tasks()
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)

    def scans_of(self, table: str) -> int:
        """Count the scans of an input or published table that returned rows."""
        updated_ids = {
            accumulator["ID"]
            for task in self._tasks()
            for accumulator in task["Task Info"]["Accumulables"]
        }
        nodes = [e["sparkPlanInfo"] for e in self if "sparkPlanInfo" in e]
        scan_metric_ids = set()
        for node in nodes:
            nodes += node["children"]
            location = node["metadata"].get("Location", "")
            if f"/{table}.parquet" in location or f"/{table}/" in location:
                row_metrics = [
                    m for m in node["metrics"] if m["name"] == "number of output rows"
                ]
                scan_metric_ids |= {metric["accumulatorId"] for metric in row_metrics}
        return len(scan_metric_ids & updated_ids)


@contextmanager
def recorded(spark: SparkSession) -> Iterator[CapturedEvents]:
    """Capture events while the block runs. The yielded list is populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = CapturedEvents()
    conf = context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "run",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield events
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, (Path(log_dir) / "run").read_text().splitlines())
