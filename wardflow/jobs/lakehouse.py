"""Orchestration of all layers under one root directory, as a one-off run or continuously."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardflow.jobs.gold import run_gold
from wardflow.jobs.serving import Serving
from wardflow.jobs.silver import backfill_silver
from wardflow.sources.layers import gold_store
from wardflow.sources.runs import WriteListener
from wardflow.streaming.ingest import start_bronze, start_silver
from wardflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, TriggerConfig


@dataclass(frozen=True)
class Lakehouse:
    """A pipeline's broker source, root path for layers and checkpoints, and serving database."""

    spark: SparkSession
    source_format: str
    source_options: Mapping[str, str]
    root: str
    database: str

    @property
    def serving(self) -> Serving:
        return Serving(
            self.spark, self.database, gold_store(self.spark, self.path("gold"))
        )

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def run_once(self, run_time: datetime | None = None) -> Serving:
        """Ingest available broker messages, clean all of bronze, load gold and publish the views.

        Silver is backfilled, so no events are dropped as late. Reruns do not duplicate events.
        """
        self._start_bronze(AVAILABLE_NOW_TRIGGER).awaitTermination()
        backfill_silver(self.spark, self.path("bronze"), self.path("silver"))
        self.run_gold(run_time)
        return self._publish()

    @contextmanager
    def live(self, trigger: TriggerConfig) -> Iterator["LiveLakehouse"]:
        """Start the bronze and silver streams and publish the views; stop the streams on exit."""
        with ExitStack() as stack:
            bronze_query = self._start_bronze(trigger)
            stack.callback(bronze_query.stop)
            silver_query = start_silver(
                self.spark,
                self.path("bronze"),
                self.path("silver"),
                self.path("checkpoints/silver"),
                pace=trigger,
            )
            stack.callback(silver_query.stop)
            self._publish()
            yield LiveLakehouse(self, (bronze_query, silver_query))

    def run_gold(
        self, run_time: datetime | None = None, after_write: WriteListener | None = None
    ) -> bool:
        silver_path = self.path("silver")
        gold_root = self.path("gold")
        return run_gold(
            self.spark, silver_path, gold_root, run_time, after_write=after_write
        )

    def _start_bronze(self, trigger: TriggerConfig) -> StreamingQuery:
        return start_bronze(
            self.spark,
            self.source_format,
            self.source_options,
            self.path("bronze"),
            self.path("checkpoints/bronze"),
            pace=trigger,
        )

    def _publish(self) -> Serving:
        return self.serving.publish(self.path("catalog"))


@dataclass(frozen=True)
class LiveLakehouse:
    """A lakehouse and its active streaming queries, ordered from upstream to downstream."""

    lakehouse: Lakehouse
    streams: tuple[StreamingQuery, ...]

    def catch_up(self) -> None:
        """Block until all available broker messages have been processed through silver."""
        for stream in self.streams:
            stream.processAllAvailable()

    def refresh(
        self, run_time: datetime | None = None, after_write: WriteListener | None = None
    ) -> Serving:
        """Load gold while the streams run, then refresh the views, which stay readable throughout.

        Raises the exception of any failed stream, so dashboards do not silently go stale.
        """
        for stream in self.streams:
            if error := stream.exception():
                raise error
        self.lakehouse.run_gold(run_time, after_write)
        serving = self.lakehouse.serving
        serving.refresh()
        return serving
