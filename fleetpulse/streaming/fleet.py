"""The whole tracker as one live service: from landed ping files to the position feed.

Four streaming queries run at the same time, each fed by the one before:

* ``publish``   ping files -> JSON messages (``published/messages``), rejected lines to ``published/rejects``;
* ``rekey``     new messages -> the keyed log (``keyed/keyed-log``): one changelog record per
  message, each bus in one partition in arrival order;
* ``serve``     the keyed log -> the serving table (``table/serving``);
* ``feed``      every few seconds, changed or not: the serving table -> the position feed (``feed``).

Between the stages lie files, so every stage can stop and resume on its own.
A stage that repeats a batch writes the same messages with the same keys and
offsets; the next one drops repeated keys, and the table ignores offsets that
it has applied. The feed is therefore the same however the stages are stopped,
restarted or cut into batches.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.serving import position_feed
from fleetpulse.sinks import versioned
from fleetpulse.streaming import services, sources

STAGES = ("publish", "rekey", "serve", "feed")
# How often an idle stage looks for new files. Each look lists the folder that the stage reads.
EVERY_SECOND = {"processingTime": "1 second"}


class FleetService:
    """The four stages over one landing folder, with all their tables and checkpoints under ``root``.

    ``landing`` receives ping files as numbered lines (see ``sources.ping_line_stream``), or as
    raw CSV with ``csv=True``. ``initial_table`` is the serving table to start from.
    """

    def __init__(self, spark: SparkSession, landing: str, initial_table: DataFrame, root: str, csv: bool = False, seconds: int = 5):
        self.spark, self.landing, self.initial_table, self.root = spark, landing, initial_table, root.rstrip("/")
        self.csv, self.seconds = csv, seconds
        self.queries: dict[str, StreamingQuery] = {}

    def _folder(self, name: str) -> str:
        return versioned.make_folder(self.spark, f"{self.root}/{name}")

    def _started(self, stage: str, trigger: dict) -> StreamingQuery:
        checkpoint = f"{self.root}/checkpoints/{stage}"
        if stage == "publish":
            stream = (sources.ping_file_stream if self.csv else sources.ping_line_stream)(self.spark, self.landing)
            publish = services.csv_publish_batches if self.csv else services.publish_batches
            return services.start(stream, publish(f"{self.root}/published"), checkpoint, trigger)
        if stage == "rekey":
            stream = sources.message_log_stream(self.spark, self._folder("published/messages"))
            return services.message_service(stream, services.rekey_batches(f"{self.root}/keyed"), checkpoint, trigger)
        if stage == "serve":
            stream = sources.keyed_log_stream(self.spark, self._folder("keyed/keyed-log"), None)
            return services.start(stream, services.changelog_serving_batches(f"{self.root}/table", self.initial_table), checkpoint, trigger)
        feed: dict[str, Callable[[DataFrame], DataFrame]] = {"feed": position_feed}
        return services.refresh_ticker(self.spark, f"{self.root}/table/serving", feed, self.root, checkpoint, self.seconds, self.initial_table)

    def start(self, *stages: str, trigger: dict | None = None) -> None:
        """Start or resume the given stages (default: all), each from its own checkpoint."""
        for stage in stages or STAGES:
            self.queries[stage] = self._started(stage, trigger or EVERY_SECOND)

    def stop(self, *stages: str) -> None:
        """Stop the given stages (default: all that run)."""
        for stage in stages or tuple(self.queries):
            self.queries.pop(stage).stop()

    def check(self) -> None:
        """Raise the error of a stage that has failed, after stopping the others."""
        for stage, query in self.queries.items():
            if not query.isActive:
                error = query.exception()
                self.stop()
                raise RuntimeError(f"the {stage} stage has stopped: {error}")

    def drain(self) -> None:
        """Wait until everything that has landed has reached the feed."""
        for stage in STAGES[:-1]:
            self.queries[stage].processAllAvailable()
        services.await_refresh(self.queries["feed"])

    def run(self) -> None:
        """Run all stages until one fails."""
        self.start(trigger=services.EVERY_FIVE_SECONDS)
        while True:
            self.check()
            time.sleep(1)

    def feed(self) -> DataFrame:
        """The newest position feed: ``busID, long, lat`` for every bus on the map."""
        return versioned.read_version(self.spark, f"{self.root}/feed", schema="busID string, long double, lat double")
