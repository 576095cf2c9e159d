"""Heartbeats that advance stream watermarks while feeds are idle.

A job that waits for later records before emitting a result would delay the day's final results
until the next morning. A heartbeat sent after market close flushes them.
"""

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime.files import HadoopFileSystem, create_file_stream_reader
from tickloom.schemas import build_schema


class Heartbeats:
    """A directory of heartbeats, each signaling that all records before its time have arrived."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark, folder)
        self._files.make_folder(folder)

    def announce(self, watermark: datetime) -> None:
        """Send a heartbeat. Streams must already have consumed all records before ``watermark``."""
        payload = json.dumps({"event_tm": watermark.isoformat()})
        self._files.write_text(f"{self.folder}/{uuid.uuid4().hex}.json", payload)

    def stream(self) -> DataFrame:
        """Return a stream of heartbeat timestamps in the ``event_tm`` column."""
        return (
            create_file_stream_reader(self.spark)
            .schema(build_schema("event_tm"))
            .json(self.folder)
        )
