"""Replay a stored table, whose files may mix arbitrary dates, through a job that expects date-ordered input."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import PING_SCHEMA
from wakeline.sources.days import chunk_days
from wakeline.streaming.job import FeedJob


def replay_by_day(pings: DataFrame, job: FeedJob) -> DataFrame:
    """Process all available input like `job.catch_up`, in `file_date` order with a bounded number of days per batch.

    Not needed for a live stream that already arrives in date order.
    """
    writer = _DailyFileWriter(job.spark, f"{job.folder}/replay")
    writer.run_available(pings)
    for days in chunk_days(job.spark, writer.files.days()):
        job.run_available(writer.files.stream(days))
    return job.latest()


class _DailyFileWriter(FeedJob):
    """Writes a stream to files partitioned by `file_date`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.files = self._appended("files", PING_SCHEMA, "file_date")

    def prepare(self, pings: DataFrame) -> DataFrame:
        return pings

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.files.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.files.read()
