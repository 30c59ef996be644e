"""Track the read position of each topic partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.ledger import compute_offset_ranges
from wordtide.schemas import LONG, MESSAGE_KEY, STRING, build_schema
from wordtide.sinks.ledger import Ledger
from wordtide.sinks.versioned import UpsertTable
from wordtide.streaming.base import StreamJob, cached, with_batch_time

READ_POSITIONS_SCHEMA = build_schema(
    topic=STRING, partition_id=LONG, first_offset=LONG, next_offset=LONG, n_rows=LONG
)


class OffsetCommitter(StreamJob):
    """Appends each batch's offset ranges to ``ledger`` and upserts them into ``positions``, which never rewind."""

    columns = MESSAGE_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        aggs = {
            "first_offset": F.min("first_offset"),
            "next_offset": F.max("next_offset"),
            "n_rows": F.sum("n_rows"),
        }
        self.ledger = Ledger(spark, self.table_path("ledger"))
        self.positions = UpsertTable(
            spark, self.table_path("positions"), READ_POSITIONS_SCHEMA, aggs
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return with_batch_time(source)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(compute_offset_ranges(batch, by=["batch_ts"])) as ranges:
            self.ledger.commit(batch_id, ranges.repartition(1))
            updates_df = ranges.withColumnsRenamed(
                {"from_offset": "first_offset", "until_offset": "next_offset"}
            )
            self.positions.upsert(updates_df, batch_id)
