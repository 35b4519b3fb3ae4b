"""Ingestion of raw CSV and JSON records into a review table, quarantining invalid records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tonemill.errors import UsageError
from tonemill.operators.copies import deduplicate_by_key
from tonemill.operators.records import OK, parse_records
from tonemill.runtime import write_and_reload
from tonemill.sources.files import STREAM_METADATA_DIR, SharedPath

REVIEWS = "reviews"
QUARANTINE = "quarantine"

_SCHEMA = (
    "record_id bigint, file_name string, raw_text string, status string, label int,"
    " label_text string, title string, review string, table string"
)


def route_records(
    records: DataFrame, record_format: str, loaded: DataFrame | None = None
) -> DataFrame:
    """Parse each distinct record not already in ``loaded`` and assign its target table.

    Only quarantined records keep their raw text. Deduplication runs first to avoid join skew.
    """
    deduplicated = deduplicate_by_key(
        records.select("record_id", "file_name", "raw_text"), "record_id"
    )
    if loaded is not None:
        deduplicated = deduplicated.join(
            loaded.select("record_id"), "record_id", "left_anti"
        )
    is_valid = col("status") == OK
    return parse_records(deduplicated, record_format).withColumns(
        {
            "raw_text": when(~is_valid, col("raw_text")),
            "table": when(is_valid, REVIEWS).otherwise(QUARANTINE),
        }
    )


@dataclass(frozen=True)
class RecordStore:
    """A review table and its quarantine, as records/table=reviews and records/table=quarantine.

    One write fills both, so records are parsed once and the two never get out of step.
    """

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder}/records"

    def add(self, records: DataFrame, record_format: str) -> None:
        """Append records that are not already stored. This operation is idempotent."""
        if SharedPath(self.spark, f"{self.path}/{STREAM_METADATA_DIR}").exists():
            raise UsageError(
                f"a stream writes {self.path}; put the records into its inbox instead"
            )
        SharedPath(self.spark, self.path).make_folder()
        new_records = route_records(records, record_format, loaded=self.records())
        new_records.write.parquet(self.path, "append", partitionBy="table")

    def replace(self, records: DataFrame, record_format: str) -> None:
        """Overwrite the store with the given records."""
        write_and_reload(
            route_records(records, record_format), self.path, partition_by=["table"]
        )

    def records(self) -> DataFrame:
        """Read all rows from both tables."""
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def reviews(self) -> DataFrame:
        """Return the valid records as reviews."""
        valid_df = self.records().where(col("table") == REVIEWS)
        return valid_df.select(
            col("record_id").alias("review_id"), "label", "title", "review"
        )

    def quarantine(self) -> DataFrame:
        """Return the raw quarantined records, with the rejection reason in status."""
        rejected_df = self.records().where(col("table") == QUARANTINE)
        return rejected_df.select("record_id", "file_name", "raw_text", "status")
