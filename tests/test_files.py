"""Tests for review files, raw records and keyed tables. All malformed records are synthetic."""

import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.support import rows
from tonemill.errors import MissingColumnError
from tonemill.operators.cleaning import REVIEW_COLUMNS, clean_reviews
from tonemill.plans.ingestion import RecordStore
from tonemill.runtime import create_small_dataframe
from tonemill.sources.keyed_table import KeyedTable
from tonemill.sources.tables import RAW_RECORDS_SCHEMA


def test_clean_reviews_renames_positional_columns_and_reports_missing_columns(spark):
    raw_df = create_small_dataframe(
        spark, [(2, 123, None)], "_c0 int, _c1 int, _c2 string"
    )
    assert rows(clean_reviews(raw_df), *REVIEW_COLUMNS, "n_filled") == [
        ("2", "123", "", 1)
    ]
    with pytest.raises(MissingColumnError, match="column title"):
        clean_reviews(raw_df.drop("_c1"))


def test_reingestion_adds_only_new_records(spark, tmp_path):
    records = [(1, "a.csv", "1,bad,awful")] * 2 + [
        (2, "a.csv", "x,y,z"),
        (3, "a.csv", None),
    ]
    store = RecordStore(spark, str(tmp_path))
    for batch in (records, records, [*records, (4, "b.csv", "2,,good")]):
        store.add(create_small_dataframe(spark, batch, RAW_RECORDS_SCHEMA), "csv")
    assert rows(store.reviews()) == [(1, 1, "bad", "awful"), (4, 2, "", "good")]
    assert rows(store.quarantine()) == [
        (2, "a.csv", "x,y,z", "bad_label"),
        (3, "a.csv", None, "malformed"),
    ]


class TestKeyedTable:
    SCHEMA = "key int, value string"

    @pytest.fixture
    def keyed(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path / "table"), self.SCHEMA, ["key"], max_changes=2
        )

    def test_upsert_keeps_latest_row_per_key_across_snapshots(
        self, spark, keyed, tmp_path
    ):
        assert rows(keyed.read()) == []
        for n in range(5):
            changes = [(n % 3, str(n)), (None, None if n else "0")]
            keyed.upsert(create_small_dataframe(spark, changes, self.SCHEMA))
        assert rows(keyed.read()) == [(None, None), (0, "3"), (1, "4"), (2, "2")]
        assert list(tmp_path.glob("table/*/kind=snapshot"))

    def test_upsert_is_idempotent(self, spark, keyed):
        for version in (0, 1, 1, 2, 2):
            keyed.upsert(
                create_small_dataframe(
                    spark, [(version % 2, str(version))], self.SCHEMA
                )
            )
        assert rows(keyed.read()) == [(0, "2"), (1, "1")]

    def test_writer_expires_only_its_own_old_parts(self, spark, keyed, tmp_path):
        other_writer = KeyedTable(spark, str(tmp_path / "table"), self.SCHEMA, ["key"])
        for n, table in enumerate([other_writer, *[keyed] * 4]):
            table.replace(create_small_dataframe(spark, [(n, "")], self.SCHEMA))
        assert sorted(path.name[-1] for path in (tmp_path / "table").iterdir()) == [
            "0",
            "3",
            "4",
        ]

    def test_failed_write_leaves_table_unchanged(self, spark, keyed):
        keyed.replace(
            create_small_dataframe(spark, [(1, "old")], self.SCHEMA), note="first"
        )
        failing_df = keyed.read().withColumn(
            "value", raise_error("disk full").cast("string")
        )
        with pytest.raises(Exception, match="disk full"):
            keyed.replace(failing_df, note="second")
        assert (rows(keyed.read()), keyed.note()) == ([(1, "old")], "first")
