"""Streaming jobs give the batch answer whatever the order of arrival, and across stops."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS, RETAIL
from feedwarden.queries import inputs, streams
from feedwarden.streaming import jobs
from feedwarden.streaming.arrivals import read_file_stream
from feedwarden.streaming.upserts import UpsertTable, keep_latest_by_key
from tests.compare import assert_same_rows, run_sql
from tests.faults import crash_before_commit
from tests.samples import loan, make_raw_df, make_raw_table, collect_tuples, typed

# Per job: the table that arrives, the job's further arguments, and SQL for its final result.
CASES = {
    jobs.Router: (
        "retail_current",
        lambda *_: [RETAIL],
        streams.STREAM_ROUTE_RETAIL_SQL,
    ),
    jobs.DailyGate: (
        "retail_current",
        lambda *_: [RETAIL, inputs.LIMITS, {"no_customer": F.isnull("customer_id")}],
        f"SELECT * RENAME (invoice_day AS day, line_count AS row_count) FROM ({streams.STREAM_DAILY_GATE_SQL})",
    ),
    jobs.RepeatedKeys: (
        "retail_current",
        lambda *_: [RETAIL],
        streams.STREAM_REPEATED_KEYS_SQL,
    ),
    jobs.ChangeAlerts: (
        "loans_current",
        lambda spark, folder: [LOANS, inputs.typed(spark, folder, "loans", "previous")],
        streams.STREAM_CHANGE_ALERTS_SQL,
    ),
    jobs.LatestState: (
        "loan_history",
        lambda *_: [LOANS],
        streams.STREAM_LATEST_LOAN_STATE_SQL,
    ),
    jobs.DeliveryIntake: (
        "feed_files",
        lambda spark, folder: [inputs.table(spark, folder, "feed_manifest")],
        streams.STREAM_DELIVERY_INTAKE_SQL,
    ),
}


@pytest.mark.parametrize("job_type", CASES, ids=lambda job_type: job_type.__name__)
def test_shuffled_arrivals_and_a_batch_that_comes_twice_change_nothing(
    spark, odd_folder, tmp_path, job_type
):
    name, arguments, sql = CASES[job_type]
    table = pq.read_table(f"{odd_folder}/{name}.parquet")
    schema = inputs.table(spark, odd_folder, name).schema
    order = random.Random(3).sample(range(len(table)), len(table))
    (tmp_path / "inbox").mkdir()

    def restart_after_arrival(part):
        pq.write_table(table.take(order[part::3]), tmp_path / f"inbox/{part}.parquet")
        job = job_type(spark, f"{tmp_path}/job", *arguments(spark, odd_folder))
        if isinstance(job, jobs.UpsertJob):
            job.table.max_parts = 2
        return job.catch_up(
            read_file_stream(spark, f"{tmp_path}/inbox", schema, batch_bytes=1)
        )

    restart_after_arrival(0)
    # As after a stop between storing the first batch and Spark's noting that it is done.
    for note in Path(tmp_path, "job/checkpoint/commits").iterdir():
        note.unlink()
    restart_after_arrival(1)
    columns, expected = run_sql(sql, odd_folder)
    assert_same_rows(
        restart_after_arrival(2).select(*dict(columns)).collect(), expected
    )


def test_an_alert_is_raised_survives_a_stop_and_is_withdrawn_by_a_second_row(
    spark, tmp_path
):
    job = jobs.ChangeAlerts(
        spark,
        f"{tmp_path}/job",
        LOANS,
        typed(spark, [loan(loan_status="PIF", term_months="60")]),
    )
    (tmp_path / "inbox").mkdir()
    stream = read_file_stream(
        spark, f"{tmp_path}/inbox", make_raw_df(spark, [loan()]).schema
    )
    pq.write_table(make_raw_table([loan(row_id=7)]), tmp_path / "inbox/first.parquet")
    alert = [(1, 7, "loan_status,term_months", True)]
    assert collect_tuples(job.catch_up(stream)) == alert

    pq.write_table(make_raw_table([loan(row_id=8)]), tmp_path / "inbox/second.parquet")
    with crash_before_commit(), pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    assert collect_tuples(job.result()) == alert
    assert collect_tuples(job.catch_up(stream)) == []


def test_an_upsert_table_stores_a_batch_once_and_compacts_its_parts(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), keep_latest_by_key("id"), max_parts=3)
    for batch_id in (0, 1, 1, 2, 3, 4, 0):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("value", F.lit(-batch_id)),
            batch_id,
        )
    assert collect_tuples(table.rows()) == [
        (0, 0),
        (1, -1),
        (2, -2),
        (3, -3),
        (4, -4),
        (5, -4),
    ]
    assert table.current().note["parts"] == ["v000004", "v000005"]


def test_compaction_removes_only_what_the_same_run_wrote(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), keep_latest_by_key("id")).upsert(
        spark.range(1), 0
    )
    table = UpsertTable(spark, str(tmp_path), keep_latest_by_key("id"), max_parts=1)
    for batch_id in (1, 2, 3):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000001",
        "v000003",
        "v000004",
    ]
    assert table.rows().count() == 4


@pytest.mark.parametrize(
    "chosen",
    [None, jobs.STATE_SETTINGS[jobs.STATE_STORE].replace("RocksDB", "HDFSBacked")],
)
def test_state_is_on_disk_by_default_and_a_batch_reads_only_its_own_rows(
    spark, tmp_path, configure, chosen
):
    configure({jobs.STATE_STORE: chosen} if chosen else {})
    book = [loan(row_id=number, jobs_supported=str(number)) for number in range(50)]
    job = jobs.ChangeAlerts(spark, f"{tmp_path}/job", LOANS, typed(spark, book))
    (tmp_path / "inbox").mkdir()
    for part in range(2):
        pq.write_table(
            make_raw_table(book[part : part + 1]), tmp_path / f"inbox/{part}.parquet"
        )
    query = job.start(
        read_file_stream(
            spark, f"{tmp_path}/inbox", make_raw_df(spark, book).schema, batch_bytes=1
        )
    )
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [51, 1]
    assert (
        "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    ) == (chosen is None)
    assert spark.conf.get(jobs.STATE_STORE, None) == chosen
