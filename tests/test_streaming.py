"""Tests that streaming jobs converge to the batch result regardless of micro-batch boundaries or interruptions."""

import os
import random
import shutil
from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    HOUR,
    assert_tables_equal,
    at,
    killed_after_moves,
    make_ping,
    pings,
    get_executed_plan,
    ports,
    make_response,
    make_responses_df,
    collect_rows,
    run_sql,
    settings,
    stopped_at,
    make_weather_body,
)
from wakeline.config import CATCH_UP_DAYS, MAX_BATCH_BYTES
from wakeline.operators.port_calls import recompute_port_traffic
from wakeline.queries import streams
from wakeline.queries.definitions import get_definition_sql
from wakeline.schemas import PING_HEADER, PING_SCHEMA, WEATHER_RESPONSE_SCHEMA
from wakeline.sources import inputs
from wakeline.streaming.alerts import GoingDarkAlerts
from wakeline.streaming.daily_rules import PassageAlerts, SpeedAlerts
from wakeline.streaming.loitering import LoiteringAlerts
from wakeline.streaming.positions import BadWeatherPings
from wakeline.streaming.sessions import ReportingSessions

ON_TIME_FILTER = "file_date = make_timestamp(epoch_us(ts))::DATE"
END_OF_FEED = make_ping(None, file_date=DAY + timedelta(days=9))


class LandingZone:
    """A landing directory for test Parquet files and the streaming source that reads it."""

    def __init__(self, spark, folder, schema=PING_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.feed = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, table):
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def send(spark, landing):
    """Provide a helper that writes pings to the landing zone, runs a job and returns its result."""

    def write_and_run(job, *ping_rows):
        landing.deliver(pings(spark, ping_rows).toArrow())
        job.run_available(landing.feed)
        return job.result()

    return write_and_run


@pytest.mark.parametrize(
    "query, rule",
    [
        (streams.stream_speed_alerts, "speed_inconsistency"),
        (streams.stream_loitering, "loitering"),
        (streams.stream_port_passages, "port_approach_no_arrival"),
    ],
)
def test_query_resumes_from_partially_ingested_day(
    spark, data_dir, tmp_path, query, rule
):
    shutil.copyfile(f"{data_dir}/ports.parquet", tmp_path / "ports.parquet")
    landing_zone = LandingZone(spark, tmp_path / "ais_pings.parquet")
    pings_table = pq.read_table(f"{data_dir}/ais_pings.parquet")
    pings_table = pings_table.take(
        random.Random(1).sample(range(len(pings_table)), len(pings_table))
    ).sort_by("file_date")
    for batch in (
        pings_table[: len(pings_table) // 2],
        pings_table[len(pings_table) // 2 :],
    ):
        landing_zone.deliver(batch)
        alerts_df = query(spark, str(tmp_path), output=str(tmp_path / "job"))
    assert_tables_equal(
        alerts_df, run_sql(get_definition_sql(rule), data_dir, ON_TIME_FILTER)
    )
    assert (
        spark.read.parquet(str(tmp_path / "job" / "set_aside"))
        .where("file_date = date(ts)")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "query, job_type, sql, ping_filter",
    [
        (
            streams.stream_speed_alerts,
            SpeedAlerts,
            "speed_inconsistency",
            ON_TIME_FILTER,
        ),
    ],
)
def test_date_ordered_jobs_commit_backlog_incrementally(
    spark, tiny_dir, tmp_path, query, job_type, sql, ping_filter
):
    landing_zone = LandingZone(spark, tmp_path / "ais_pings.parquet")
    pings_table = pq.read_table(f"{tiny_dir}/ais_pings.parquet")
    is_early = pc.field("file_date") <= DAY
    for batch_filter in (~is_early, is_early):
        landing_zone.deliver(pings_table.filter(batch_filter))
    with settings(spark, {MAX_BATCH_BYTES.name: 1, CATCH_UP_DAYS.name: 2}):
        result_df = query(spark, str(tmp_path), output=str(tmp_path / "job"))
    assert_tables_equal(
        result_df, run_sql(get_definition_sql(sql), tiny_dir, ping_filter)
    )
    assert job_type(spark, str(tmp_path / "job")).batches_done() == 4


def test_out_of_order_backlog_is_processed_in_bounded_batches(
    spark, tiny_dir, tmp_path
):
    landing_zone = LandingZone(spark, tmp_path / "ais_pings.parquet")
    pings_table = pq.read_table(f"{tiny_dir}/ais_pings.parquet")
    for start in range(3):
        landing_zone.deliver(pings_table.take(list(range(start, len(pings_table), 3))))
    with settings(spark, {MAX_BATCH_BYTES.name: 1}):
        alerts_df = streams.stream_going_dark(
            spark, str(tmp_path), output=str(tmp_path / "job")
        )
    assert_tables_equal(
        alerts_df, run_sql(get_definition_sql("stream_going_dark"), tiny_dir)
    )
    assert GoingDarkAlerts(spark, str(tmp_path / "job")).batches_done() == 3


def test_gap_alert_is_opened_closed_and_retracted(spark, tmp_path, send):
    job = GoingDarkAlerts(spark, str(tmp_path / "job"))
    columns = ("mmsi", "ts", "gap_s", "alert_state")
    heartbeat_pings = [make_ping(hour * HOUR, mmsi=2) for hour in range(22, 28)]
    assert collect_rows(
        send(job, make_ping(22 * HOUR), *heartbeat_pings), *columns
    ) == [(1, at(22 * HOUR), 5 * HOUR, "open")]
    assert collect_rows(send(job, make_ping(26 * HOUR)), *columns) == [
        (1, at(22 * HOUR), 4 * HOUR, "closed")
    ]
    assert collect_rows(send(job, make_ping(23 * HOUR)), *columns) == [
        (1, at(23 * HOUR), 3 * HOUR, "closed")
    ]
    assert collect_rows(send(job, make_ping(None)), *columns) == [
        (1, at(23 * HOUR), 3 * HOUR, "closed")
    ]
    assert collect_rows(
        send(job, make_ping(25 * HOUR), make_ping(-30 * HOUR)), *columns
    ) == [(1, at(-30 * HOUR), 52 * HOUR, "closed")]


def test_speed_alerts_are_emitted_only_for_complete_days(spark, tmp_path, send):
    job = SpeedAlerts(spark, str(tmp_path / "job"))
    assert collect_rows(send(job, make_ping(0, 10.0), make_ping(86_000, 12.0))) == []
    assert collect_rows(
        send(job, make_ping(86_399, 14.0), make_ping(86_400, 16.0)), "ts", "end_ts"
    ) == [(at(86_000), at(86_399))]
    send(job, make_ping(5, 50.0, file_date=DAY + timedelta(days=1)))
    assert collect_rows(job.set_aside.read(), "lat") == [(50.0,)]
    assert collect_rows(send(job, END_OF_FEED), "ts") == [(at(86_000),), (at(86_399),)]
    assert collect_rows(send(job, make_ping(86_401, 60.0)), "ts") == [
        (at(86_000),),
        (at(86_399),),
    ]
    assert collect_rows(job.set_aside.read().where("ts IS NOT NULL"), "lat") == [
        (50.0,),
        (60.0,),
    ]


def test_open_day_preview_and_interrupted_close_have_no_side_effects(
    spark, tmp_path, send
):
    job = SpeedAlerts(spark, str(tmp_path / "job"))
    send(job, make_ping(0, 10.0), make_ping(10, 12.0))
    assert collect_rows(job.latest(), "ts", "end_ts") == [(at(0), at(10))]
    assert collect_rows(send(job, make_ping(5, 10.0))) == []
    with stopped_at("carried", after=True):
        send(job, END_OF_FEED)
    assert collect_rows(send(job), "ts", "end_ts") == [(at(5), at(10))]


def test_gap_alerts_are_recovered_after_crash_during_file_moves(spark, tmp_path, send):
    job = GoingDarkAlerts(spark, str(tmp_path / "job"))
    send(job, make_ping(0), make_ping(5 * HOUR))
    with killed_after_moves(2):
        send(job, make_ping(10 * HOUR))
    assert collect_rows(send(job), "ts", "alert_state") == [
        (at(0), "closed"),
        (at(5 * HOUR), "closed"),
    ]


def test_open_runs_persist_in_checkpoint_until_closed_by_ping_or_gap(
    spark, tmp_path, send
):
    def make_job():
        return LoiteringAlerts(spark, str(tmp_path / "job"), ports(spark))

    def make_idle_pings(mmsi, *hours):
        return [make_ping(hour * HOUR, mmsi=mmsi, sog=0.0) for hour in hours]

    send(
        make_job(),
        *make_idle_pings(1, 20, 22),
        *make_idle_pings(2, 19, 20, 21),
        *make_idle_pings(3, 21, 22, 23),
        *make_idle_pings(4, 21, 22, 23),
        *make_idle_pings(5, 23),
    )
    send(make_job(), *make_idle_pings(1, 21, 24))
    assert collect_rows(make_job().runs.open_runs(), "mmsi", "pings") == [
        (1, 3),
        (3, 3),
        (4, 3),
        (5, 1),
    ]
    assert collect_rows(make_job().alerts.read(), "mmsi", "pings") == [(2, 3)]

    with stopped_at("pieces", after=True):
        send(
            make_job(),
            make_ping(24 * HOUR, mmsi=3, sog=9.0),
            *make_idle_pings(3, 25),
            END_OF_FEED,
        )
    send(make_job())
    assert collect_rows(make_job().runs.open_runs()) == []
    assert collect_rows(make_job().alerts.read(), "mmsi", "pings") == [
        (1, 4),
        (2, 3),
        (3, 3),
        (4, 3),
    ]


def test_high_volume_vessel_is_preaggregated_before_state_update(
    spark, tmp_path, send, sliced
):
    job = LoiteringAlerts(spark, str(tmp_path / "job"), ports(spark))
    ping_rows = [
        make_ping(second, sog=9.0 if second == 9000 else 0.0)
        for second in range(0, 30 * HOUR, 20)
    ]
    assert collect_rows(send(job, *ping_rows, END_OF_FEED), "ts", "pings") == [
        (at(0), 450),
        (at(9020), len(ping_rows) - 451),
    ]
    assert 2 < job.pieces.read().count() < len(ping_rows) / 50


def test_runs_are_merged_without_pandas_udfs(spark, tmp_path, send):
    job = LoiteringAlerts(spark, str(tmp_path / "job"), ports(spark))
    send(
        job,
        *(
            make_ping(hour * HOUR, mmsi=mmsi, sog=0.0)
            for mmsi in range(50)
            for hour in (22, 23, 24)
        ),
    )
    assert collect_rows(job.latest(), "mmsi", "pings") == [
        (mmsi, 3) for mmsi in range(50)
    ]
    assert "Pandas" not in get_executed_plan(job.latest())
    assert (
        "Pandas"
        not in job.runs.prepare(job.pieces.stream())
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_run_spanning_three_files_emits_one_complete_alert(spark, tmp_path, send):
    job = LoiteringAlerts(spark, str(tmp_path / "job"), ports(spark))
    for day in range(3):
        result_df = send(
            job,
            *(
                make_ping(hour * HOUR, sog=0.0)
                for hour in range(23, 50)
                if hour // 24 == day
            ),
        )
    assert collect_rows(result_df, "ts", "pings") == [(at(23 * HOUR), 25)]
    assert collect_rows(send(job, END_OF_FEED), "ts", "end_ts", "pings") == [
        (at(23 * HOUR), at(49 * HOUR), 27)
    ]


def test_port_visit_spanning_two_files_is_evaluated_as_one_visit(spark, tmp_path, send):
    job = PassageAlerts(
        spark, str(tmp_path / "job"), ports(spark, (10.0, 20.0, "Small"))
    )
    outside = "outside"
    hourly_speeds_by_mmsi = {
        1: [outside, 9.0, None, outside],
        2: [outside, 0.0, 9.0, outside],
        3: [9.0, 9.0, 9.0, outside],
        4: [outside, 9.0, outside, outside],
        5: [outside, outside, 9.0, outside],
    }
    ping_rows = [
        (
            make_ping(hour * HOUR, 11.0, mmsi=mmsi)
            if speed == outside
            else make_ping(hour * HOUR, mmsi=mmsi, sog=speed)
        )
        for mmsi, speeds in hourly_speeds_by_mmsi.items()
        for hour, speed in enumerate(speeds, start=22)
    ]
    assert (
        collect_rows(
            send(job, *(ping for ping in ping_rows if ping["file_date"] == DAY))
        )
        == []
    )
    send(job, *(ping for ping in ping_rows if ping["file_date"] > DAY))
    alerts_df = job.latest()
    assert collect_rows(alerts_df, "mmsi", "ts", "pings") == [
        (1, at(23 * HOUR), 2),
        (4, at(23 * HOUR), 1),
        (5, at(24 * HOUR), 1),
    ]


def test_session_is_stored_and_evicted_from_state_after_watermark(
    spark, tmp_path, send
):
    job = ReportingSessions(spark, str(tmp_path / "job"))
    columns = ("mmsi", "ts", "duration_s", "pings")
    assert (
        collect_rows(
            send(
                job,
                make_ping(0),
                make_ping(4 * HOUR),
                make_ping(6 * HOUR + 1),
                make_ping(23 * HOUR, 0.0, mmsi=2),
            )
        )
        == []
    )
    assert (
        collect_rows(
            send(
                job,
                make_ping(2 * HOUR),
                make_ping(0),
                make_ping(0, 11.0),
                make_ping(23 * HOUR, -0.0, mmsi=2),
                make_ping(1, 91.0),
            )
        )
        == []
    )

    late_ping = make_ping(5 * HOUR, file_date=DAY + timedelta(days=1))
    stored_df = send(
        job,
        late_ping,
        make_ping(None),
        make_ping(25 * HOUR, mmsi=2),
        make_ping(40 * HOUR, mmsi=3),
    )
    assert collect_rows(stored_df, *columns) == [
        (1, at(0), 4 * HOUR, 4),
        (1, at(6 * HOUR + 1), 0, 1),
    ]
    assert collect_rows(job.open_sessions(), *columns) == [
        (2, at(23 * HOUR), 2 * HOUR, 2),
        (3, at(40 * HOUR), 0, 1),
    ]
    assert collect_rows(job.state(operator=1), "key.mmsi") == [(2,), (2,), (3,)]

    send(job, make_ping(22 * HOUR, mmsi=2))
    assert collect_rows(job.set_aside.read(), "ts") == [
        (at(5 * HOUR),),
        (at(22 * HOUR),),
        (None,),
    ]
    assert job.latest().agg(F.sum("pings")).first()[0] == 8


def test_revised_weather_adds_and_removes_matches(spark, tmp_path, landing):
    weather_landing = LandingZone(spark, tmp_path / "answers", WEATHER_RESPONSE_SCHEMA)
    job = BadWeatherPings(spark, str(tmp_path / "job"))

    def run_and_collect():
        job.run_available(landing.feed, weather_landing.feed)
        return collect_rows(job.result(), "ts", "wind_kmh")

    weather_landing.deliver(
        make_responses_df(
            spark, [make_response(1, make_weather_body(windspeed_10m=[60.0, 10.0]))]
        ).toArrow()
    )
    assert run_and_collect() == []
    landing.deliver(
        pings(spark, [make_ping(0), make_ping(0), make_ping(HOUR)]).toArrow()
    )
    with stopped_at("matches"):
        run_and_collect()
    assert run_and_collect() == [(at(0), 60.0)]
    weather_landing.deliver(
        make_responses_df(
            spark, [make_response(2, make_weather_body(windspeed_10m=[20.0, 70.0]))]
        ).toArrow()
    )
    assert run_and_collect() == [(at(HOUR), 70.0)]


def test_late_ping_recomputes_only_affected_windows(spark):
    def make_port_pings_df(*ping_rows):
        return pings(spark, ping_rows).withColumn("port_id", F.col("mmsi") % 2)

    late_ping = make_ping(5 * HOUR + 1, mmsi=3)
    stored_df = make_port_pings_df(
        late_ping,
        late_ping,
        *(
            make_ping(900 * quarter_hour, mmsi=mmsi)
            for quarter_hour in range(96)
            for mmsi in (1, 2)
        ),
    )
    assert collect_rows(
        recompute_port_traffic(stored_df, make_port_pings_df(late_ping))
    ) == [(1, at(900 * n), 5, 2) for n in range(17, 21)]


def test_late_ping_recomputes_weather_join_only_for_its_cell_and_hour(
    spark, tmp_path, landing
):
    recorded_matches = []

    class BadWeatherPingsSpy(BadWeatherPings):
        def matches_in(self, cell_hours, days):
            recorded_matches.append(
                collect_rows(matches_df := super().matches_in(cell_hours, days), "ts")
            )
            return matches_df

    weather_landing = LandingZone(spark, tmp_path / "answers", WEATHER_RESPONSE_SCHEMA)
    job = BadWeatherPingsSpy(spark, str(tmp_path / "job"))
    weather_landing.deliver(
        make_responses_df(
            spark, [make_response(1, make_weather_body(windspeed_10m=[60.0] * 9))]
        ).toArrow()
    )
    for ping_rows in (
        [make_ping(hour * HOUR) for hour in range(9)],
        [make_ping(5 * HOUR + 1)],
    ):
        landing.deliver(pings(spark, ping_rows).toArrow())
        job.run_available(landing.feed, weather_landing.feed)
    assert recorded_matches[-1] == [(at(5 * HOUR),), (at(5 * HOUR + 1),)]
    assert job.result().count() == 10
