"""Tests that intraday detection plus cross-day detection on the daily digests matches full-batch detection."""

import random

import pytest

from tests.support import (
    HOUR,
    assert_tables_equal,
    make_ping,
    pings,
    ports,
    make_responses_df,
)
from wakeline.operators.cleaning import clean_columns, with_ping_date
from wakeline.operators.daily_events import (
    detect_cross_day_events,
    detect_intraday_events,
)
from wakeline.operators.events import RULE_INPUT_COLUMNS
from wakeline.operators.weather import weather_hourly
from wakeline.plans.flagging import flag_events
from wakeline.plans.fusion import fuse_pings
from wakeline.sources import inputs
from wakeline.sources.scratch import stage


def make_random_fleet(spark):
    """Generate vessels with random position, speed and name changes, so that every episode type spans midnight."""
    rng, records = random.Random(0), []
    choices = {
        "lat": [10.0, 10.0, 10.1, 10.1, 13.0],
        "sog": [None, 0.0, 5.0],
        "vessel_name": [None, "A", " a", "B"],
    }
    for mmsi in range(60):
        offset_s, values = 0, {}
        for _ in range(80):
            offset_s += rng.choice([HOUR] * 15 + [3 * HOUR])
            values |= {
                name: rng.choice(options)
                for name, options in choices.items()
                if rng.random() < mmsi / 90
            }
            records.append(make_ping(offset_s, mmsi=mmsi, **values))
    return (
        pings(spark, records),
        ports(spark, (10.0, 20.0, "Small")),
        make_responses_df(spark, []),
    )


@pytest.mark.parametrize("source", ["tables", "restless fleet"])
def test_daily_detection_matches_full_batch(spark, data_dir, source):
    readers = (inputs.pings, inputs.ports, inputs.weather_responses)
    raw_df, ports_df, responses_df = (
        [read(spark, data_dir) for read in readers]
        if source == "tables"
        else make_random_fleet(spark)
    )
    enriched_df = stage(
        with_ping_date(
            fuse_pings(
                clean_columns(raw_df, *RULE_INPUT_COLUMNS),
                ports_df,
                weather_hourly(responses_df),
            )
        )
    )
    (even_events_df, even_digest_df), (odd_events_df, odd_digest_df) = (
        detect_intraday_events(enriched_df.filter(f"day(ping_date) % 2 = {n}"))
        for n in (0, 1)
    )
    digest_df = stage(even_digest_df.union(odd_digest_df))
    events_df = detect_cross_day_events(digest_df).unionByName(
        even_events_df.union(odd_events_df).drop("ping_date")
    )
    assert_tables_equal(events_df, flag_events(raw_df, ports_df, responses_df))
    assert source != "tables" or digest_df.count() < enriched_df.count() / 4
