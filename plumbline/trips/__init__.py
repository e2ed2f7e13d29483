"""The taxi trip feed: its schema, staging rules, daily mart and checks."""

from plumbline.feed import Feed
from plumbline.trips.checks import MART_ASSERTIONS, STAGED_ASSERTIONS, STAGED_SUITE
from plumbline.trips.mart import build_mart
from plumbline.trips.schema import STAGING, TRIP_DATE, TRIP_KEY

TRIPS = Feed(
    row_key=TRIP_KEY,
    staging=STAGING,
    staged_view="stg_taxi_trips",
    staged_assertions=STAGED_ASSERTIONS,
    suite=STAGED_SUITE,
    build_mart=build_mart,
    mart_table="daily_trip_mart",
    mart_key=TRIP_DATE,
    mart_assertions=MART_ASSERTIONS,
)

__all__ = ["TRIPS"]
