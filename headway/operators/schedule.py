"""The stop dimension, built from the static schedule.

Scheduled trips are expanded to the stops they visit, reduced to the distinct
service and headsign pairs per route, direction and platform, and only then
joined to the stop list: the aggregation shrinks the visits to a few rows per
platform before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.labels import route_short_name



def scheduled_stop_visits(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Scheduled stop times joined to their trips on trip_id; unknown trips drop out."""
    st = stop_times.select("trip_id", "stop_sequence", "stop_id")
    tr = trips.select("trip_id", "route_id", "service_id", "trip_headsign", "direction_id")
    return st.join(tr, "trip_id", "inner").select(
        "trip_id", "stop_sequence", "stop_id", "route_id", "service_id", "trip_headsign", "direction_id")


def route_stop_services(visits: DataFrame) -> DataFrame:
    """Distinct (service_id, trip_headsign) pairs per route, direction and platform.

    The set is sorted so the nested output is repeatable; NULL key values
    group together, and a NULL headsign is a value of its own.
    """
    return visits.groupBy("route_id", "direction_id", "stop_id").agg(
        F.array_sort(F.collect_set(F.struct(F.col("service_id"), F.col("trip_headsign")))).alias("services"),
        F.count(F.lit(1)).alias("visits"),
    ).withColumn("route_short_name", route_short_name("route_id")).select(
        "route_id", "direction_id", "stop_id", "route_short_name", "services", "visits")


def attach_stop_names(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``stop_name`` by an exact match on stop_id; rows of unlisted platforms drop out."""
    return df.join(stops.select("stop_id", "stop_name"), "stop_id", "inner")


def named_stop_visits(services: DataFrame, stops: DataFrame) -> DataFrame:
    """Route services with the platform name; platforms missing from the stop list drop out."""
    return attach_stop_names(services, stops).select(
        "route_id", "direction_id", "stop_id", "stop_name", "services")


def stops_cleaned(services: DataFrame, stops: DataFrame) -> DataFrame:
    """The stop dimension: one row per listed platform with scheduled service.

    * ``stop_name_full``: the name, then the distinct short route names in
      code-point order, like ``Elm St [4,6]`` (NULL when the name is NULL);
    * ``route_ids``: the distinct full route ids, sorted;
    * ``direction_id``: one direction of its visits (the smallest);
    * ``route_details``: the distinct (route_id, services) pairs, sorted.
    """
    named = attach_stop_names(services, stops)
    return named.groupBy("stop_id").agg(
        F.first("stop_name").alias("stop_name"),
        F.array_join(F.array_sort(F.collect_set(route_short_name("route_id"))), ",").alias("_short"),
        F.array_sort(F.collect_set("route_id")).alias("route_ids"),
        F.min("direction_id").alias("direction_id"),
        F.array_sort(F.collect_set(F.struct(F.col("route_id"), F.col("services")))).alias("route_details"),
    ).select(
        "stop_id",
        "stop_name",
        F.concat(F.col("stop_name"), F.lit(" ["), F.col("_short"), F.lit("]")).alias("stop_name_full"),
        "route_ids",
        "direction_id",
        "route_details",
    )


def build_stops_cleaned(trips: DataFrame, stop_times: DataFrame, stops: DataFrame, sort: bool = False) -> DataFrame:
    """Whole stop-dimension build from the three schedule tables.

    ``sort`` orders the rows by stop for a published table; joins do not need
    it, and leaving it out spares a global sort.
    """
    services = route_stop_services(scheduled_stop_visits(trips, stop_times))
    dim = stops_cleaned(services, stops)
    return dim.orderBy("stop_id") if sort else dim


def stop_labels(dimension: DataFrame) -> DataFrame:
    return dimension.select("stop_id", "stop_name", "stop_name_full")


def stop_route_details(dimension: DataFrame) -> DataFrame:
    return dimension.select("stop_id", "route_ids", "direction_id", "route_details")
