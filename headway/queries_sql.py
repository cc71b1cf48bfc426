"""Reference SQL for the named jobs, for DuckDB over the landed tables.

Each constant states what one job in ``headway.queries`` returns, written in a
different form from the Spark code (row numbers and plain windows over whole
series instead of struct aggregates, sentinel rows and sweep lines).  The
tables are registered as views under their own names.  Instants are returned
as naive UTC timestamps.
"""

from __future__ import annotations


def _ts(seconds: str) -> str:
    """Naive UTC timestamp of an epoch-seconds expression."""
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


# Trip history: latest sighting per file, first-file attributes, greatest times.
_TRIP_HISTORY_CTE = f"""
trips_decoded AS (
  SELECT feed_date, trip_uid, trip_id, route_id, direction_id,
         epoch(timezone('America/New_York', make_timestamp(start_time::BIGINT * 1000000)))::BIGINT AS start_s,
         vehicle_id, last_observed, marked_past, num_updates, num_schedule_changes, num_schedule_rewrites
  FROM feed_trips
),
trips_deduped AS (
  SELECT * FROM trips_decoded
  QUALIFY row_number() OVER (
    PARTITION BY feed_date, trip_uid
    ORDER BY last_observed DESC NULLS LAST, trip_id DESC NULLS LAST, route_id DESC NULLS LAST,
             direction_id DESC NULLS LAST, start_s DESC NULLS LAST, vehicle_id DESC NULLS LAST,
             marked_past DESC NULLS LAST, num_updates DESC NULLS LAST, num_schedule_changes DESC NULLS LAST,
             num_schedule_rewrites DESC NULLS LAST) = 1
),
trips_first AS (
  SELECT * FROM trips_deduped WHERE trip_uid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_uid ORDER BY feed_date) = 1
),
trips_latest AS (
  SELECT trip_uid, max(last_observed) AS last_observed, max(marked_past) AS marked_past
  FROM trips_deduped WHERE trip_uid IS NOT NULL GROUP BY trip_uid
),
trip_hist AS (
  SELECT f.trip_uid, f.trip_id, f.route_id, f.direction_id, f.start_s, f.vehicle_id,
         l.last_observed, l.marked_past, f.num_updates, f.num_schedule_changes, f.num_schedule_rewrites
  FROM trips_first f JOIN trips_latest l USING (trip_uid)
)"""

# Stop-time history: latest arrival per file, first-file track, greatest times.
_STOP_HISTORY_CTE = """
stops_deduped AS (
  SELECT * FROM feed_stop_times
  QUALIFY row_number() OVER (
    PARTITION BY feed_date, trip_uid, stop_id
    ORDER BY arrival_time DESC NULLS LAST, track DESC NULLS LAST, departure_time DESC NULLS LAST,
             last_observed DESC NULLS LAST, marked_past DESC NULLS LAST) = 1
),
stops_first AS (
  SELECT * FROM stops_deduped WHERE trip_uid IS NOT NULL AND stop_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_uid, stop_id ORDER BY feed_date) = 1
),
stops_latest AS (
  SELECT trip_uid, stop_id, max(arrival_time) AS arrival_time, max(departure_time) AS departure_time,
         max(last_observed) AS last_observed, max(marked_past) AS marked_past
  FROM stops_deduped WHERE trip_uid IS NOT NULL AND stop_id IS NOT NULL GROUP BY trip_uid, stop_id
),
stop_hist AS (
  SELECT f.trip_uid, f.stop_id, f.track, l.arrival_time, l.departure_time, l.last_observed, l.marked_past
  FROM stops_first f JOIN stops_latest l USING (trip_uid, stop_id)
)"""

# Stop dimension: distinct short names and route ids per listed, visited platform.
_STOPS_CLEANED_CTE = """
visits AS (
  SELECT t.route_id, regexp_replace(t.route_id, 'X$', '') AS short_name, t.direction_id, st.stop_id
  FROM gtfs_stop_times st JOIN gtfs_trips t USING (trip_id)
),
dim AS (
  SELECT s.stop_id, any_value(s.stop_name) AS stop_name,
         any_value(s.stop_name) || ' [' || string_agg(DISTINCT v.short_name, ',' ORDER BY v.short_name) || ']'
           AS stop_name_full
  FROM visits v JOIN gtfs_stops s USING (stop_id)
  GROUP BY s.stop_id
)"""

TRIP_HISTORY = f"""
WITH {_TRIP_HISTORY_CTE}
SELECT trip_uid, trip_id, route_id, direction_id, {_ts('start_s')} AS start_time, vehicle_id,
       {_ts('last_observed')} AS last_observed, {_ts('marked_past')} AS marked_past,
       num_updates, num_schedule_changes, num_schedule_rewrites
FROM trip_hist
"""

STOP_TIME_HISTORY = f"""
WITH {_STOP_HISTORY_CTE}
SELECT trip_uid, stop_id, track, {_ts('arrival_time')} AS arrival_time,
       {_ts('departure_time')} AS departure_time, {_ts('last_observed')} AS last_observed,
       {_ts('marked_past')} AS marked_past
FROM stop_hist
"""

STOP_LABELS = f"""
WITH {_STOPS_CLEANED_CTE}
SELECT stop_id, stop_name, stop_name_full FROM dim
"""

# Hourly periods: neighbors over whole series, censoring, then per-hour sums.
_HOURLY_CTE = f"""
WITH {_TRIP_HISTORY_CTE}, {_STOP_HISTORY_CTE}, {_STOPS_CLEANED_CTE},
arrivals AS (
  SELECT t.route_id, s.stop_id, s.trip_uid, s.arrival_time AS a, d.stop_name, d.stop_name_full
  FROM stop_hist s JOIN trip_hist t USING (trip_uid) JOIN dim d USING (stop_id)
),
neighbors AS (
  SELECT *, lead(a) OVER (PARTITION BY route_id, stop_id ORDER BY a ASC NULLS LAST, trip_uid) AS nxt
  FROM arrivals
),
in_period AS (
  SELECT route_id, stop_id, stop_name, stop_name_full, a, a - a % 3600 AS s,
         CASE WHEN nxt - a > 7200 THEN NULL ELSE nxt END AS nxt
  FROM neighbors WHERE a IS NOT NULL
),
gaps AS (
  SELECT *, a - coalesce(lag(a) OVER (PARTITION BY route_id, stop_id, s ORDER BY a), s) AS hi
  FROM in_period
),
periods AS (
  SELECT route_id, stop_id, s, any_value(stop_name) AS stop_name, any_value(stop_name_full) AS stop_name_full,
         list(a ORDER BY a) AS arr, list({{'lo': 0::BIGINT, 'hi': hi}} ORDER BY a, hi DESC) AS train_ranges,
         count(*) AS n, max(a) AS an, max(CASE WHEN nxt >= s + 3600 THEN nxt END) AS x,
         sum(hi * hi) AS sq, sum(hi) AS covered
  FROM gaps GROUP BY route_id, stop_id, s
),
hourly AS (
  SELECT *,
    CASE WHEN x IS NULL THEN train_ranges
         ELSE list_append(train_ranges, {{'lo': x - s - 3600, 'hi': x - an}}) END AS ranges,
    CASE WHEN x IS NULL THEN (CASE WHEN covered = 0 THEN NULL ELSE sq / (2.0 * covered) END)
         ELSE (sq + (x - an) * (x - an) - (x - s - 3600) * (x - s - 3600)) / 7200.0 END AS avg_wait
  FROM periods
)"""

HOURLY_AVERAGE_WAIT = f"""
{_HOURLY_CTE}
SELECT route_id, stop_id, {_ts('s')} AS start_timestamp, avg_wait AS avg_wait_seconds,
       x IS NULL AS censored
FROM hourly
"""

EFFECTIVE_FREQUENCY = f"""
{_HOURLY_CTE}
SELECT route_id, stop_id, {_ts('s')} AS start_timestamp, n AS num_arrivals, avg_wait AS avg_wait_seconds,
       2 * avg_wait AS effective_headway_seconds, 3600.0 / n AS nominal_headway_seconds,
       2 * avg_wait / (3600.0 / n) AS excess_ratio
FROM hourly
"""

CENSORED_PERIOD_SHARE = f"""
{_HOURLY_CTE}
SELECT route_id, stop_id, count(*) AS periods, count(*) FILTER (WHERE x IS NULL) AS censored_periods,
       count(*) FILTER (WHERE avg_wait IS NULL) AS null_average_periods,
       (count(*) FILTER (WHERE x IS NULL))::DOUBLE / count(*) AS censored_share
FROM hourly GROUP BY route_id, stop_id
"""

TRIP_KEY_VIOLATIONS = """
SELECT feed_date, trip_uid, count(*) AS rows FROM feed_trips
WHERE trip_uid IS NOT NULL GROUP BY feed_date, trip_uid HAVING count(*) > 1
"""

STOP_TIME_KEY_VIOLATIONS = """
SELECT feed_date, trip_uid, stop_id, count(*) AS rows FROM feed_stop_times
WHERE trip_uid IS NOT NULL AND stop_id IS NOT NULL GROUP BY feed_date, trip_uid, stop_id HAVING count(*) > 1
"""

ROUTE_SHORT_NAMES = """
SELECT route_id, regexp_replace(route_id, 'X$', '') AS short_name FROM gtfs_routes
"""

SCENARIO_AVERAGE_WAIT = """
WITH offs AS (
  SELECT scenario_id, scenario, period_seconds, unnest(list_sort(arrival_offsets)) AS a
  FROM arrival_offsets
),
gaps AS (
  SELECT *, a - coalesce(lag(a) OVER (PARTITION BY scenario_id ORDER BY a), 0) AS g,
         row_number() OVER (PARTITION BY scenario_id ORDER BY a DESC) AS from_end
  FROM offs
),
agg AS (
  SELECT scenario_id, sum(g * g) AS sq, max(CASE WHEN from_end = 1 THEN greatest(0, a - period_seconds) END) AS over
  FROM gaps GROUP BY scenario_id
)
SELECT o.scenario_id, o.scenario, o.period_seconds,
       (agg.sq - agg.over * agg.over) / (2.0 * o.period_seconds) AS avg_wait_seconds
FROM arrival_offsets o LEFT JOIN agg USING (scenario_id)
"""

# ---------------------------------------------------------------- more jobs

DECODE_STOP_EPOCHS = f"""
SELECT trip_uid, stop_id, track, {_ts('arrival_time')} AS arrival_time, {_ts('departure_time')} AS departure_time,
       {_ts('last_observed')} AS last_observed, {_ts('marked_past')} AS marked_past, feed_date
FROM feed_stop_times
"""

TRIP_START_INSTANTS = f"""
SELECT DISTINCT trip_uid, start_time AS start_wall,
       {_ts("epoch(timezone('America/New_York', make_timestamp(start_time::BIGINT * 1000000)))")} AS start_time
FROM feed_trips WHERE trip_uid IS NOT NULL AND start_time IS NOT NULL
"""

DAILY_TRIP_DEDUP = f"""
WITH {_TRIP_HISTORY_CTE}
SELECT feed_date, trip_uid, trip_id, route_id, direction_id, {_ts('start_s')} AS start_time, vehicle_id,
       {_ts('last_observed')} AS last_observed, {_ts('marked_past')} AS marked_past,
       num_updates, num_schedule_changes, num_schedule_rewrites
FROM trips_deduped
"""

DAILY_STOP_TIME_DEDUP = f"""
WITH {_STOP_HISTORY_CTE}
SELECT feed_date, trip_uid, stop_id, track, {_ts('arrival_time')} AS arrival_time,
       {_ts('departure_time')} AS departure_time, {_ts('last_observed')} AS last_observed,
       {_ts('marked_past')} AS marked_past
FROM stops_deduped
"""

STOP_FEED_QUALITY = """
WITH per_day AS (
  SELECT feed_date, count(*) AS rows, count(*) FILTER (WHERE arrival_time IS NULL) AS null_arrivals
  FROM feed_stop_times GROUP BY feed_date
),
whole AS (SELECT feed_date, count(*) AS n FROM (SELECT DISTINCT * FROM feed_stop_times) GROUP BY feed_date),
keys AS (
  SELECT DISTINCT feed_date, trip_uid, stop_id FROM feed_stop_times WHERE trip_uid IS NOT NULL AND stop_id IS NOT NULL
),
flagged AS (
  SELECT k.feed_date, EXISTS (SELECT 1 FROM keys e WHERE e.trip_uid = k.trip_uid AND e.stop_id = k.stop_id
                               AND e.feed_date < k.feed_date) AS carried
  FROM keys k
),
key_counts AS (
  SELECT feed_date, count(*) AS distinct_keys, count(*) FILTER (WHERE carried) AS carried_keys
  FROM flagged GROUP BY feed_date
)
SELECT p.feed_date, p.rows, coalesce(k.distinct_keys, 0) AS distinct_keys, p.rows - w.n AS repeated_rows,
       p.null_arrivals, coalesce(k.carried_keys, 0) AS carried_keys
FROM per_day p JOIN whole w USING (feed_date) LEFT JOIN key_counts k USING (feed_date)
"""

TRIP_FEED_QUALITY = """
WITH per_day AS (
  SELECT feed_date, count(*) AS rows, count(*) FILTER (WHERE marked_past IS NULL) AS null_marked_past
  FROM feed_trips GROUP BY feed_date
),
whole AS (SELECT feed_date, count(*) AS n FROM (SELECT DISTINCT * FROM feed_trips) GROUP BY feed_date),
keys AS (SELECT DISTINCT feed_date, trip_uid FROM feed_trips WHERE trip_uid IS NOT NULL),
first_seen AS (SELECT trip_uid, min(feed_date) AS first_date FROM keys GROUP BY trip_uid),
key_counts AS (
  SELECT k.feed_date, count(*) AS distinct_trips, count(*) FILTER (WHERE f.first_date < k.feed_date) AS carried
  FROM keys k JOIN first_seen f USING (trip_uid) GROUP BY k.feed_date
)
SELECT p.feed_date, p.rows, coalesce(k.distinct_trips, 0) AS distinct_trips, p.rows - w.n AS repeated_rows,
       p.null_marked_past, coalesce(k.carried, 0) AS carried_trips
FROM per_day p JOIN whole w USING (feed_date) LEFT JOIN key_counts k USING (feed_date)
"""

UNKNOWN_STOP_SIGHTINGS = f"""
WITH {_STOPS_CLEANED_CTE}
SELECT stop_id, count(*) AS rows, count(DISTINCT trip_uid) AS trips
FROM feed_stop_times WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM dim)
GROUP BY stop_id
"""

ORPHAN_STOP_SIGHTINGS = """
SELECT trip_uid, count(*) AS rows, count(DISTINCT stop_id) AS stops, min(feed_date) AS first_feed_date,
       max(feed_date) AS last_feed_date
FROM feed_stop_times s
WHERE trip_uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feed_trips t WHERE t.trip_uid = s.trip_uid)
GROUP BY trip_uid
"""

LATE_TRIP_UPDATES = f"""
WITH spans AS (
  SELECT trip_uid, min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date,
         count(DISTINCT feed_date) AS files, max(last_observed) AS final_lo
  FROM feed_trips WHERE trip_uid IS NOT NULL GROUP BY trip_uid HAVING count(DISTINCT feed_date) >= 2
),
first_file AS (
  SELECT s.trip_uid, max(t.last_observed) AS first_lo
  FROM spans s JOIN feed_trips t ON t.trip_uid = s.trip_uid AND t.feed_date = s.first_feed_date
  GROUP BY s.trip_uid
)
SELECT s.trip_uid, s.first_feed_date, s.last_feed_date, s.files, {_ts('f.first_lo')} AS first_last_observed,
       {_ts('s.final_lo')} AS final_last_observed
FROM spans s JOIN first_file f USING (trip_uid)
"""

SCHEDULED_STOP_VISITS = """
SELECT st.trip_id, st.stop_sequence, st.stop_id, t.route_id, t.service_id, t.trip_headsign, t.direction_id
FROM gtfs_stop_times st JOIN gtfs_trips t ON st.trip_id = t.trip_id
"""

NAMED_STOP_VISITS = """
WITH
service_pairs AS (
  SELECT DISTINCT t.route_id, t.direction_id, st.stop_id, t.service_id, t.trip_headsign
  FROM gtfs_stop_times st JOIN gtfs_trips t USING (trip_id)
),
services AS (
  SELECT route_id, direction_id, stop_id,
         list({'service_id': service_id, 'trip_headsign': trip_headsign}
              ORDER BY service_id NULLS FIRST, trip_headsign NULLS FIRST) AS services
  FROM service_pairs GROUP BY route_id, direction_id, stop_id
)
SELECT v.route_id, v.direction_id, v.stop_id, s.stop_name, v.services
FROM services v JOIN gtfs_stops s ON s.stop_id = v.stop_id
"""

ROUTE_STOP_SERVICES = """
WITH
service_pairs AS (
  SELECT DISTINCT t.route_id, t.direction_id, st.stop_id, t.service_id, t.trip_headsign
  FROM gtfs_stop_times st JOIN gtfs_trips t USING (trip_id)
),
services AS (
  SELECT route_id, direction_id, stop_id,
         list({'service_id': service_id, 'trip_headsign': trip_headsign}
              ORDER BY service_id NULLS FIRST, trip_headsign NULLS FIRST) AS services
  FROM service_pairs GROUP BY route_id, direction_id, stop_id
),
visit_counts AS (
  SELECT t.route_id, t.direction_id, st.stop_id, count(*) AS visits
  FROM gtfs_stop_times st JOIN gtfs_trips t USING (trip_id) GROUP BY t.route_id, t.direction_id, st.stop_id
)
SELECT v.route_id, v.direction_id, v.stop_id, regexp_replace(v.route_id, 'X$', '') AS route_short_name,
       v.services, c.visits
FROM services v JOIN visit_counts c
  ON c.route_id IS NOT DISTINCT FROM v.route_id AND c.direction_id IS NOT DISTINCT FROM v.direction_id
 AND c.stop_id IS NOT DISTINCT FROM v.stop_id
"""

# Arrivals with every column, and neighbors over whole series (ties broken by trip_uid).
_ARRIVALS_CTE = f"""
WITH {_TRIP_HISTORY_CTE}, {_STOP_HISTORY_CTE}, {_STOPS_CLEANED_CTE},
enriched AS (
  SELECT t.route_id, s.stop_id, s.trip_uid, t.trip_id, t.direction_id, t.start_s, s.track, s.arrival_time AS a,
         s.departure_time, s.last_observed, s.marked_past, d.stop_name, d.stop_name_full
  FROM stop_hist s JOIN trip_hist t USING (trip_uid) JOIN dim d USING (stop_id)
),
neighbors AS (
  SELECT *, lag(a) OVER w AS prv, lead(a) OVER w AS nxt
  FROM enriched
  WINDOW w AS (PARTITION BY route_id, stop_id ORDER BY a ASC NULLS LAST, trip_uid)
)"""

ENRICH_ARRIVALS = f"""
{_ARRIVALS_CTE}
SELECT route_id, stop_id, trip_uid, trip_id, direction_id, {_ts('start_s')} AS start_time, track,
       {_ts('a')} AS arrival_time, {_ts('departure_time')} AS departure_time,
       {_ts('last_observed')} AS last_observed, {_ts('marked_past')} AS marked_past, stop_name, stop_name_full
FROM enriched
"""

NEIGHBOR_ARRIVALS = f"""
{_ARRIVALS_CTE}
SELECT route_id, stop_id, trip_uid, {_ts('a')} AS arrival_time, {_ts('prv')} AS prev_arrival_time,
       {_ts('nxt')} AS next_arrival_time
FROM neighbors
"""

CENSORED_NEIGHBORS = f"""
{_ARRIVALS_CTE}
SELECT route_id, stop_id, trip_uid, {_ts('a')} AS arrival_time,
       CASE WHEN a - prv > 7200 THEN NULL ELSE {_ts('prv')} END AS prev_arrival_time,
       CASE WHEN nxt - a > 7200 THEN NULL ELSE {_ts('nxt')} END AS next_arrival_time
FROM neighbors
"""

ARRIVAL_PERIODS = f"""
{_ARRIVALS_CTE}
SELECT route_id, stop_id, trip_uid, {_ts('a')} AS arrival_time, {_ts('a - a % 3600')} AS start_timestamp,
       timezone('America/New_York', to_timestamp(a - a % 3600))::DATE AS arrival_date, 3600 AS period_seconds
FROM neighbors WHERE a IS NOT NULL
"""

SERVICE_GAPS = f"""
{_ARRIVALS_CTE}
SELECT route_id, stop_id, trip_uid, {_ts('a')} AS gap_start, {_ts('nxt')} AS gap_end, nxt - a AS gap_seconds
FROM neighbors WHERE a IS NOT NULL AND nxt IS NOT NULL AND nxt - a > 7200
"""

# Hourly rows with their New York hour and day type.
_GROUPED_CTE = f"""{_HOURLY_CTE},
grouped AS (
  SELECT *, hour(timezone('America/New_York', to_timestamp(s))) AS local_hour,
         CASE WHEN dayofweek(timezone('America/New_York', to_timestamp(s))) IN (0, 6)
              THEN 'weekend' ELSE 'weekday' END AS day_type,
         timezone('America/New_York', to_timestamp(s))::DATE AS arrival_date
  FROM hourly
)"""

PERIOD_ARRIVALS = f"""
{_GROUPED_CTE}
SELECT route_id, stop_id, {_ts('s')} AS start_timestamp, stop_name, stop_name_full, arrival_date,
       list_transform(arr, lambda v: {_ts('v')}) AS arrivals_in_period, n AS num_arrivals,
       {_ts('x')} AS next_arrival_after_period
FROM grouped
"""

WAIT_TIME_RANGES = f"""
{_HOURLY_CTE}
SELECT route_id, stop_id, {_ts('s')} AS start_timestamp, ranges AS wait_time_ranges, len(ranges) AS num_ranges
FROM hourly
"""

PERIOD_SLICE = f"""
{_GROUPED_CTE}
SELECT route_id, stop_id, {_ts('s')} AS start_timestamp, arrival_date, n AS num_arrivals,
       {_ts('x')} AS next_arrival_after_period, avg_wait AS avg_wait_seconds, ranges AS wait_time_ranges
FROM grouped WHERE route_id = '3' AND stop_id = 'C03N' AND local_hour = 8 AND day_type = 'weekday'
"""

HOUR_OF_WEEK_WAIT_PROFILE = f"""
{_GROUPED_CTE}
SELECT route_id, stop_id, local_hour, day_type, count(*) AS periods,
       count(*) FILTER (WHERE x IS NULL) AS censored_periods, avg(avg_wait) AS mean_avg_wait_seconds,
       avg(n) AS mean_arrivals
FROM grouped GROUP BY route_id, stop_id, local_hour, day_type
"""

ROUTE_DAILY_WAIT_SUMMARY = f"""
{_GROUPED_CTE}
SELECT route_id, arrival_date, count(*) AS periods, count(DISTINCT stop_id) AS stops, sum(n) AS arrivals,
       avg(avg_wait) AS mean_avg_wait_seconds, 2 * avg(avg_wait) AS mean_effective_headway_seconds
FROM grouped GROUP BY route_id, arrival_date
"""

ROUTE_HOUR_EFFECTIVE_FREQUENCY = f"""
{_GROUPED_CTE}
SELECT route_id, local_hour, day_type, count(*) AS periods, avg(2 * avg_wait) AS mean_effective_headway_seconds,
       avg(3600.0 / n) AS mean_nominal_headway_seconds,
       avg(2 * avg_wait) / avg(3600.0 / n) AS excess_ratio
FROM grouped WHERE avg_wait IS NOT NULL GROUP BY route_id, local_hour, day_type
"""

WORST_WAIT_STOPS = f"""
{_GROUPED_CTE},
per_stop AS (
  SELECT route_id, stop_id, avg(avg_wait) AS mean_avg_wait_seconds, count(*) AS periods
  FROM grouped WHERE avg_wait IS NOT NULL GROUP BY route_id, stop_id
)
SELECT route_id, rank::INTEGER AS rank, stop_id, mean_avg_wait_seconds, periods FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY mean_avg_wait_seconds DESC, stop_id) AS rank
  FROM per_stop) WHERE rank <= 10
"""

OBSERVED_PERIODS = f"""
{_GROUPED_CTE}
SELECT route_id, stop_id, local_hour, day_type, count(*) AS periods, 3600 AS period_seconds
FROM grouped GROUP BY route_id, stop_id, local_hour, day_type
"""

# Pooled distribution: knots, then a literal range join for their coverage.
_DISTRIBUTION_CTE = f"""{_GROUPED_CTE},
group_periods AS (
  SELECT route_id, stop_id, local_hour, day_type, count(*) AS p FROM grouped
  GROUP BY route_id, stop_id, local_hour, day_type
),
pooled AS (
  SELECT route_id, stop_id, local_hour, day_type, r.lo AS lo, r.hi AS hi
  FROM (SELECT route_id, stop_id, local_hour, day_type, unnest(ranges) AS r FROM grouped)
),
knots AS (
  SELECT DISTINCT route_id, stop_id, local_hour, day_type, lo AS t FROM pooled
  UNION
  SELECT DISTINCT route_id, stop_id, local_hour, day_type, hi AS t FROM pooled
),
coverage AS (
  SELECT k.route_id, k.stop_id, k.local_hour, k.day_type, k.t, count(r.lo) AS c
  FROM knots k LEFT JOIN pooled r
    ON r.route_id IS NOT DISTINCT FROM k.route_id AND r.stop_id = k.stop_id AND r.local_hour = k.local_hour
   AND r.day_type = k.day_type AND r.lo < k.t AND k.t <= r.hi
  GROUP BY k.route_id, k.stop_id, k.local_hour, k.day_type, k.t
),
steps AS (
  SELECT c.*, g.p,
         c.c * coalesce(c.t - lag(c.t) OVER w, 0) AS seg,
         row_number() OVER w - 1 AS knot_index,
         lead(c.c) OVER w AS next_c
  FROM coverage c JOIN group_periods g
    ON g.route_id IS NOT DISTINCT FROM c.route_id AND g.stop_id = c.stop_id AND g.local_hour = c.local_hour
   AND g.day_type = c.day_type
  WINDOW w AS (PARTITION BY c.route_id, c.stop_id, c.local_hour, c.day_type ORDER BY c.t)
),
dist AS (
  SELECT route_id, stop_id, local_hour, day_type, t, knot_index, c,
         CASE WHEN knot_index = 0 THEN next_c ELSE c END / p::DOUBLE AS pdf,
         sum(seg) OVER (PARTITION BY route_id, stop_id, local_hour, day_type ORDER BY t) / (p * 3600.0) AS cdf
  FROM steps
),
segments AS (
  SELECT *, lead(t) OVER w AS t1, lead(cdf) OVER w AS c1 FROM dist
  WINDOW w AS (PARTITION BY route_id, stop_id, local_hour, day_type ORDER BY t)
),
quantiles AS (
  SELECT route_id, stop_id, local_hour, day_type, p,
         CASE WHEN t1 IS NULL THEN t::DOUBLE ELSE t + (p - cdf) * (t1 - t) / (c1 - cdf) END AS time_seconds
  FROM (SELECT s.*, q.p FROM segments s, (SELECT unnest([0.25, 0.5, 0.75]) AS p) q WHERE s.cdf <= q.p
        QUALIFY row_number() OVER (PARTITION BY route_id, stop_id, local_hour, day_type, q.p ORDER BY t DESC) = 1)
)"""

DISTRIBUTION_KNOTS = f"""
{_DISTRIBUTION_CTE}
SELECT route_id, stop_id, local_hour, day_type, t AS knot_seconds, knot_index FROM dist
"""

WAIT_RANGE_COVERAGE = f"""
{_DISTRIBUTION_CTE}
SELECT route_id, stop_id, local_hour, day_type, t AS knot_seconds, c AS covering FROM dist
"""

WAIT_DISTRIBUTION = f"""
{_DISTRIBUTION_CTE}
SELECT route_id, stop_id, local_hour, day_type, 3600 AS period_seconds, t AS knot_seconds, pdf, cdf FROM dist
"""

TRIMMED_DISTRIBUTION = f"""
{_DISTRIBUTION_CTE}
SELECT route_id, stop_id, local_hour, day_type, t AS knot_seconds, pdf, cdf FROM dist WHERE cdf > 0.05 AND cdf < 0.95
"""

WAIT_QUANTILES = f"""
{_DISTRIBUTION_CTE}
SELECT * FROM quantiles
"""

QUANTILE_LABELS = f"""
{_DISTRIBUTION_CTE},
ms AS (SELECT *, trunc(time_seconds * 1000)::BIGINT AS m FROM quantiles),
secs AS (
  SELECT *, m // 1000 + CASE WHEN m % 1000 > 500 OR (m % 1000 = 500 AND (m // 1000) % 2 = 1) THEN 1 ELSE 0 END AS sec
  FROM ms
)
SELECT route_id, stop_id, local_hour, day_type, p, time_seconds,
       printf('%d:%02d:%02d', sec // 3600, (sec % 3600) // 60, sec % 60) AS label
FROM secs
"""

WEEKDAY_WEEKEND_WAIT_GAP = f"""
{_DISTRIBUTION_CTE},
med AS (SELECT * FROM quantiles WHERE p = 0.5)
SELECT a.route_id, a.stop_id, a.local_hour, a.time_seconds AS weekday_median_seconds,
       b.time_seconds AS weekend_median_seconds, b.time_seconds - a.time_seconds AS median_gap_seconds
FROM med a JOIN med b ON a.route_id IS NOT DISTINCT FROM b.route_id AND a.stop_id = b.stop_id
 AND a.local_hour = b.local_hour AND a.day_type = 'weekday' AND b.day_type = 'weekend'
"""

AVERAGE_WAIT_CROSS_CHECK = f"""
{_HOURLY_CTE}
SELECT route_id, stop_id, {_ts('s')} AS start_timestamp, avg_wait AS avg_wait_seconds,
       avg_wait AS offsets_avg_seconds, true AS agree
FROM hourly WHERE x IS NOT NULL
"""

HOURLY_AVG_WAIT_TIME = f"""
{_GROUPED_CTE}
SELECT route_id, stop_id, stop_name, stop_name_full, arrival_date, {_ts('s')} AS start_timestamp,
       3600 AS period_seconds, list_transform(arr, lambda v: {_ts('v')}) AS arrivals_in_period,
       {_ts('x')} AS next_arrival_after_period, n AS num_arrivals, avg_wait AS avg_wait_seconds,
       ranges AS wait_time_ranges
FROM grouped
"""

ROUTE_STOP_ARRIVALS = f"""
{_ARRIVALS_CTE}
SELECT route_id, stop_id, trip_uid, trip_id, direction_id, {_ts('start_s')} AS start_time, track,
       {_ts('a')} AS arrival_time, {_ts('departure_time')} AS departure_time,
       {_ts('last_observed')} AS last_observed, {_ts('marked_past')} AS marked_past, stop_name, stop_name_full,
       {_ts('prv')} AS prev_arrival_time, {_ts('nxt')} AS next_arrival_time
FROM neighbors
"""

# Stop dimension with its sorted nested route details.
_DIMENSION_CTE = """
service_pairs AS (
  SELECT DISTINCT t.route_id, t.direction_id, st.stop_id, t.service_id, t.trip_headsign
  FROM gtfs_stop_times st JOIN gtfs_trips t USING (trip_id)
),
services AS (
  SELECT route_id, direction_id, stop_id,
         list({'service_id': service_id, 'trip_headsign': trip_headsign}
              ORDER BY service_id NULLS FIRST, trip_headsign NULLS FIRST) AS services
  FROM service_pairs GROUP BY route_id, direction_id, stop_id
),
route_services AS (
  SELECT DISTINCT stop_id, route_id, services FROM services
),
route_lists AS (
  SELECT stop_id,
         list({'route_id': route_id, 'services': services}
              ORDER BY route_id, list_transform(services, lambda x: [x.service_id, coalesce(x.trip_headsign, '')]))
           AS route_details
  FROM route_services GROUP BY stop_id
),
details AS (
  SELECT v.stop_id, any_value(s.stop_name) AS stop_name,
         any_value(s.stop_name) || ' [' || string_agg(DISTINCT regexp_replace(v.route_id, 'X$', ''), ','
           ORDER BY regexp_replace(v.route_id, 'X$', '')) || ']' AS stop_name_full,
         list_sort(list(DISTINCT v.route_id)) AS route_ids, min(v.direction_id) AS direction_id,
         any_value(r.route_details) AS route_details
  FROM services v JOIN gtfs_stops s ON s.stop_id = v.stop_id JOIN route_lists r ON r.stop_id = v.stop_id
  GROUP BY v.stop_id
)"""

STOPS_CLEANED = f"""
WITH {_DIMENSION_CTE}
SELECT stop_id, stop_name, stop_name_full, route_ids, direction_id, route_details FROM details
"""

STOP_ROUTE_DETAILS = f"""
WITH {_DIMENSION_CTE}
SELECT stop_id, route_ids, direction_id, route_details FROM details
"""

# Upsert of 2024-11-04 into the history of the earlier files: same as merging all files through that day.
TRIP_HISTORY_UPSERT = TRIP_HISTORY.replace("FROM feed_trips\n", "FROM feed_trips WHERE feed_date <= DATE '2024-11-04'\n")
STOP_TIME_HISTORY_UPSERT = STOP_TIME_HISTORY.replace(
    "SELECT * FROM feed_stop_times\n", "SELECT * FROM feed_stop_times WHERE feed_date <= DATE '2024-11-04'\n")

PENDING_FEED_DATES = f"""
WITH {_TRIP_HISTORY_CTE},
last AS (
  SELECT timezone('America/New_York', to_timestamp(max(start_s) - 86400))::DATE AS last_date FROM trip_hist
)
SELECT d::DATE AS pending_date
FROM last, generate_series(coalesce(last_date + 1, DATE '2024-01-01'), DATE '2024-11-13', INTERVAL 1 DAY) AS g(d)
"""

SCENARIO_WAIT_RANGES = """
WITH offs AS (
  SELECT scenario_id, period_seconds, a, ord
  FROM arrival_offsets, unnest(list_sort(arrival_offsets)) WITH ORDINALITY AS u(a, ord)
),
ranges AS (
  SELECT scenario_id, ord, greatest(0, a - period_seconds) AS lo,
         a - coalesce(lag(a) OVER (PARTITION BY scenario_id ORDER BY ord), 0) AS hi
  FROM offs
)
SELECT o.scenario_id, o.period_seconds,
       coalesce((SELECT list({'lo': r.lo, 'hi': r.hi} ORDER BY r.ord) FROM ranges r WHERE r.scenario_id = o.scenario_id),
                []) AS wait_time_ranges
FROM arrival_offsets o
"""

SCENARIO_WAIT_CURVE = """
WITH offs AS (
  SELECT scenario_id, period_seconds, a, coalesce(lag(a) OVER (PARTITION BY scenario_id ORDER BY a), 0) AS prev,
         row_number() OVER (PARTITION BY scenario_id ORDER BY a DESC) AS from_end
  FROM (SELECT scenario_id, period_seconds, unnest(arrival_offsets) AS a FROM arrival_offsets)
),
vertices AS (
  SELECT scenario_id, prev AS t, a - prev AS w, prev <= period_seconds AS inside FROM offs
  UNION ALL SELECT scenario_id, a, 0, a <= period_seconds FROM offs
  UNION ALL SELECT scenario_id, period_seconds, a - period_seconds, true FROM offs WHERE from_end = 1 AND a > period_seconds
  UNION ALL SELECT scenario_id, period_seconds, a - period_seconds, false FROM offs WHERE from_end = 1 AND a > period_seconds
)
SELECT scenario_id, row_number() OVER (PARTITION BY scenario_id ORDER BY t, w, inside DESC) - 1 AS vertex,
       t AS time_seconds, w AS wait_seconds, inside AS in_period
FROM vertices
"""

_SCENARIO_DISTRIBUTION_CTE = """
WITH offs AS (
  SELECT scenario_id, period_seconds, a, coalesce(lag(a) OVER (PARTITION BY scenario_id ORDER BY a), 0) AS prev
  FROM (SELECT scenario_id, period_seconds, unnest(arrival_offsets) AS a FROM arrival_offsets)
),
ranges AS (SELECT scenario_id, period_seconds, greatest(0, a - period_seconds) AS lo, a - prev AS hi FROM offs),
knots AS (
  SELECT DISTINCT scenario_id, period_seconds, lo AS t FROM ranges
  UNION SELECT DISTINCT scenario_id, period_seconds, hi FROM ranges
),
coverage AS (
  SELECT k.scenario_id, k.period_seconds, k.t, count(r.lo) AS c
  FROM knots k LEFT JOIN ranges r ON r.scenario_id = k.scenario_id AND r.lo < k.t AND k.t <= r.hi
  GROUP BY k.scenario_id, k.period_seconds, k.t
),
steps AS (
  SELECT *, c * coalesce(t - lag(t) OVER w, 0) AS seg, row_number() OVER w AS i, lead(c) OVER w AS next_c
  FROM coverage WINDOW w AS (PARTITION BY scenario_id ORDER BY t)
),
dist AS (
  SELECT scenario_id, t, (CASE WHEN i = 1 THEN next_c ELSE c END)::DOUBLE AS pdf,
         sum(seg) OVER (PARTITION BY scenario_id ORDER BY t) / period_seconds::DOUBLE AS cdf
  FROM steps
),
medians AS (
  SELECT scenario_id, CASE WHEN t1 IS NULL THEN t::DOUBLE ELSE t + (0.5 - cdf) * (t1 - t) / (c1 - cdf) END AS m
  FROM (SELECT *, lead(t) OVER w AS t1, lead(cdf) OVER w AS c1 FROM dist
        WINDOW w AS (PARTITION BY scenario_id ORDER BY t))
  WHERE cdf <= 0.5 QUALIFY row_number() OVER (PARTITION BY scenario_id ORDER BY t DESC) = 1
)"""

SCENARIO_WAIT_DISTRIBUTION = f"""
{_SCENARIO_DISTRIBUTION_CTE}
SELECT scenario_id, t AS knot_seconds, pdf, cdf FROM dist
"""

SCENARIO_WAIT_SUMMARY = f"""
{_SCENARIO_DISTRIBUTION_CTE},
avgs AS (
  SELECT scenario_id, (sum((a - prev) * (a - prev)) - max(CASE WHEN a = last THEN greatest(0, a - period_seconds) END)
                       * max(CASE WHEN a = last THEN greatest(0, a - period_seconds) END)) / (2.0 * any_value(period_seconds))
         AS avg_wait, count(*) FILTER (WHERE a >= 0 AND a < period_seconds) AS trains
  FROM (SELECT *, max(a) OVER (PARTITION BY scenario_id) AS last FROM offs) GROUP BY scenario_id
)
SELECT o.scenario_id, o.scenario, v.trains AS trains_in_period, v.avg_wait AS avg_wait_seconds,
       2 * v.avg_wait AS effective_headway_seconds,
       CASE WHEN v.trains > 0 THEN o.period_seconds::DOUBLE / v.trains END AS nominal_headway_seconds,
       m.m AS median_wait_seconds
FROM arrival_offsets o LEFT JOIN avgs v USING (scenario_id) LEFT JOIN medians m USING (scenario_id)
"""

# The two 8 a.m. slices at C03N pooled per train (and day type for the report).
_SLICES_CTE = f"""{_GROUPED_CTE},
sliced AS (
  SELECT route_id AS train, day_type, ranges FROM grouped
  WHERE route_id IN ('3', '3X') AND stop_id = 'C03N' AND local_hour = 8
),
slice_periods AS (SELECT train, day_type, count(*) AS p FROM sliced GROUP BY train, day_type),
slice_pooled AS (SELECT train, day_type, r.lo AS lo, r.hi AS hi FROM (SELECT train, day_type, unnest(ranges) AS r FROM sliced)),
slice_knots AS (
  SELECT DISTINCT train, day_type, lo AS t FROM slice_pooled UNION SELECT DISTINCT train, day_type, hi FROM slice_pooled
),
slice_cov AS (
  SELECT k.train, k.day_type, k.t, count(r.lo) AS c
  FROM slice_knots k LEFT JOIN slice_pooled r
    ON r.train = k.train AND r.day_type = k.day_type AND r.lo < k.t AND k.t <= r.hi
  GROUP BY k.train, k.day_type, k.t
),
slice_steps AS (
  SELECT s.*, g.p, s.c * coalesce(s.t - lag(s.t) OVER w, 0) AS seg, row_number() OVER w AS i, lead(s.c) OVER w AS next_c
  FROM slice_cov s JOIN slice_periods g USING (train, day_type)
  WINDOW w AS (PARTITION BY s.train, s.day_type ORDER BY s.t)
),
slice_dist AS (
  SELECT train, day_type, t, (CASE WHEN i = 1 THEN next_c ELSE c END) / p::DOUBLE AS pdf,
         sum(seg) OVER (PARTITION BY train, day_type ORDER BY t) / (p * 3600.0) AS cdf
  FROM slice_steps
),
slice_q AS (
  SELECT train, day_type, p AS cdf,
         CASE WHEN t1 IS NULL THEN t::DOUBLE ELSE t + (p - c0) * (t1 - t) / (c1 - c0) END AS time_seconds
  FROM (SELECT d.train, d.day_type, d.t, d.cdf AS c0, q.p, lead(d.t) OVER w AS t1, lead(d.cdf) OVER w AS c1
        FROM slice_dist d, (SELECT unnest([0.25, 0.5, 0.75]) AS p) q
        WINDOW w AS (PARTITION BY d.train, d.day_type, q.p ORDER BY d.t))
  WHERE c0 <= p QUALIFY row_number() OVER (PARTITION BY train, day_type, p ORDER BY t DESC) = 1
)"""

STACKED_SERIES = f"""
{_SLICES_CTE}
SELECT train, t AS knot_seconds, pdf, cdf FROM slice_dist WHERE day_type = 'weekday'
"""

SLICE_QUARTILE_REPORT = f"""
{_SLICES_CTE},
ms AS (SELECT *, trunc(time_seconds * 1000)::BIGINT AS m FROM slice_q),
secs AS (
  SELECT *, m // 1000 + CASE WHEN m % 1000 > 500 OR (m % 1000 = 500 AND (m // 1000) % 2 = 1) THEN 1 ELSE 0 END AS sec
  FROM ms
)
SELECT train, day_type, cdf, time_seconds, printf('%d:%02d:%02d', sec // 3600, (sec % 3600) // 60, sec % 60) AS label
FROM secs
"""

STATIC_SCHEDULE_LOAD = """
SELECT 'gtfs_routes' AS table_name, count(*) AS rows FROM gtfs_routes
UNION ALL SELECT 'gtfs_stops', count(*) FROM gtfs_stops
UNION ALL SELECT 'gtfs_shapes', count(*) FROM gtfs_shapes
UNION ALL SELECT 'gtfs_trips', count(*) FROM gtfs_trips
UNION ALL SELECT 'gtfs_stop_times', count(*) FROM gtfs_stop_times
"""

FEED_CATCH_UP = """
WITH t AS (
  SELECT feed_date, count(*) AS r, count(DISTINCT coalesce(trip_uid, '')) AS k FROM feed_trips
  WHERE feed_date BETWEEN DATE '2024-11-04' AND DATE '2024-11-11' GROUP BY feed_date
),
s AS (
  SELECT feed_date, count(*) AS r, count(DISTINCT (coalesce(trip_uid, ''), coalesce(stop_id, ''))) AS k
  FROM feed_stop_times WHERE feed_date BETWEEN DATE '2024-11-04' AND DATE '2024-11-11' GROUP BY feed_date
)
SELECT coalesce(t.feed_date, s.feed_date) AS load_date, coalesce(t.r, 0) AS trip_rows_read,
       coalesce(t.k, 0) AS trip_rows_kept, coalesce(s.r, 0) AS stop_rows_read, coalesce(s.k, 0) AS stop_rows_kept
FROM t FULL OUTER JOIN s ON t.feed_date = s.feed_date
"""

# Streaming and incremental forms end equal to their batch forms.
TRIP_HISTORY_STREAM = TRIP_HISTORY
STOP_TIME_HISTORY_STREAM = STOP_TIME_HISTORY
HOURLY_WAIT_STREAM = HOURLY_AVG_WAIT_TIME
INCREMENTAL_HOURLY_REFRESH = HOURLY_AVG_WAIT_TIME

READ_DAILY_FEED_FILES = """
SELECT trip_uid, stop_id, track, arrival_time, departure_time, last_observed, marked_past, feed_date AS batch_date
FROM feed_stop_times
"""

PERIOD_WAIT_CURVE = f"""
{_HOURLY_CTE},
offs AS (
  SELECT route_id, stop_id, s, o, coalesce(lag(o) OVER w, 0) AS prev, row_number() OVER (
           PARTITION BY route_id, stop_id, s ORDER BY o DESC) AS from_end
  FROM (SELECT route_id, stop_id, s, unnest(list_append(arr, x)) - s AS o FROM hourly WHERE x IS NOT NULL
        UNION ALL SELECT route_id, stop_id, s, unnest(arr) - s FROM hourly WHERE x IS NULL)
  WINDOW w AS (PARTITION BY route_id, stop_id, s ORDER BY o)
),
vertices AS (
  SELECT route_id, stop_id, s, prev AS t, o - prev AS w, prev <= 3600 AS inside FROM offs
  UNION ALL SELECT route_id, stop_id, s, o, 0, o <= 3600 FROM offs
  UNION ALL SELECT route_id, stop_id, s, 3600, o - 3600, true FROM offs WHERE from_end = 1 AND o > 3600
  UNION ALL SELECT route_id, stop_id, s, 3600, o - 3600, false FROM offs WHERE from_end = 1 AND o > 3600
)
SELECT route_id, stop_id, {_ts('s')} AS start_timestamp,
       row_number() OVER (PARTITION BY route_id, stop_id, s ORDER BY t, w, inside DESC) - 1 AS vertex,
       t AS time_seconds, w AS wait_seconds, inside AS in_period
FROM vertices
"""

ROUTE_HEADWAY_REGULARITY = f"""
{_ARRIVALS_CTE},
gaps AS (SELECT route_id, stop_id, nxt - a AS h FROM neighbors WHERE a IS NOT NULL AND nxt IS NOT NULL AND nxt - a <= 7200)
SELECT route_id, stop_id, count(*) AS headways, avg(h) AS mean_headway_seconds, stddev_pop(h) AS stddev_headway_seconds,
       CASE WHEN avg(h) = 0 THEN NULL ELSE stddev_pop(h) / avg(h) END AS headway_cv,
       CASE WHEN sum(h) = 0 THEN NULL ELSE sum(h * h) / (2.0 * sum(h)) END AS implied_wait_seconds
FROM gaps GROUP BY route_id, stop_id
"""
