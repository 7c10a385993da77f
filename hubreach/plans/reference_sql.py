"""Reference SQL (DuckDB dialect) stating what the summary jobs return.

These statements run over the raw feed tables registered as views under their
table names.  They are written independently of the Spark plans - pairs by a
self-join on the call rank, point-in-polygon by exploded edges and a
crossing count - so that comparing the two checks both.
"""

from __future__ import annotations

WEEK_START = "2026-01-12"
WEEK_END = "2026-01-18"

TIME_SECONDS_SQL = """CASE WHEN regexp_full_match({c}, '\\s*[0-9]+\\s*:\\s*[0-9]+\\s*:\\s*[0-9]+\\s*')
  THEN (trim(split_part({c}, ':', 1))::BIGINT * 3600 + trim(split_part({c}, ':', 2))::BIGINT * 60
        + trim(split_part({c}, ':', 3))::BIGINT)::INTEGER END"""

FEED_DATE_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END"


def _t(c: str) -> str:
    return TIME_SECONDS_SQL.format(c=c)


def _d(c: str) -> str:
    return FEED_DATE_SQL.format(c=c)


# Stop-to-locality rows: one per stop and strictly containing record, or one
# null row for a stop inside none.
STOP_LOCALITY_SQL = f"""
loc AS (
  SELECT loc_code, coalesce(locality, 'not found') AS locality, geometry FROM localities
),
part_edges AS (
  SELECT loc_code, locality, pi,
         unnest(flatten(list_transform(geometry[pi], lambda r:
           list_transform(range(1, len(r)), lambda i:
             {{'ax': r[i].x, 'ay': r[i].y, 'bx': r[i + 1].x, 'by': r[i + 1].y}})))) AS e
  FROM (SELECT loc_code, locality, geometry, unnest(range(1, len(geometry) + 1)) AS pi FROM loc)
),
boxes AS (
  SELECT loc_code, min(least(e.ax, e.bx)) AS xmin, max(greatest(e.ax, e.bx)) AS xmax,
         min(least(e.ay, e.by)) AS ymin, max(greatest(e.ay, e.by)) AS ymax
  FROM part_edges GROUP BY loc_code
),
edge_tests AS (
  SELECT s.stop_id, pe.loc_code, pe.locality, pe.pi,
         ((pe.e.ay > s.stop_lat) <> (pe.e.by > s.stop_lat))
           AND (((pe.e.bx - pe.e.ax) * (s.stop_lat - pe.e.ay) - (pe.e.by - pe.e.ay) * (s.stop_lon - pe.e.ax) > 0)
                = (pe.e.by > pe.e.ay)) AS crosses,
         ((pe.e.bx - pe.e.ax) * (s.stop_lat - pe.e.ay) - (pe.e.by - pe.e.ay) * (s.stop_lon - pe.e.ax) = 0)
           AND s.stop_lon BETWEEN least(pe.e.ax, pe.e.bx) AND greatest(pe.e.ax, pe.e.bx)
           AND s.stop_lat BETWEEN least(pe.e.ay, pe.e.by) AND greatest(pe.e.ay, pe.e.by) AS touches
  FROM stops s
  JOIN boxes b ON s.stop_lon > b.xmin AND s.stop_lon < b.xmax AND s.stop_lat > b.ymin AND s.stop_lat < b.ymax
  JOIN part_edges pe ON pe.loc_code = b.loc_code
),
inside AS (
  SELECT DISTINCT stop_id, loc_code, locality FROM (
    SELECT stop_id, loc_code, locality, pi FROM edge_tests
    GROUP BY stop_id, loc_code, locality, pi
    HAVING sum(crosses::INT) % 2 = 1 AND NOT bool_or(touches)
  )
),
stop_locality AS (
  SELECT s.stop_id, i.loc_code, i.locality FROM stops s LEFT JOIN inside i ON s.stop_id = i.stop_id
)"""

# Timetable of the analysed week: typed calls of active trips with day flags.
WEEKLY_TIMETABLE_SQL = f"""
services AS (
  SELECT service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday
  FROM calendar
  WHERE {_d('start_date')} <= DATE '{WEEK_END}' AND {_d('end_date')} >= DATE '{WEEK_START}'
),
flags AS (
  SELECT t.trip_id, r.route_short_name, r.route_type, s.monday, s.tuesday, s.wednesday, s.thursday,
         s.friday, s.saturday, s.sunday,
         CASE WHEN s.monday = 1 OR s.tuesday = 1 OR s.wednesday = 1 OR s.thursday = 1 OR s.friday = 1
              THEN 1 ELSE 0 END AS weekday,
         CASE WHEN s.saturday = 1 OR s.sunday = 1 THEN 1 ELSE 0 END AS weekend
  FROM trips t JOIN services s ON t.service_id = s.service_id JOIN routes r ON r.route_id = t.route_id
),
timetable AS (
  SELECT st.trip_id, st.stop_id, st.stop_sequence, {_t('st.arrival_time')} AS arrival_time_secs,
         {_t('st.departure_time')} AS departure_time_secs, st.pickup_type, st.drop_off_type,
         f.route_short_name, f.route_type, f.monday, f.tuesday, f.wednesday, f.thursday, f.friday,
         f.saturday, f.sunday, f.weekday, f.weekend
  FROM stop_times st JOIN flags f ON st.trip_id = f.trip_id
)"""

# Stop pairs by a self-join on the rank of each call within its trip.
STOP_PAIRS_SQL = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence, arrival_time_secs,
         departure_time_secs, stop_id, pickup_type, drop_off_type) AS rn
  FROM timetable
  WHERE arrival_time_secs IS NOT NULL AND departure_time_secs IS NOT NULL AND route_short_name IS NOT NULL
),
pairs AS (
  SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, a.pickup_type AS pickup_from,
         b.drop_off_type AS drop_off_to, a.trip_id, a.route_short_name, a.route_type,
         round(greatest(b.arrival_time_secs - a.departure_time_secs, 0) / 60, 2) AS travel_time,
         a.monday, a.tuesday, a.wednesday, a.thursday, a.friday, a.saturday, a.sunday, a.weekday, a.weekend
  FROM ranked a JOIN ranked b ON a.trip_id = b.trip_id AND a.rn < b.rn
)"""

OD_PAIRS_SQL = """
od AS (
  SELECT p.*, f.loc_code AS from_loc_code, f.locality AS from_locality,
         t.loc_code AS to_loc_code, t.locality AS to_locality
  FROM pairs p
  LEFT JOIN stop_locality f ON p.from_stop_id = f.stop_id
  LEFT JOIN stop_locality t ON p.to_stop_id = t.stop_id
)"""

ROLLUP_SQL = """
level1 AS (
  SELECT route_type, route_short_name, from_loc_code, to_loc_code, from_locality, to_locality,
         weekday, weekend, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
         count(DISTINCT trip_id) AS number_of_trips, avg(travel_time) AS travel_time
  FROM od
  WHERE route_type IS NOT NULL AND route_short_name IS NOT NULL AND from_loc_code IS NOT NULL
    AND to_loc_code IS NOT NULL AND from_locality IS NOT NULL AND to_locality IS NOT NULL
  GROUP BY ALL
),
level2 AS (
  SELECT route_short_name, route_type, from_loc_code, to_loc_code, from_locality, to_locality,
         weekday, weekend, 1::BIGINT AS number_of_routes,
         quantile_cont(number_of_trips, 0.5) AS number_of_trips, avg(travel_time) AS travel_time
  FROM level1 GROUP BY route_short_name, route_type, from_loc_code, to_loc_code, from_locality,
         to_locality, weekday, weekend
),
level3 AS (
  SELECT route_type, from_loc_code, to_loc_code, from_locality, to_locality, weekday, weekend,
         count(DISTINCT route_short_name)::BIGINT AS number_of_routes, sum(number_of_trips) AS trips_sum,
         min(travel_time) AS time_min, max(travel_time) AS time_max,
         quantile_cont(travel_time, 0.5) AS time_median
  FROM level2 GROUP BY route_type, from_loc_code, to_loc_code, from_locality, to_locality, weekday, weekend
),
summary AS (
  SELECT route_type, from_loc_code, to_loc_code, from_locality, to_locality, weekday, weekend,
         number_of_routes, floor(trips_sum)::BIGINT AS number_of_trips_per_day,
         greatest(round_even(round(time_min, 9), 0), 1)::INTEGER AS travel_time_min,
         greatest(round_even(round(time_max, 9), 0), 1)::INTEGER AS travel_time_max,
         greatest(round_even(round(time_median, 9), 0), 1)::INTEGER AS travel_time_median
  FROM level3 WHERE from_loc_code <> to_loc_code
)"""

SUMMARY_CTES = ",".join([STOP_LOCALITY_SQL, WEEKLY_TIMETABLE_SQL, STOP_PAIRS_SQL, OD_PAIRS_SQL, ROLLUP_SQL])


def with_summary(select: str) -> str:
    """A statement over the CTE ``summary`` (and the others above)."""
    return f"WITH {SUMMARY_CTES}\n{select}"


STOP_LOCALITY_JOIN = f"WITH {STOP_LOCALITY_SQL}\nSELECT * FROM stop_locality"
WEEKLY_TRANSIT_SUMMARY = with_summary("SELECT * FROM summary")
OD_PATTERN_STATS = with_summary("SELECT * FROM level1")
OD_ROUTE_STATS = with_summary("SELECT * FROM level2")
OD_MODE_STATS = with_summary("SELECT * FROM level3")
STOP_PAIRS = f"WITH {WEEKLY_TIMETABLE_SQL},{STOP_PAIRS_SQL}\nSELECT * FROM pairs"

HUB = "Harbourgate"

# Summary rows touching the hub, labelled with mode, day type and other end.
HUB_ROWS_SQL = f"""
hub_rows AS (
  SELECT from_loc_code, to_loc_code, from_locality, to_locality, weekday, weekend, number_of_routes,
         number_of_trips_per_day, travel_time_min, travel_time_max, travel_time_median,
         CASE route_type WHEN 0 THEN 'Tram' WHEN 2 THEN 'Rail' WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' END AS mode,
         CASE WHEN weekday = 1 THEN 'Weekday' ELSE 'Weekend' END AS day_type,
         CASE WHEN from_locality = '{HUB}' THEN to_locality ELSE from_locality END AS locality,
         CASE WHEN from_locality = '{HUB}' THEN to_loc_code ELSE from_loc_code END AS locality_code
  FROM summary WHERE from_locality = '{HUB}' OR to_locality = '{HUB}'
),
inbound AS (SELECT * FROM hub_rows WHERE to_locality = '{HUB}'),
inbound_weekday AS (SELECT * FROM inbound WHERE day_type = 'Weekday')"""


def with_hub_rows(select: str) -> str:
    return f"WITH {SUMMARY_CTES},{HUB_ROWS_SQL}\n{select}"


HUB_CONNECTION_ROWS = with_hub_rows("SELECT * FROM hub_rows")

DIRECT_ROUTES_BY_LOCALITY = with_hub_rows(
    "SELECT locality_code, locality, sum(number_of_routes)::BIGINT AS number_of_routes "
    "FROM inbound_weekday GROUP BY locality_code, locality"
)

CONNECTED_LOCALITY_COUNTS = with_hub_rows("""
SELECT 'all' AS grouping, NULL::VARCHAR AS mode, NULL::VARCHAR AS day_type, count(DISTINCT locality)::BIGINT AS localities FROM inbound
UNION ALL SELECT 'mode', mode, NULL, count(DISTINCT locality) FROM inbound WHERE mode IS NOT NULL GROUP BY mode
UNION ALL SELECT 'day', NULL, day_type, count(DISTINCT locality) FROM inbound GROUP BY day_type
UNION ALL SELECT 'mode_day', mode, day_type, count(DISTINCT locality) FROM inbound WHERE mode IS NOT NULL GROUP BY mode, day_type""")

SERVICE_DROP_BY_MODE = with_hub_rows("""
SELECT locality, locality_code, mode, wd::BIGINT AS mode_weekday_trips, we::BIGINT AS mode_weekend_trips,
       (wd - we)::BIGINT AS mode_drop,
       CASE WHEN wd = 0 THEN NULL ELSE greatest(round_even(round((wd - we) * 100.0 / wd * 10, 9), 0) / 10, 0) END AS mode_pct_drop
FROM (SELECT locality, locality_code, mode,
             coalesce(sum(CASE WHEN day_type = 'Weekday' THEN number_of_trips_per_day END), 0) AS wd,
             coalesce(sum(CASE WHEN day_type = 'Weekend' THEN number_of_trips_per_day END), 0) AS we
      FROM inbound WHERE mode IS NOT NULL GROUP BY locality, locality_code, mode)""")

ACCESSIBILITY_METRICS = with_hub_rows("""
SELECT locality, min(locality_code) AS locality_code, sum(trips)::BIGINT AS total_weekday_trips,
       min(t) AS fastest_travel_time
FROM (SELECT locality, locality_code, mode, sum(number_of_trips_per_day) AS trips,
             quantile_cont(travel_time_median, 0.5) AS t
      FROM inbound_weekday WHERE mode IS NOT NULL GROUP BY locality, locality_code, mode)
GROUP BY locality""")

REACH_SHARE = with_hub_rows("""
SELECT 30 AS minutes, count(DISTINCT CASE WHEN travel_time_median <= 30 THEN locality_code END)::BIGINT AS reachable_codes,
       count(DISTINCT locality_code)::BIGINT AS total_codes,
       count(DISTINCT CASE WHEN travel_time_median <= 30 THEN locality_code END) / nullif(count(DISTINCT locality_code), 0) AS share
FROM inbound_weekday""")

ALL_HUBS_CONNECTED_COUNTS = with_summary("""
SELECT to_locality AS hub, count(DISTINCT from_locality)::BIGINT AS connected,
       count(DISTINCT CASE WHEN weekday = 1 THEN from_locality END)::BIGINT AS weekday_connected,
       count(DISTINCT CASE WHEN weekday = 0 THEN from_locality END)::BIGINT AS weekend_connected
FROM summary GROUP BY to_locality""")

ALL_HUBS_REACH_SHARE = with_summary("""
SELECT to_locality AS hub, count(DISTINCT CASE WHEN travel_time_median <= 30 THEN from_loc_code END)::BIGINT AS reachable_codes,
       count(DISTINCT from_loc_code)::BIGINT AS total_codes,
       count(DISTINCT CASE WHEN travel_time_median <= 30 THEN from_loc_code END) / count(DISTINCT from_loc_code) AS share
FROM summary WHERE weekday = 1 GROUP BY to_locality""")

LOCALITY_MODE_COMBO_SQL = """
combos AS (
  SELECT locality,
         CASE WHEN count(DISTINCT mode) = 1 THEN min(mode) || ' Only'
              ELSE array_to_string(list_sort(list_distinct(list(mode))), ' + ') END AS mode_combo
  FROM inbound WHERE mode IS NOT NULL GROUP BY locality
)"""

LOCALITY_MODE_COMBO = with_hub_rows("SELECT * FROM combos").replace(
    "inbound_weekday AS", LOCALITY_MODE_COMBO_SQL.strip() + ",\ninbound_weekday AS", 1
)

MODE_COMBO_COUNTS = with_hub_rows("""
SELECT mode_combo, count(*)::BIGINT AS locality_count, count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM combos GROUP BY mode_combo""").replace("inbound_weekday AS", LOCALITY_MODE_COMBO_SQL.strip() + ",\ninbound_weekday AS", 1)

TRAVEL_TIME_HISTOGRAM = with_hub_rows("""
SELECT mode, (floor(travel_time_median / 5) * 5)::INTEGER AS bin_start, count(*)::BIGINT AS rows
FROM inbound_weekday WHERE mode IS NOT NULL GROUP BY ALL""")

TRAVEL_TIME_ECDF = with_hub_rows("""
SELECT mode, locality, locality_code, travel_time_median,
       cume_dist() OVER (PARTITION BY mode ORDER BY travel_time_median) AS cume
FROM inbound_weekday WHERE mode IS NOT NULL""")

REACH_SPLIT = with_hub_rows("""
SELECT mode, locality, locality_code, travel_time_median, travel_time_median <= 30 AS reachable
FROM inbound_weekday WHERE mode IN ('Bus', 'Rail')""")

SHARED_MODE_LOCALITIES = with_hub_rows("""
SELECT locality, locality_code, mode, number_of_trips_per_day, travel_time_median
FROM inbound_weekday
WHERE mode IN ('Bus', 'Rail') AND locality IN (
  SELECT locality FROM inbound_weekday WHERE mode IN ('Bus', 'Rail')
  GROUP BY locality HAVING count(DISTINCT mode) = 2)""")

MODE_TIME_GAP = with_hub_rows("""
SELECT locality, locality_code, 'Weekday' AS day_type, bus, rail, bus - rail AS bus_minus_rail
FROM (SELECT locality, locality_code,
             quantile_cont(travel_time_median, 0.5) FILTER (WHERE mode = 'Bus') AS bus,
             quantile_cont(travel_time_median, 0.5) FILTER (WHERE mode = 'Rail') AS rail
      FROM inbound_weekday
      WHERE mode IN ('Bus', 'Rail') AND locality IN (
        SELECT locality FROM inbound_weekday WHERE mode IN ('Bus', 'Rail')
        GROUP BY locality HAVING count(DISTINCT mode) = 2)
      GROUP BY locality, locality_code)
WHERE bus IS NOT NULL AND rail IS NOT NULL""")

REACH_CURVE = with_hub_rows("""
SELECT b.mode, m.minutes::INTEGER AS minutes, count(*) FILTER (WHERE b.t <= m.minutes)::BIGINT AS within,
       count(*)::BIGINT AS total, count(*) FILTER (WHERE b.t <= m.minutes) * 100.0 / count(*) AS percent
FROM (SELECT mode, locality, min(travel_time_median) AS t FROM inbound_weekday
      WHERE mode IS NOT NULL GROUP BY mode, locality) b
CROSS JOIN (SELECT unnest(range(0, 61, 5)) AS minutes) m
GROUP BY b.mode, m.minutes""")

TRIP_DAY_FLAGS = f"WITH {WEEKLY_TIMETABLE_SQL}\nSELECT * FROM flags"

ACTIVE_SERVICES = f"WITH {WEEKLY_TIMETABLE_SQL}\nSELECT * FROM services"

STOP_PAIRS_BY_ROUTE = STOP_PAIRS

TYPED_CALENDAR = f"""
SELECT service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
       {_d('start_date')} AS start_date, {_d('end_date')} AS end_date
FROM calendar"""

TYPED_STOP_TIMES = f"""
SELECT *, {_t('arrival_time')} AS arrival_time_secs, {_t('departure_time')} AS departure_time_secs
FROM stop_times"""

SERVICE_WEEK = f"""
SELECT as_of, as_of + ((7 - isodow(as_of) + 1) % 7)::INTEGER AS week_start,
       as_of + ((7 - isodow(as_of) + 1) % 7)::INTEGER + 6 AS week_end
FROM (SELECT DISTINCT {_d('start_date')} AS as_of FROM calendar) WHERE as_of IS NOT NULL"""

ROUTE_WEEKLY_STATUS = f"""WITH {WEEKLY_TIMETABLE_SQL},
per_name AS (
  SELECT route_short_name, max(monday) AS mo, max(tuesday) AS tu, max(wednesday) AS we, max(thursday) AS th,
         max(friday) AS fr, max(saturday) AS sa, max(sunday) AS su
  FROM flags WHERE route_short_name IS NOT NULL GROUP BY route_short_name
)
SELECT route_short_name,
       CASE WHEN mo = 1 AND tu = 1 AND we = 1 AND th = 1 AND fr = 1 THEN 1 ELSE 0 END AS weekday,
       CASE WHEN sa = 1 AND su = 1 THEN 1 ELSE 0 END AS weekend
FROM per_name WHERE (mo = 1 AND tu = 1 AND we = 1 AND th = 1 AND fr = 1) OR (sa = 1 AND su = 1)"""

ACCESSIBILITY_METRICS_SQL = """
metrics AS (
  SELECT locality, min(locality_code) AS locality_code, sum(trips)::BIGINT AS total_weekday_trips,
         min(t) AS fastest_travel_time
  FROM (SELECT locality, locality_code, mode, sum(number_of_trips_per_day) AS trips,
               quantile_cont(travel_time_median, 0.5) AS t
        FROM inbound_weekday WHERE mode IS NOT NULL GROUP BY locality, locality_code, mode)
  GROUP BY locality
),
thresholds AS (
  SELECT quantile_cont(fastest_travel_time, 0.5) AS time_threshold,
         quantile_cont(total_weekday_trips, 0.5) AS trips_threshold,
         min(fastest_travel_time) AS time_min, max(fastest_travel_time) AS time_max,
         min(total_weekday_trips)::BIGINT AS trips_min, max(total_weekday_trips)::BIGINT AS trips_max
  FROM metrics
),
quadrants AS (
  SELECT m.*, q AS quadrant, (dense_rank() OVER (ORDER BY q) - 1)::INTEGER AS quadrant_code
  FROM (SELECT m.*, CASE WHEN fastest_travel_time <= time_threshold THEN 'Fast' ELSE 'Slow' END || ' + ' ||
                    CASE WHEN total_weekday_trips >= trips_threshold THEN 'Frequent' ELSE 'Infrequent' END AS q
        FROM metrics m, thresholds) m
)"""


def with_quadrants(select: str) -> str:
    return f"WITH {SUMMARY_CTES},{HUB_ROWS_SQL},{ACCESSIBILITY_METRICS_SQL}\n{select}"


ACCESSIBILITY_THRESHOLDS = with_quadrants("SELECT * FROM thresholds")
ACCESSIBILITY_QUADRANTS = with_quadrants(
    "SELECT locality, locality_code, total_weekday_trips, fastest_travel_time, quadrant, quadrant_code FROM quadrants"
)
QUADRANT_COUNTS = with_quadrants(
    "SELECT quadrant, count(DISTINCT locality)::BIGINT AS localities, "
    "count(DISTINCT locality) * 100.0 / sum(count(*)) OVER () AS percent FROM quadrants GROUP BY quadrant"
)

GAPS_SQL = """
gaps AS (
  SELECT locality, locality_code, 'Weekday' AS day_type, bus, rail, bus - rail AS bus_minus_rail
  FROM (SELECT locality, locality_code,
               quantile_cont(travel_time_median, 0.5) FILTER (WHERE mode = 'Bus') AS bus,
               quantile_cont(travel_time_median, 0.5) FILTER (WHERE mode = 'Rail') AS rail
        FROM inbound_weekday
        WHERE mode IN ('Bus', 'Rail') AND locality IN (
          SELECT locality FROM inbound_weekday WHERE mode IN ('Bus', 'Rail')
          GROUP BY locality HAVING count(DISTINCT mode) = 2)
        GROUP BY locality, locality_code)
  WHERE bus IS NOT NULL AND rail IS NOT NULL
)"""


def with_gaps(select: str) -> str:
    return f"WITH {SUMMARY_CTES},{HUB_ROWS_SQL},{GAPS_SQL}\n{select}"


MODE_GAP_CUMULATIVE = with_gaps("""
SELECT day_type, locality, locality_code, bus_minus_rail,
       row_number() OVER (ORDER BY bus_minus_rail, locality, locality_code)::BIGINT AS cum_count,
       row_number() OVER (ORDER BY bus_minus_rail, locality, locality_code) * 100.0 / count(*) OVER () AS cum_percent
FROM gaps""")

MODE_GAP_SCALED = with_gaps("""
SELECT locality, locality_code, bus_minus_rail,
       CASE WHEN max(bus_minus_rail) OVER () = min(bus_minus_rail) OVER () THEN 0.5
            ELSE (bus_minus_rail - min(bus_minus_rail) OVER ())
                 / (max(bus_minus_rail) OVER () - min(bus_minus_rail) OVER ()) END AS scaled
FROM gaps""")

FASTER_MODE_LABEL = with_gaps("""
SELECT locality, locality_code, bus_minus_rail,
       CASE WHEN bus_minus_rail < 0 THEN 'Bus is faster by ' || round_even(abs(bus_minus_rail), 0)::BIGINT || ' min'
            WHEN bus_minus_rail > 0 THEN 'Train is faster by ' || round_even(abs(bus_minus_rail), 0)::BIGINT || ' min'
            ELSE 'Bus and Train have same time' END AS faster_text
FROM gaps""")

MODE_WEEKEND_DROP = with_hub_rows("""
SELECT mode, wd AS weekday_localities, we AS weekend_localities, (wd - we) * 100.0 / wd AS pct_drop
FROM (SELECT mode,
             max(CASE WHEN day_type = 'Weekday' THEN n END)::BIGINT AS wd,
             max(CASE WHEN day_type = 'Weekend' THEN n END)::BIGINT AS we
      FROM (SELECT mode, day_type, count(DISTINCT locality) AS n FROM inbound
            WHERE mode IS NOT NULL GROUP BY mode, day_type)
      GROUP BY mode)""")

SERVICE_DROP_BY_LOCALITY = with_hub_rows("""
SELECT locality, wd::BIGINT AS weekday_trips, we::BIGINT AS weekend_trips, (wd - we)::BIGINT AS drop,
       CASE WHEN wd = 0 THEN NULL ELSE greatest(round_even(round((wd - we) * 100.0 / wd * 10, 9), 0) / 10, 0) END AS pct_drop
FROM (SELECT locality,
             coalesce(sum(CASE WHEN day_type = 'Weekday' THEN number_of_trips_per_day END), 0) AS wd,
             coalesce(sum(CASE WHEN day_type = 'Weekend' THEN number_of_trips_per_day END), 0) AS we
      FROM inbound WHERE mode IS NOT NULL GROUP BY locality)""")

TYPED_STOPS = "SELECT * FROM stops"
TYPED_TRIPS = "SELECT * FROM trips"
TYPED_ROUTES = "SELECT * FROM routes"
TYPED_SHAPES = "SELECT * FROM shapes"
TYPED_CALENDAR_DATES = f"SELECT service_id, {_d('date')} AS date, exception_type FROM calendar_dates"

FEED_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
    for t in ["stops", "routes", "trips", "stop_times", "calendar", "calendar_dates", "shapes"]
)

ACTIVE_TRIPS = f"""WITH {WEEKLY_TIMETABLE_SQL}
SELECT t.trip_id, t.route_id, t.service_id, t.direction_id, s.monday, s.tuesday, s.wednesday, s.thursday,
       s.friday, s.saturday, s.sunday
FROM trips t JOIN services s ON t.service_id = s.service_id"""

ROUTE_TRIPS = f"""WITH {WEEKLY_TIMETABLE_SQL}
SELECT t.trip_id, t.route_id, r.agency_id, r.route_short_name, r.route_type, t.service_id, t.direction_id,
       s.monday, s.tuesday, s.wednesday, s.thursday, s.friday, s.saturday, s.sunday
FROM trips t JOIN services s ON t.service_id = s.service_id JOIN routes r ON r.route_id = t.route_id"""

WEEKLY_TIMETABLE = f"WITH {WEEKLY_TIMETABLE_SQL}\nSELECT * FROM timetable"

BOUNDARY_NORMALIZE = "SELECT loc_code, coalesce(locality, 'not found') AS locality, geometry FROM localities"

HUB_GEOMETRY = f"""SELECT loc_code, locality, record_no, geometry FROM localities
WHERE locality = '{HUB}' ORDER BY record_no LIMIT 1"""

MODE_COMBO_WEEKEND_DROP = with_hub_rows("""
SELECT mode_combo, wd AS weekday_localities, we AS weekend_localities,
       round_even(round((wd - we) * 1000.0 / wd, 9), 0) / 10 AS pct_diff
FROM (SELECT c.mode_combo,
             nullif(count(DISTINCT CASE WHEN i.day_type = 'Weekday' THEN i.locality END), 0)::BIGINT AS wd,
             nullif(count(DISTINCT CASE WHEN i.day_type = 'Weekend' THEN i.locality END), 0)::BIGINT AS we
      FROM inbound i JOIN combos c ON i.locality = c.locality GROUP BY c.mode_combo)""").replace(
    "inbound_weekday AS", LOCALITY_MODE_COMBO_SQL.strip() + ",\ninbound_weekday AS", 1
)

HUB_LEG_REACH = f"""WITH RECURSIVE {SUMMARY_CTES},
edges AS (SELECT DISTINCT from_loc_code AS src, to_loc_code AS dst FROM summary WHERE weekday = 1),
targets AS (
  SELECT from_loc_code AS code FROM summary WHERE from_locality = '{HUB}'
  UNION SELECT to_loc_code FROM summary WHERE to_locality = '{HUB}'
),
walk(code, legs) AS (
  SELECT code, 0 FROM targets
  UNION
  SELECT e.src, w.legs + 1 FROM walk w JOIN edges e ON e.dst = w.code WHERE w.legs < 3
)
SELECT code AS loc_code, min(legs)::INTEGER AS legs FROM walk
WHERE code NOT IN (SELECT code FROM targets) GROUP BY code"""

ROUTE_STATUS_JOIN = f"""WITH {WEEKLY_TIMETABLE_SQL},
rt AS (
  SELECT t.trip_id, t.route_id, r.agency_id, r.route_short_name, r.route_type, t.service_id, t.direction_id,
         s.monday, s.tuesday, s.wednesday, s.thursday, s.friday, s.saturday, s.sunday
  FROM trips t JOIN services s ON t.service_id = s.service_id JOIN routes r ON r.route_id = t.route_id
),
per_name AS (
  SELECT route_short_name,
         CASE WHEN max(monday) = 1 AND max(tuesday) = 1 AND max(wednesday) = 1 AND max(thursday) = 1
                   AND max(friday) = 1 THEN 1 ELSE 0 END AS wd,
         CASE WHEN max(saturday) = 1 AND max(sunday) = 1 THEN 1 ELSE 0 END AS we
  FROM rt WHERE route_short_name IS NOT NULL GROUP BY route_short_name
)
SELECT rt.*, p.wd AS route_weekday, p.we AS route_weekend
FROM rt LEFT JOIN (SELECT * FROM per_name WHERE wd = 1 OR we = 1) p ON rt.route_short_name = p.route_short_name"""

OD_PAIRS = f"WITH {STOP_LOCALITY_SQL},{WEEKLY_TIMETABLE_SQL},{STOP_PAIRS_SQL},{OD_PAIRS_SQL}\nSELECT * FROM od"

QUADRANT_BY_MODE_COMBO = with_quadrants("""
SELECT c.mode_combo, q.quadrant, count(DISTINCT q.locality_code)::BIGINT AS localities
FROM quadrants q LEFT JOIN (
  SELECT locality_code,
         CASE WHEN count(DISTINCT mode) = 1 THEN min(mode) || ' Only'
              ELSE array_to_string(list_sort(list_distinct(list(mode))), ' + ') END AS mode_combo
  FROM inbound_weekday WHERE mode IS NOT NULL GROUP BY locality, locality_code
) c ON q.locality_code = c.locality_code
GROUP BY c.mode_combo, q.quadrant""")

ALL_HUBS_SERVICE_DROP = with_summary("""
SELECT hub, locality, wd::BIGINT AS weekday_trips, we::BIGINT AS weekend_trips, (wd - we)::BIGINT AS drop,
       CASE WHEN wd = 0 THEN NULL ELSE greatest(round_even(round((wd - we) * 100.0 / wd * 10, 9), 0) / 10, 0) END AS pct_drop
FROM (SELECT to_locality AS hub, from_locality AS locality,
             coalesce(sum(CASE WHEN weekday = 1 THEN number_of_trips_per_day END), 0) AS wd,
             coalesce(sum(CASE WHEN weekday = 0 THEN number_of_trips_per_day END), 0) AS we
      FROM summary WHERE route_type IN (0, 2, 3, 4) GROUP BY to_locality, from_locality)""")

# Query name -> statement, for every query whose result the SQL states.
BY_QUERY = {
    "weekly_transit_summary": WEEKLY_TRANSIT_SUMMARY,
    "summary_csv_roundtrip": WEEKLY_TRANSIT_SUMMARY,
    "stop_locality_join": STOP_LOCALITY_JOIN,
    "stop_pairs_by_route": STOP_PAIRS_BY_ROUTE,
    "od_pattern_stats": OD_PATTERN_STATS,
    "od_route_stats": OD_ROUTE_STATS,
    "od_mode_stats": OD_MODE_STATS,
    "active_services": ACTIVE_SERVICES,
    "trip_day_flags": TRIP_DAY_FLAGS,
    "hub_connection_rows": HUB_CONNECTION_ROWS,
    "direct_routes_by_locality": DIRECT_ROUTES_BY_LOCALITY,
    "connected_locality_counts": CONNECTED_LOCALITY_COUNTS,
    "service_drop_by_mode": SERVICE_DROP_BY_MODE,
    "accessibility_metrics": ACCESSIBILITY_METRICS,
    "reach_share": REACH_SHARE,
    "all_hubs_connected_counts": ALL_HUBS_CONNECTED_COUNTS,
    "all_hubs_reach_share": ALL_HUBS_REACH_SHARE,
    "locality_mode_combo": LOCALITY_MODE_COMBO,
    "mode_combo_counts": MODE_COMBO_COUNTS,
    "travel_time_histogram": TRAVEL_TIME_HISTOGRAM,
    "travel_time_ecdf": TRAVEL_TIME_ECDF,
    "reach_split": REACH_SPLIT,
    "shared_mode_localities": SHARED_MODE_LOCALITIES,
    "mode_time_gap": MODE_TIME_GAP,
    "reach_curve": REACH_CURVE,
    "typed_calendar": TYPED_CALENDAR,
    "typed_stop_times": TYPED_STOP_TIMES,
    "service_week": SERVICE_WEEK,
    "route_weekly_status": ROUTE_WEEKLY_STATUS,
    "accessibility_thresholds": ACCESSIBILITY_THRESHOLDS,
    "accessibility_quadrants": ACCESSIBILITY_QUADRANTS,
    "quadrant_counts": QUADRANT_COUNTS,
    "mode_gap_cumulative": MODE_GAP_CUMULATIVE,
    "mode_gap_scaled": MODE_GAP_SCALED,
    "faster_mode_label": FASTER_MODE_LABEL,
    "mode_weekend_drop": MODE_WEEKEND_DROP,
    "service_drop_by_locality": SERVICE_DROP_BY_LOCALITY,
    "typed_stops": TYPED_STOPS,
    "typed_trips": TYPED_TRIPS,
    "typed_routes": TYPED_ROUTES,
    "typed_shapes": TYPED_SHAPES,
    "typed_calendar_dates": TYPED_CALENDAR_DATES,
    "feed_table_counts": FEED_TABLE_COUNTS,
    "active_trips": ACTIVE_TRIPS,
    "route_trips": ROUTE_TRIPS,
    "weekly_timetable": WEEKLY_TIMETABLE,
    "boundary_normalize": BOUNDARY_NORMALIZE,
    "hub_geometry": HUB_GEOMETRY,
    "mode_combo_weekend_drop": MODE_COMBO_WEEKEND_DROP,
    "hub_leg_reach": HUB_LEG_REACH,
    "route_status_join": ROUTE_STATUS_JOIN,
    "od_pairs": OD_PAIRS,
    "quadrant_by_mode_combo": QUADRANT_BY_MODE_COMBO,
    "all_hubs_service_drop": ALL_HUBS_SERVICE_DROP,
}
