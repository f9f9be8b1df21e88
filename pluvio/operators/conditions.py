"""Current conditions: what the latest answers of four feeds say at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.parsing import parse_daily_tm, parse_hourly_tm, parse_number

# Fallbacks when no feed gives a value: 20 °C, 0 mm, 60 %, 2 m/s, 1013 hPa, clear sky.
DEFAULTS = {"temperature": 20.0, "precipitation": 0.0, "humidity": 60.0, "wind_speed": 2.0,
            "pressure": 1013.0, "sky": "맑음"}
# How long a feed's answer stays usable.
MAX_AGE = {"nowcast": "2 hours", "daily": "36 hours", "hourly": "3 hours", "forecast": "6 hours"}
READING = "valid_time timestamp_ntz, temperature double, precipitation double, humidity double, wind_speed double, pressure double, sky string"
# Item fields of the two observation services.
OBSERVED = {"asos_daily": ("daily", ("avgTa", "sumRn", "avgRhm", "avgWs", "avgPs")), "asos_hourly": ("hourly", ("ta", "rn", "hm", "ws", "pa"))}


def observed_readings(items: DataFrame) -> DataFrame:
    """Observation service items as ``response_id``, ``feed`` and reading columns; items without a valid time go."""
    tm, out = F.col("fields")["tm"], None
    for service, (feed, codes) in OBSERVED.items():
        time = parse_daily_tm(tm).cast("timestamp_ntz") if feed == "daily" else parse_hourly_tm(tm)
        values = [parse_number(F.col("fields")[c]).alias(n) for c, n in zip(codes, DEFAULTS, strict=False)]
        rows = items.where(F.col("service") == service).select("response_id", F.lit(feed).alias("feed"), time.alias("valid_time"), *values)
        out = rows if out is None else out.unionByName(rows)
    return out.where("valid_time is not null")


def feed_answers(responses: DataFrame, items: DataFrame, wide: DataFrame, zone: str = "Asia/Seoul") -> DataFrame:
    """``station_id``, ``feed``, ``known_at`` (local time) and the ``readings`` of every response that has any.

    ``items`` are the flattened responses and ``wide`` their pivoted nowcast and forecast rows.
    """
    rows = observed_readings(items).unionByName(wide.drop("nx", "ny"), allowMissingColumns=True)
    names = [f.split()[0] for f in READING.split(", ")]
    grouped = rows.where("valid_time is not null").groupBy("response_id", "feed").agg(F.collect_list(F.struct(*names)).alias("readings"))
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), F.col("fetched_at").cast("timestamp_ntz"))
    return grouped.join(responses.select("response_id", "station_id", local.alias("known_at")), "response_id")


def _last_until(readings: Column, time: Column) -> Column:
    return F.array_max(F.filter(readings, lambda r: r["valid_time"] <= time))


def _first_from(readings: Column, time: Column) -> Column:
    return F.array_min(F.filter(readings, lambda r: r["valid_time"] >= time))


def fuse_conditions(requests: DataFrame, answers: DataFrame, max_age: dict[str, str] = MAX_AGE) -> DataFrame:
    """The conditions at each requested ``station_id`` and ``as_of``, from what was known by then.

    Answers and requests of a station are put in one order of time, and the
    last answer of each feed is carried forward to the requests.  An answer
    older than ``max_age`` counts as none.  Of the nowcast, the daily and the
    hourly feed the last reading up to ``as_of`` counts, of the forecast the
    first from then on.

    The fused values are the nowcast's, with pressure from the hourly feed, sky
    from the forecast, and fixed fallbacks.  The other feeds' values stand
    beside them, and ``feeds`` lists those that answered.  A request that no
    feed answers gives no row.
    """
    answer = F.struct("known_at", "readings")
    events = answers.select("station_id", F.col("known_at").alias("at"), F.lit(False).alias("asked"), "response_id",
                            *[F.when(F.col("feed") == f, answer).alias(f) for f in max_age])
    events = events.unionByName(requests.select("station_id", F.col("as_of").alias("at"), F.lit(True).alias("asked")), allowMissingColumns=True)
    so_far = Window.partitionBy("station_id").orderBy("at", "asked", "response_id").rowsBetween(Window.unboundedPreceding, 0)
    known = events.select("station_id", "at", "asked", *[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in max_age]).where("asked")

    def current(feed: str) -> Column:
        fresh = F.col(f"{feed}.known_at") >= F.col("at") - F.expr(f"INTERVAL {max_age[feed]}")
        pick = _first_from if feed == "forecast" else _last_until
        return F.when(fresh, pick(F.col(f"{feed}.readings"), F.col("at"))).alias(feed)

    now = known.select("station_id", F.col("at").alias("as_of"), *[current(f) for f in max_age])
    sources = {"pressure": "hourly", "sky": "forecast"}
    fused = [F.coalesce(F.col(f"{sources.get(c, 'nowcast')}.{c}"), F.lit(v)).alias(c) for c, v in DEFAULTS.items()]
    beside = {"nowcast": ["valid_time"], "daily": ["temperature", "precipitation", "humidity", "wind_speed"],
              "hourly": ["temperature", "precipitation", "humidity"], "forecast": ["valid_time", "temperature"]}
    feeds = F.array_compact(F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in max_age]))
    return now.select("station_id", "as_of", *fused, feeds.alias("feeds"),
                      *[F.col(f"{f}.{c}").alias(f"{f}_{c.removeprefix('valid_')}") for f, cs in beside.items() for c in cs]).where(F.size("feeds") > 0)
