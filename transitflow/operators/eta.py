"""When will a vehicle reach the stops ahead of it?  And how far off are such predictions?

A vehicle's position is placed on the link between two stops of its trip pattern.
What remains of that link, and the links after it, take their usual time, as
observed on the same kind of day at the same hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions import geo
from transitflow.functions import timefmt as tf
from transitflow.operators import arrivals as A
from transitflow.operators.network import broadcast_if_small, trip_stop_visits
from transitflow.operators.reports import arrivals_in_runs, run_pings

FALLBACK_SPEED_M_PER_S = 20_000 / 3600.0
RUN = ["vehicle_id", "trip_id", "run_start"]
LINK = ["trip_id", "from_stop_id", "to_stop_id"]


def has_position() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def patterns(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Each trip's stops with known places, in order: an array ``calls`` of stop_sequence, stop_id, stop_lat and stop_lon."""
    placed = trip_stop_visits(stop_times, stops).where(
        F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull() & ~((F.col("stop_lat") == 0) & (F.col("stop_lon") == 0))
    )
    call = F.struct("stop_sequence", "stop_id", "stop_lat", "stop_lon")
    return placed.groupBy("trip_id").agg(F.array_sort(F.collect_set(call)).alias("calls"))


def pattern_links(trips: DataFrame) -> DataFrame:
    """The links between neighbouring stops of :func:`patterns`, numbered from 0, with their length."""
    pairs = F.arrays_zip(F.slice("calls", 1, F.size("calls") - 1).alias("a"), F.slice("calls", 2, F.size("calls") - 1).alias("b"))
    links = trips.where(F.size("calls") > 1).select("trip_id", F.posexplode(pairs).alias("link", "p"))
    a, b = F.col("p.a"), F.col("p.b")
    length = geo.distance_m(a["stop_lat"], a["stop_lon"], b["stop_lat"], b["stop_lon"])
    return links.select("trip_id", "link", a["stop_id"].alias("from_stop_id"), b["stop_id"].alias("to_stop_id"), length.alias("length_m"))


def usual_seconds(arrivals: DataFrame, links: DataFrame, hours: DataFrame, leave_out: bool) -> DataFrame:
    """Usual seconds of a trip's links at given hours: an array ``usual`` per trip_id, date_key and hour.

    ``hours`` holds those three columns.  A link's time is the mean of all
    segments seen on the same kind of day (weekday or weekend) and at the same
    hour, else at any time, else its length at 20 km/h.  With ``leave_out`` the
    segments of the date itself don't count.  Sums and counts per date are taken
    from the totals, so any number of dates costs one pass over the segments.
    """
    departed = tf.local_date("depart_timestamp")
    daily = A.segments(arrivals).groupBy(
        *LINK, departed.alias("date_key"), tf.is_weekend(departed).alias("is_weekend"), tf.local_hour("depart_timestamp").alias("hour")
    ).agg(F.sum("seconds").alias("s"), F.count(F.lit(1)).alias("n"))
    asked = hours.join(links, "trip_id").withColumn("is_weekend", tf.is_weekend("date_key"))
    means = []
    for name, when in (("at_hour", ["is_weekend", "hour"]), ("at_any_time", [])):
        sums = daily.groupBy(*LINK, *when).agg(F.sum("s").alias("all_s"), F.sum("n").alias("all_n"))
        asked = asked.join(sums, [*LINK, *when], "left")
        if leave_out:
            own = daily.groupBy(*LINK, "date_key", *when).agg(F.sum("s").alias("own_s"), F.sum("n").alias("own_n"))
            asked = asked.join(own, [*LINK, "date_key", *when], "left")
        else:
            asked = asked.withColumns({"own_s": F.lit(0.0), "own_n": F.lit(0)})
        left = F.col("all_n") - F.coalesce("own_n", F.lit(0))
        mean = F.when(left > 0, (F.col("all_s") - F.coalesce("own_s", F.lit(0.0))) / left)
        asked = asked.withColumn(name, mean).drop("all_s", "all_n", "own_s", "own_n")
        means.append(F.col(name))
    seconds = F.coalesce(*means, F.col("length_m") / FALLBACK_SPEED_M_PER_S)
    ordered = F.array_sort(F.collect_list(F.struct("link", seconds.alias("s"))))
    return asked.groupBy("trip_id", "date_key", "hour").agg(F.transform(ordered, lambda x: x["s"]).alias("usual"))


def run_arrivals(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The arrivals of each run, in order of time: an array ``reached`` of at, stop_sequence and stop_id."""
    spans = runs.groupBy(*RUN).agg(F.max("timestamp").alias("run_end"))
    found = arrivals_in_runs(spans, arrivals.select("vehicle_id", "trip_id", "arrival_timestamp", "stop_sequence", "stop_id"))
    row = F.struct(F.col("arrival_timestamp").alias("at"), "stop_sequence", "stop_id")
    return found.groupBy(*RUN).agg(F.array_sort(F.collect_list(row)).alias("reached"))


def predictions(pings: DataFrame, reached: DataFrame, arrivals: DataFrame, trips: DataFrame, leave_out: bool = False) -> DataFrame:
    """For each ping a row per stop ahead: stops_ahead, stop_id, stop_sequence and eta_seconds.

    ``pings`` have a run, an instant and a position, ``reached`` is
    :func:`run_arrivals` and ``trips`` :func:`patterns`.  A ping lies on the
    link for which the way over it is the least detour, of those from the stop
    last reached in the run on, so that a loop or a street used both ways can't
    confuse it.  Its share of the link that remains is judged by the distances
    to both ends.  stops_ahead counts in stop sequences from the link's start.
    A run that has reached its last stop has nothing ahead.
    """
    pings = pings.withColumns({"date_key": tf.local_date("timestamp"), "hour": tf.local_hour("timestamp")})
    hours = pings.select("trip_id", "date_key", "hour").distinct()
    usual = usual_seconds(arrivals, pattern_links(trips), hours, leave_out)
    def length(b: Column, i: Column) -> Column:
        a = F.col("calls")[i]
        return geo.distance_m(a["stop_lat"], a["stop_lon"], b["stop_lat"], b["stop_lon"])

    trips = trips.withColumn("lengths", F.transform(F.slice("calls", 2, F.size("calls")), length))
    rows = pings.join(broadcast_if_small(trips), "trip_id").join(usual, ["trip_id", "date_key", "hour"]).join(reached, RUN, "left")
    past = F.filter("reached", lambda r: r["at"] <= F.col("timestamp"))
    angles = F.transform("calls", lambda c: geo.haversine_a(F.col("latitude"), F.col("longitude"), c["stop_lat"], c["stop_lon"]))
    seen = F.struct(
        F.coalesce(F.try_element_at(past, F.lit(-1))["stop_sequence"], F.lit(-1)).alias("since"),
        F.transform(angles, geo.distance_m_from_a).alias("metres"),
    )

    def least_detour(seen: Column) -> Column:
        def detour(length: Column, i: Column) -> Column:
            to_a, to_b = seen["metres"][i], seen["metres"][i + 1]
            way = F.struct((to_a + to_b - length).alias("m"), i.alias("link"), to_a.alias("to_a"), to_b.alias("to_b"))
            return F.when(F.col("calls")[i]["stop_sequence"] >= seen["since"], way)

        return F.array_min(F.transform("lengths", detour))

    # The distances are bound to a name inside one expression, or each link would compute all of them anew.  For the same
    # reason no filter follows: a ping without a link has no stops ahead.
    rows = rows.withColumn("_way", F.transform(F.array(seen), least_detour)[0])
    link, to_a, to_b = (F.col("_way")[c] for c in ("link", "to_a", "to_b"))
    remains = F.when(to_a + to_b > 0, to_b / (to_a + to_b)).otherwise(0.0)
    ahead = rows.select(
        *RUN, "timestamp", "reached", "usual", link.alias("_link"), (remains * F.col("usual")[link]).alias("_rest"),
        F.col("calls")[link]["stop_sequence"].alias("_n"), F.posexplode(F.slice("calls", link + 2, F.size("calls"))).alias("_k", "_call"),
    )
    whole_links = F.aggregate(F.slice("usual", F.col("_link") + 2, F.col("_k")), F.lit(0.0), lambda total, s: total + s)
    return ahead.select(
        *RUN, "timestamp", "reached", (F.col("_call.stop_sequence") - F.col("_n")).alias("stops_ahead"),
        F.col("_call.stop_id").alias("stop_id"), F.col("_call.stop_sequence").alias("stop_sequence"),
        (F.col("_rest") + whole_links).alias("eta_seconds"),
    )


def arrival_eta_prediction(fact: DataFrame, arrivals: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """When each vehicle will reach the stops ahead of it, by its latest ping with a position.

    Only what happened in the vehicle's present run counts as reached, so a
    trip driven earlier or on another day has no say.
    """
    runs = run_pings(fact)
    row = F.struct("timestamp", "trip_id", "latitude", "longitude", "run_start")
    latest = runs.where(has_position()).groupBy("vehicle_id").agg(F.max(row).alias("p")).select("vehicle_id", "p.*")
    found = predictions(latest, run_arrivals(runs, arrivals), arrivals, patterns(stop_times, stops))
    when = F.timestamp_micros(F.unix_micros("timestamp") + (F.col("eta_seconds") * 1_000_000).cast("long"))
    return found.select(
        "vehicle_id", "trip_id", F.col("timestamp").alias("as_of"), "stops_ahead", "stop_id", "stop_sequence", "eta_seconds",
        when.alias("predicted_arrival"),
    )


def arrival_eta_backtest(fact: DataFrame, arrivals: DataFrame, stop_times: DataFrame, stops: DataFrame, dates: list) -> DataFrame:
    """How many seconds predictions miss by, per trip pattern and number of stops ahead.

    Every distinct ping of the tested ``dates`` is predicted from, with the
    usual times of all other dates.  A prediction counts if the vehicle then
    reaches the stop in the same run; the first arrival from the ping's instant
    on is the truth.  Ping and truth meet through the run's list of arrivals,
    so pings are never paired with each other's arrivals.
    """
    runs = run_pings(fact)
    tested = runs.where(has_position() & tf.local_date("timestamp").isin(*dates))
    pings = tested.select(*RUN, "timestamp", "latitude", "longitude").distinct()
    found = predictions(pings, run_arrivals(runs, arrivals), arrivals, patterns(stop_times, stops), leave_out=True)
    then = F.filter("reached", lambda r: (r["stop_id"] == F.col("stop_id")) & (r["at"] >= F.col("timestamp")))
    scored = found.withColumn("_at", F.get(then, F.lit(0))["at"])
    miss = F.abs(F.col("eta_seconds") - tf.seconds_between("_at", "timestamp"))
    errors = scored.groupBy("trip_id", "stops_ahead").agg(F.count("_at").alias("predictions"), F.avg(miss).alias("mean_abs_error_s"))
    return errors.where("predictions > 0")
