"""Reports over the price history: how long flats stay listed, and what a short walk is worth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.rounding import percent_half_away, price_per_meter_double
from kvartal.functions.wall_clock import wall_clock
from kvartal.operators.history import active_flats
from kvartal.operators.quantiles import exact_median

#: Upper ends of the walking bands in minutes, in order; the last band is open.
WALK_BANDS = ((5, "0-5"), (10, "6-10"), (15, "11-15"), (None, "16+"))


def flat_lifetimes(history: DataFrame, day: dt.date) -> DataFrame:
    """Each flat's days on the market up to ``day``, its listings, price changes and discount.

    A version is on the market from the date it starts to the one before it ends. Versions that meet
    or overlap are one listing. One window over each flat's few versions finds all of it.
    """
    known = history.where(F.col("effective_from") < wall_clock(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())))
    in_order = Window.partitionBy("flat_hash").orderBy("effective_from", "id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    first, last = F.to_date("effective_from"), F.least(F.date_sub(F.to_date("effective_to"), 1), F.lit(day))
    spans = known.select(
        "flat_hash", "id", "effective_from", "price", first.alias("first"), F.when(first <= last, last).alias("last")
    ).withColumns({"seen_to": F.max("last").over(before), "old_price": F.lag("price").over(in_order)})
    # Dates of this version that no earlier one had.
    new_from = F.greatest("first", F.date_add("seen_to", 1))
    days = F.when(F.col("last") >= new_from, F.datediff("last", new_from) + 1).otherwise(0)
    starts = F.col("last").isNotNull() & (F.col("seen_to").isNull() | (F.col("first") > F.date_add("seen_to", 1)))
    order = F.struct("effective_from", "id")
    flats = spans.groupBy("flat_hash").agg(
        F.min("first").alias("first_date"),
        F.sum(days).alias("days_listed"),
        F.count_if(starts).alias("listings"),
        F.count_if(~F.col("price").eqNullSafe(F.col("old_price")) & F.col("old_price").isNotNull()).alias("price_changes"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.coalesce(F.max("last") == F.lit(day), F.lit(False)).alias("is_listed"),
    )
    discount = F.col("first_price") - F.col("last_price")
    percent = percent_half_away(discount, F.col("first_price")).cast("decimal(12,2)")
    return flats.select(
        "flat_hash", "first_date", "days_listed", "listings", "price_changes", "first_price", "last_price",
        discount.alias("discount"), percent.alias("discount_percent"), "is_listed",
    )


def district_time_on_market(history: DataFrame, day: dt.date) -> DataFrame:
    """How many days a flat typically stays listed in each district, by the Kaplan-Meier median.

    A listing is an unbroken run of dates on the market up to ``day``. Those still on the market count
    as lasting at least that long. Listings that begin on the first date of the history are left out,
    as they may have begun earlier.
    """
    began = history.agg(F.min(F.to_date("effective_from"))).first()[0]
    midnight = wall_clock(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    last = F.least(F.date_sub(F.to_date("effective_to"), 1), F.lit(day))
    in_order = Window.partitionBy("flat_hash").orderBy("effective_from", "id")
    spans = (
        history.where(F.col("effective_from") < midnight)
        .select(
            "flat_hash", "id", "effective_from", "okrug", "district",
            F.to_date("effective_from").alias("first"), last.alias("last"),
        )
        .where("first <= last")
        .withColumn("seen_to", F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("starts", F.col("seen_to").isNull() | (F.col("first") > F.date_add("seen_to", 1)))
        .withColumn("listing", F.count_if("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # Of the versions on the first date, the latest one says where the flat is.
    earliest_date = -F.unix_date("first")
    place = F.max_by(F.struct("okrug", "district"), F.struct(earliest_date, "effective_from", "id"))
    listings = spans.groupBy("flat_hash", "listing").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), place.alias("place")
    )
    lengths = (
        listings.where(F.col("first") > F.lit(began))
        .groupBy("place.okrug", "place.district", (F.datediff("last", "first") + 1).cast("long").alias("length"))
        .agg(F.count("*").alias("n"), F.count_if(F.col("last") < F.lit(day)).alias("ended"))
    )
    # At most one row for each length.
    by_length = Window.partitionBy("okrug", "district").orderBy("length")
    at_risk = F.sum("n").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return (
        lengths.withColumn("at_risk", at_risk)
        .withColumn("left", left)
        .groupBy("okrug", "district")
        .agg(
            F.sum("n").alias("listings"),
            F.sum("ended").alias("ended"),
            F.min(F.when(F.col("left") <= 0.5 + 1e-9, F.col("length"))).alias("median_days"),
        )
    )


def station_walk_premium(history: DataFrame) -> DataFrame:
    """Median price per m² by walking time to each station, against the station's farthest band."""
    number, name = F.lit(len(WALK_BANDS) - 1), F.lit(WALK_BANDS[-1][1])
    for i, (limit, label) in reversed(list(enumerate(WALK_BANDS[:-1]))):
        near = F.col("metro_min") <= limit
        number, name = F.when(near, i).otherwise(number), F.when(near, label).otherwise(name)
    flats = active_flats(history).where(
        "metro_name is not null and metro_min is not null and metro_type = 'walk' and area > 0"
    )
    flats = flats.select(
        "metro_name", number.alias("band"), name.alias("walk_band"), "flat_hash", "id",
        price_per_meter_double(F.col("price"), F.col("area")).alias("price_per_meter"),
    )
    keys = ["metro_name", "band", "walk_band"]
    medians = exact_median(flats, keys, "price_per_meter")
    medians = medians.withColumn("median_price_per_meter", F.bround("median", 0).cast("bigint"))
    by_station = Window.partitionBy("metro_name")  # at most one row for each band
    farthest = F.max_by("median_price_per_meter", "band").over(by_station)
    premium = percent_half_away(F.col("median_price_per_meter") - F.col("farthest"), F.col("farthest"))
    return (
        flats.groupBy(*keys)
        .agg(F.count("*").alias("total_flats"))
        .join(medians.withColumn("farthest", farthest), keys)
        .select(
            "metro_name", "walk_band", "total_flats", "median_price_per_meter",
            premium.cast("decimal(12,2)").alias("premium_percent"),
        )
    )


def district_price_index(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """A daily price-per-m² index of each district that only flats listed before can move.

    It starts at 100 and follows the geometric mean of what repeat flats ask per m² against the last
    date on which they were listed. A flat counts once a date, by its latest started version. Prices
    move only on dates when a version begins, so flats aren't expanded by day: changes are summed by
    district and date, and only those sums run through the calendar.
    """
    begins = F.greatest(F.to_date("effective_from"), F.lit(first))
    ends = F.least(F.to_date("effective_to"), F.lit(last + dt.timedelta(days=1)))
    versions = history.where("price > 0 and area > 0").select(
        "flat_hash", "okrug", "district", (F.col("price") / F.col("area").cast("double")).alias("price_per_meter"),
        begins.alias("begins"), ends.alias("ends"), F.struct("effective_from", "id").alias("started"),
    ).where("begins < ends")
    # Between two of its own dates a flat's version stays the same.
    dates = versions.select("flat_hash", F.explode(F.array("begins", "ends")).alias("date")).distinct()
    by_flat = Window.partitionBy("flat_hash").orderBy("date")
    spans = (
        dates.withColumn("until", F.lead("date").over(by_flat))
        .join(versions, "flat_hash")
        .where("begins <= date and date < ends")
        .groupBy("flat_hash", "date", "until")
        .agg(F.max_by(F.struct("okrug", "district", "price_per_meter"), "started").alias("version"))
        .select("flat_hash", "date", "until", "version.*")
        .withColumn("before", F.lag("price_per_meter").over(by_flat))
    )
    change = F.coalesce(F.log(F.col("price_per_meter") / F.col("before")), F.lit(0.0))
    new = F.col("before").isNull().cast("long")
    events = F.array(
        F.struct(F.col("date"), F.lit(1).alias("flats"), new.alias("new"), change.alias("change")),
        F.struct(F.col("until").alias("date"), F.lit(-1).alias("flats"), F.lit(0).cast("long").alias("new"), F.lit(0.0).alias("change")),
    )
    in_order = Window.partitionBy("okrug", "district").orderBy("date")  # at most one row for each date
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    moved = F.coalesce(F.try_divide("change", F.col("flats") - F.col("new")), F.lit(0.0))
    changes = (
        spans.select("okrug", "district", F.inline(events))
        .groupBy("okrug", "district", "date")
        .agg(F.sum("flats").alias("flats"), F.sum("new").alias("new"), F.sum("change").alias("change"))
        .withColumn("flats", F.sum("flats").over(so_far))
        .withColumn("moved", F.when(F.row_number().over(in_order) > 1, moved).otherwise(0.0))
        .withColumn("price_index", 100 * F.exp(F.sum("moved").over(so_far)))
        .withColumn("next", F.lead("date").over(in_order))
        .where("flats > 0")
    )
    days = F.explode(F.sequence("date", F.date_sub("next", 1))).alias("report_date")
    repeat = F.col("flats") - F.when(F.col("report_date") == F.col("date"), F.col("new")).otherwise(0)
    return changes.select("*", days).select(
        "report_date", "okrug", "district", repeat.alias("repeat_flats"), "price_index"
    )
