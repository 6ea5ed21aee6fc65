"""Audits of how the survey was done: implausible visits, surveyors' answers,
declared yields of linked households, and what re-sent files changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.functions.text import age_years, birth_date, is_present, iso_instant, number
from fieldlens.operators.entities import first_per_key
from fieldlens.operators.sequence import number_within_groups
from fieldlens.plans.ages import AS_OF
from fieldlens.plans.people import farm_identity_clusters
from fieldlens.plans.reports import coordinate_status
from fieldlens.sources.landing import FORM_TABLES, ORDER, Landing, Survey

EARTH_RADIUS_KM = 6371
LARGEST_AMOUNT = 9_999_999_999


def one_per_key(rows: DataFrame, key: str, latest: bool = False) -> DataFrame:
    """The earliest (or latest) arrival of the rows that share a present key;
    rows with a blank key all stay."""
    pick = F.max if latest else F.min
    others = [c for c in rows.columns if c not in ORDER]
    blank = F.when(~is_present(F.coalesce(key, F.lit(""))), F.struct("load_id", "record_no"))
    picked = rows.groupBy(F.coalesce(key, F.lit("")).alias("_key"), blank.alias("_row")).agg(
        pick(F.struct(*ORDER, *others)).alias("_picked"))
    return picked.select("_picked.*")


# ------------------------------------------------------------------ travel
def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def device_travel_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time, distance and speed between each device's successive interviews.

    Interviews are numbered per device and each is joined to the one before,
    so a device with very many interviews is spread over tasks."""
    visits = Survey(spark, base_dir).parent.answers(
        {"key": "KEY", "deviceid": "deviceid", "start": "start", "end": "end", "gps": "farm_gps"})
    place = F.split(F.trim("gps"), " +")
    visits = visits.select(*ORDER, "key", "deviceid", F.unix_micros(iso_instant("start")).alias("start"),
                           F.unix_micros(iso_instant("end")).alias("end"),
                           number(F.get(place, F.lit(0))).alias("lat"),
                           number(F.get(place, F.lit(1))).alias("lon"))
    visits = visits.filter(is_present("deviceid") & F.col("start").isNotNull() & F.col("end").isNotNull()
                           & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    visits = number_within_groups(one_per_key(visits, "key"), [F.col("deviceid")],
                                  ["start", "load_id", "record_no"], "seq")
    before = visits.select("deviceid", (F.col("seq") + 1).alias("seq"), F.col("key").alias("previous_key"),
                           F.col("end").alias("left"), F.col("lat").alias("lat0"), F.col("lon").alias("lon0"))
    gap = (F.col("start") - F.col("left")) / 1_000_000
    steps = visits.join(before, ["deviceid", "seq"]).select(
        "load_id", "record_no", "deviceid", "previous_key", gap.alias("gap_seconds"),
        distance_km(F.col("lat0"), F.col("lon0"), F.col("lat"), F.col("lon")).alias("distance_km"))
    return steps.withColumn("speed_kmh", F.when(
        F.col("gap_seconds") > 0, F.col("distance_km") / (F.col("gap_seconds") / 3600)))


# -------------------------------------------------------------- surveyors
def surveyor_quality_scorecard(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                               above: int = 4) -> DataFrame:
    """Shares of blank, junk and out-of-range answers per surveyor, for birth
    dates, yields, plot coordinates and all three together."""
    survey = Survey(spark, base_dir)
    parents = survey.parent.answers({"surveyor": "Input_Surveyor_ID", "key": "KEY", "born": "_age",
                                     "amount": "PGS_total_yield_daily"})
    parents = parents.withColumn("surveyor", F.coalesce("surveyor", F.lit("")))
    born, amount = birth_date("born"), number("amount")
    born = (F.when(~is_present("born"), "blank").when(born.isNull(), "junk")
            .when(age_years(born, as_of) <= above, "out_of_range").otherwise("ok"))
    amount = (F.when(~is_present("amount"), "blank").when(amount.isNull(), "junk")
              .when(~amount.between(0, LARGEST_AMOUNT), "out_of_range").otherwise("ok"))
    answers = parents.select("surveyor", F.inline(F.array(
        F.struct(F.lit("birth_date").alias("question"), born.alias("status")),
        F.struct(F.lit("yield").alias("question"), amount.alias("status")))))
    owners = first_per_key(parents.filter(is_present("key")), [F.col("key").alias("_key")], ORDER,
                           ["key", "surveyor"])
    plots = survey.plots.answers({"key": "PARENT_KEY", "lat": "plot_edge-Latitude",
                                  "lon": "plot_edge-Longitude"})
    answers = answers.unionByName(plots.join(owners, "key").select(
        "surveyor", F.lit("coordinates").alias("question"), coordinate_status("lat", "lon").alias("status")))
    counts = answers.groupBy("surveyor", "question").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if(F.col("status").isin("junk", "unparseable")).alias("junk"),
        F.count_if(F.col("status") == "out_of_range").alias("out_of_range"))
    counts = counts.withColumn("question", F.explode(F.array("question", F.lit("all"))))
    return counts.groupBy("surveyor", "question").agg(
        F.sum("answers").alias("answers"),
        *[(F.sum(c) / F.sum("answers")).alias(f"{c}_share") for c in ("blank", "junk", "out_of_range")])


# ------------------------------------------------------------- households
def amount_of(answer: str) -> Column:
    """A declared amount, null unless it is a plain number within bounds."""
    value = number(answer)
    return F.when(~F.col(answer).startswith("-") & (value <= LARGEST_AMOUNT), value)


def household_yield_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared daily yield and plot area of each cluster of submissions that
    share a farm or a person.  Repeated records count once."""
    survey = Survey(spark, base_dir)
    clusters = farm_identity_clusters(spark, base_dir).select(F.col("submission_key").alias("key"), "cluster_id")
    visits = survey.parent.answers({"key": "KEY", "amount": "PGS_total_yield_daily"}).filter(is_present("key"))
    yields = clusters.join(one_per_key(visits, "key", latest=True), "key").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("submissions"), F.sum(amount_of("amount")).alias("total_yield"))
    plots = survey.plots.answers({"plot": "KEY", "key": "PARENT_KEY", "area": "plot_area_rai"})
    areas = clusters.join(one_per_key(plots, "plot", latest=True), "key").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("plots"), F.sum(amount_of("area")).alias("total_area_rai"))
    return yields.join(areas, "cluster_id", "left").select(
        "cluster_id", "submissions", F.coalesce("plots", F.lit(0)).alias("plots"), "total_yield",
        "total_area_rai")


# ---------------------------------------------------------------- re-sends
def resend_changes(landing: Landing) -> DataFrame:
    """Answers that differ between each valid load and its file's valid load
    before, and records that were added or removed."""
    loads = landing.loads("valid").withColumn("previous_load_id", F.lag("load_id").over(
        Window.partitionBy("file_name").orderBy("loaded_at", "load_id")))
    pairs = loads.filter("previous_load_id is not null").select("load_id", "previous_load_id")
    compared = pairs.select(F.explode(F.array("load_id", "previous_load_id")).alias("load_id")).distinct()
    # Where each header of a load first stands.
    first = F.filter(F.sequence(F.lit(1), F.size("headers")), lambda i: F.array_position(
        "headers", F.element_at("headers", i)) == i)
    headers = loads.filter("width > 0").join(compared, "load_id").select(
        "load_id", "headers", first.alias("first"), F.array_position("headers", F.lit("KEY")).cast("int").alias("at"))
    values = F.array(*landing.fields)
    answers = F.map_from_entries(F.transform("first", lambda i: F.struct(
        F.element_at("headers", i), F.coalesce(F.element_at(values, i), F.lit("")))))
    records = landing.df.filter("record_no > 1").join(headers.filter("at > 0"), "load_id").select(
        "load_id", F.element_at(values, F.col("at")).alias("record_key"), "record_no", "id",
        answers.alias("answers")).filter(is_present("record_key"))
    records = records.groupBy("load_id", "record_key").agg(
        F.max_by("answers", F.struct("record_no", "id")).alias("answers"))
    new = records.join(pairs, "load_id").withColumnRenamed("answers", "new")
    old = records.withColumnRenamed("load_id", "previous_load_id").join(pairs, "previous_load_id") \
        .withColumnRenamed("answers", "old")
    both = new.join(old, ["load_id", "previous_load_id", "record_key"], "full")
    none = F.lit(None).cast("string")

    def read(answers: str, header: Column) -> Column:
        return F.coalesce(F.try_element_at(answers, header), F.lit(""))

    changed = F.filter(F.transform(
        F.array_union(F.map_keys("new"), F.map_keys("old")),
        lambda h: F.struct(F.lit("changed").alias("change"), h.alias("header"),
                           read("old", h).alias("old_value"), read("new", h).alias("new_value"))),
        lambda c: c["old_value"] != c["new_value"])
    whole = F.array(F.struct(F.when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
                             none.alias("header"), none.alias("old_value"), none.alias("new_value")))
    return both.select(F.lit(landing.form).alias("form"), "load_id", "previous_load_id", "record_key",
                       F.inline(F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), changed)
                                .otherwise(whole)))


def resend_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each re-sent survey file changed: corrected answers, added records
    and removed records."""
    survey = Survey(spark, base_dir)
    return reduce(DataFrame.unionByName, [resend_changes(survey[f]) for f in FORM_TABLES])
