"""Claims that can't be right: land claimed twice, areas that their outlines don't
bear out, farmers entered twice under slightly different spellings."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions import outlines
from fieldlens.functions.text import birth_date, is_blank, is_present
from fieldlens.operators.boxes import overlapping_boxes
from fieldlens.operators.spelling import similar_texts
from fieldlens.session import stored
from fieldlens.sources.landing import Survey

#: A mapped point: latitude and longitude in degrees, then anything after a space.
POINT = r"^(-?[0-9]+(?:\.[0-9]+)?) +(-?[0-9]+(?:\.[0-9]+)?)(?: |\z)"
#: Square degrees; far below what the digits of mapped points can enclose.
NO_AREA = 1e-15
DEGREE_METRES = math.pi * 6_371_000 / 180     # of latitude
RAI = 1600                                    # square metres


def _numbers(group: int) -> Column:
    """The latitudes (1) or longitudes (2) of ``points``."""
    return F.transform("points", lambda p: F.regexp_extract(p, POINT, group).try_cast("double"))


def _with_points(plots: DataFrame) -> DataFrame:
    """Add the ``lats`` and ``lons`` of the points of each ``shape``, null where one
    can't be read or lies off the earth, or where they are fewer than three."""
    points = F.filter(F.split("shape", ";"), lambda p: p != "")
    read = plots.withColumn("points", points).withColumn(
        "points", F.when((F.size("points") >= 3) & F.forall("points", lambda p: p.rlike(POINT)), F.col("points")))
    read = read.select("*", _numbers(1).alias("lats"), _numbers(2).alias("lons")).drop("points")
    on_earth = F.forall("lats", lambda v: F.abs(v) <= 90) & F.forall("lons", lambda v: F.abs(v) <= 180)
    return read.withColumns({c: F.when(on_earth, F.col(c)) for c in ("lats", "lons")})


def _once(measure: Callable) -> Callable:
    """A function of columns for ``measure``.  Spark would compute a deterministic one
    again, with all that it reads, for a filter on its result."""
    return F.pandas_udf(measure, "double").asNondeterministic()


def _area() -> Column:
    """Square degrees that ``lats`` and ``lons`` enclose; null ones enclose nothing."""
    cloudpickle.register_pickle_by_value(outlines)
    none = F.array().cast("array<double>")
    return _once(outlines.areas)(F.coalesce("lons", none), F.coalesce("lats", none))


def plot_outlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current plots with a usable outline: ``plot`` (load_id, record_no),
    ``plot_key``, ``parent_key``, the points' ``lats`` and ``lons``, and ``area``
    in square degrees."""
    plots = Survey(spark, base_dir).plots.answers({"shape": "plot_shape", "plot_key": "KEY", "parent_key": "PARENT_KEY"})
    read = _with_points(plots).select(
        F.struct("load_id", "record_no").alias("plot"), "plot_key", "parent_key", "lats", "lons")
    return read.withColumn("area", _area()).filter(F.col("area") > NO_AREA)


def mapped_area_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The area declared for each plot beside the one that its outline encloses,
    in rai, and their ratio; ``status`` says what is missing, if anything.

    Plots are small, so degrees become metres by the outline's middle latitude."""
    plots = _with_points(Survey(spark, base_dir).plots.answers({"shape": "plot_shape", "declared": "plot_area_rai"}))
    middle = F.radians((F.array_min("lats") + F.array_max("lats")) / 2)
    declared = F.when(F.col("declared").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("declared").try_cast("double"))
    plots = plots.withColumn("area", _area()).select(
        "load_id", "record_no", "shape", F.when(declared > 0, declared).alias("declared_rai"),
        F.when(F.col("area") > NO_AREA, F.col("area") * F.cos(middle) * (DEGREE_METRES ** 2 / RAI)).alias("mapped_rai"))
    status = (F.when(is_blank("shape"), "no_outline").when(F.col("mapped_rai").isNull(), "bad_outline")
              .when(F.col("declared_rai").isNull(), "no_declared_area").otherwise("ok"))
    return plots.select("load_id", "record_no", status.alias("status"), "mapped_rai", "declared_rai",
                        F.try_divide("declared_rai", "mapped_rai").alias("ratio"))


def overlapping_plot_claims(spark: SparkSession, base_dir: str, least_share: float = 0.01) -> DataFrame:
    """Land claimed twice: pairs of plots from different submissions that share
    more than ``least_share`` of the smaller one's area.

    An outline encloses what the even-odd rule says, so concave and self-crossing
    ones count as drawn.  Plots without a parent key belong to no submission and
    are compared with all others."""
    plots = stored(plot_outlines(spark, base_dir), "outlines")
    boxes = plots.select("plot", "parent_key", F.array_min("lons").alias("x_min"), F.array_min("lats").alias("y_min"),
                         F.array_max("lons").alias("x_max"), F.array_max("lats").alias("y_max"))
    others = is_blank("parent_key_a") | is_blank("parent_key_b") | (F.col("parent_key_a") != F.col("parent_key_b"))
    pairs = overlapping_boxes(boxes, "plot", ["parent_key"], others)
    for side in "ab":
        pairs = pairs.join(plots.select(*[F.col(c).alias(f"{c}_{side}") for c in plots.columns]),
                           F.col(side) == F.col(f"plot_{side}"))
    shared = _once(outlines.shared_areas)
    share = shared("lons_a", "lats_a", "lons_b", "lats_b") / F.least("area_a", "area_b")
    return pairs.select(
        F.col("a.load_id").alias("load_id_a"), F.col("a.record_no").alias("record_no_a"),
        F.col("b.load_id").alias("load_id_b"), F.col("b.record_no").alias("record_no_b"),
        "plot_key_a", "plot_key_b", F.least(share, F.lit(1.0)).alias("overlap_share")
    ).filter(F.col("overlap_share") > least_share)


def probable_repeat_farmers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of people born on the same day whose full names are at most two
    edits apart, upper and lower case aside.  However often a person was
    interviewed, one spelling counts once."""
    answers = Survey(spark, base_dir).parent.answers(["_age", "farmer_name", "farmer_surname"])
    people = answers.filter(is_present("farmer_name") & is_present("farmer_surname")).select(
        birth_date("_age").alias("birth_date"), "farmer_name", "farmer_surname").filter("birth_date is not null").distinct()
    people = people.select("birth_date", F.struct("farmer_name", "farmer_surname", "birth_date").alias("person"),
                           F.lower(F.concat_ws(" ", "farmer_name", "farmer_surname")).alias("full_name"))
    pairs = similar_texts(people, "birth_date", "full_name", "person")
    return pairs.select("a.birth_date", F.col("a.farmer_name").alias("farmer_name_a"), F.col("a.farmer_surname").alias("farmer_surname_a"),
                        F.col("b.farmer_name").alias("farmer_name_b"), F.col("b.farmer_surname").alias("farmer_surname_b"), "edits")
