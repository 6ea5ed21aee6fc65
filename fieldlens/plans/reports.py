"""Operational reports over current survey answers.

Each report resolves only the headers it needs (so Parquet reads only the
columns that can hold them) and aggregates with ``groupBy().agg()``;
partial aggregation keeps the hot surveyor's rows from piling into one task.
Top-k reports use an ordered limit, which keeps k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.functions.text import decimal_prefix, is_present, iso_instant, leading_date, number
from fieldlens.operators.analysis import numeric_average, require_number, require_present
from fieldlens.operators.pages import OrderedTable
from fieldlens.operators.sequence import global_positions
from fieldlens.session import checkpoint_root
from fieldlens.sources.landing import Survey

CODED_QUESTIONS = ["gender", "consent", "PGS_tenure_status", "PGS_certified", "PGS_group_member",
                   "PGS_inspection_result", "PGS_market_channel"]


def submissions_per_surveyor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current submissions per surveyor code exactly as typed, with the file
    sets and distinct devices behind each code."""
    ans = Survey(spark, base_dir).parent.answers({"surveyor": "Input_Surveyor_ID",
                                                  "device": "deviceid"})
    return ans.groupBy("surveyor").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("fileset_id").alias("file_sets"),
        F.count_distinct(F.when(is_present("device"), F.col("device"))).alias("devices"))


def distinct_answer_values(spark: SparkSession, base_dir: str,
                           questions: list[str] = CODED_QUESTIONS) -> DataFrame:
    """Distinct answers to each coded parent question with their counts;
    loads without a question's header contribute nothing to it."""
    mapping = {f"_q{i}": q for i, q in enumerate(questions)}
    ans = Survey(spark, base_dir).parent.answers(mapping)
    stacked = F.explode(F.array(*[F.struct(F.lit(q).alias("question"), F.col(n).alias("value"))
                                  for n, q in mapping.items()])).alias("qa")
    long = ans.select(stacked).select("qa.question", "qa.value").filter(F.col("value").isNotNull())
    return long.groupBy("question", "value").agg(F.count(F.lit(1)).alias("n"))


def submission_page(spark: SparkSession, base_dir: str, offset: int = 100,
                    size: int = 50, out_dir: str | None = None) -> DataFrame:
    """Rows offset+1 .. offset+size of current submissions ordered by
    SubmissionDate text, KEY, load_id and record_no, with their rank.

    The first page after files change stores all submissions in this order;
    later pages, at any offset, read only their own part.  The order is kept in
    ``out_dir``, or as long as the session without one."""
    parent = Survey(spark, base_dir).parent
    state = "-".join(map(str, parent.state()))
    pages = OrderedTable(spark, f"{out_dir or checkpoint_root(spark)}/submission-order/{state}")
    if not pages.filled():
        ans = parent.answers({"submission_date": "SubmissionDate", "submission_key": "KEY"})
        pages.fill(ans.select("load_id", "record_no", "submission_key", "submission_date"),
                   [F.col("submission_date").asc_nulls_first(), F.col("submission_key").asc_nulls_first(),
                    F.col("load_id"), F.col("record_no")])
    return pages.page(offset, size, "rank").select(
        "rank", "load_id", "record_no", "submission_key", "submission_date")


def yield_plot_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Farm id against daily yield read as a rounded decimal, ascending by
    value then label, with 1-based positions (no aggregation)."""
    ans = Survey(spark, base_dir).parent.answers({"label": "Input_Farm_ID",
                                                  "y": "PGS_total_yield_daily"})
    pairs = require_present(ans, ["label", "y"]).select("label", decimal_prefix("y").alias("value"))
    ranked = global_positions(pairs, [F.col("value"), F.col("label")])
    return ranked.select("position", "label", "value")


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def interview_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interviews per surveyor with mean and longest device duration."""
    ans = Survey(spark, base_dir).parent.answers({"surveyor": "Input_Surveyor_ID",
                                                  "s": "start", "e": "end"})
    t = ans.select("surveyor", iso_instant("s").alias("s"), iso_instant("e").alias("e"))
    t = t.filter(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") >= F.col("s")))
    t = t.withColumn("d", _seconds_between(F.col("e"), F.col("s")))
    return t.groupBy("surveyor").agg(F.count(F.lit(1)).alias("interviews"),
                                     F.avg("d").alias("mean_seconds"),
                                     F.max("d").alias("max_seconds"))


def surveyor_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily submissions and distinct keys per surveyor (local date as written)."""
    ans = Survey(spark, base_dir).parent.answers({"surveyor": "Input_Surveyor_ID",
                                                  "d": "SubmissionDate", "k": "KEY"})
    rows = ans.select("surveyor", leading_date("d").alias("day"), "k").filter(
        F.col("day").isNotNull())
    return rows.groupBy("surveyor", "day").agg(F.count(F.lit(1)).alias("submissions"),
                                               F.count_distinct("k").alias("keys"))


def late_submission_report(spark: SparkSession, base_dir: str,
                           threshold_seconds: int = 7 * 86400) -> DataFrame:
    """Submissions received more than a week after the interview ended."""
    ans = Survey(spark, base_dir).parent.answers({"submission_key": "KEY",
                                                  "surveyor": "Input_Surveyor_ID",
                                                  "r": "SubmissionDate", "e": "end"})
    t = ans.withColumn("r", iso_instant("r")).withColumn("e", iso_instant("e"))
    t = t.filter(F.col("r").isNotNull() & F.col("e").isNotNull())
    lag = F.expr("(unix_micros(r) - unix_micros(e)) div 1000000").cast("bigint")
    t = t.withColumn("lag_seconds", lag).filter(F.col("lag_seconds") > threshold_seconds)
    return t.select("load_id", "record_no", "submission_key", "surveyor", "lag_seconds",
                    F.floor(F.col("lag_seconds") / 86400).cast("int").alias("lag_days"))


def duplicate_submission_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """KEYs carried by more than one current parent record, with the number
    of files and whether every copy has the same answers under every header
    (a header missing from a load counts as null)."""
    parent = Survey(spark, base_dir).parent
    rows = parent.loads("current").select(F.explode("headers").alias("h")).distinct().collect()
    headers = sorted(r["h"] for r in rows if r["h"] is not None)
    mapping = {f"_h{i}": h for i, h in enumerate(headers)}
    if "KEY" not in headers:
        mapping["_key"] = "KEY"
    ans = parent.answers(mapping)
    key_col = next(n for n, h in mapping.items() if h == "KEY")
    ans = ans.filter(is_present(key_col))
    whole = F.sha2(F.to_json(F.struct(*mapping)), 256)  # leaves null apart from ''
    g = ans.groupBy(F.col(key_col).alias("submission_key")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("file_name").alias("files"),
        F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    g = g.filter(F.col("records") >= 2)
    return g.select("submission_key", "records", "files",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def species_use_counts(spark: SparkSession, base_dir: str, prefix: str = "species_use_") -> DataFrame:
    """Submissions naming each use of each species, from space-separated
    choice answers; a use counts once per record and species."""
    parent = Survey(spark, base_dir).parent
    rows = parent.loads("current").select(F.explode("headers").alias("h")).distinct().collect()
    headers = sorted(r["h"] for r in rows if r["h"] is not None and r["h"].startswith(prefix))
    if not headers:
        return spark.createDataFrame([], "species string, use string, n bigint")
    mapping = {f"_s{i}": h for i, h in enumerate(headers)}
    ans = parent.answers(mapping)
    pairs = F.explode(F.array(*[F.struct(F.lit(h[len(prefix):]).alias("species"),
                                         F.col(n).alias("a")) for n, h in mapping.items()]))
    long = ans.select(pairs.alias("sa")).select("sa.species", "sa.a").filter(F.col("a").isNotNull())
    uses = F.array_distinct(F.filter(F.split("a", r"\s+"), lambda x: x != ""))
    long = long.select("species", F.explode(uses).alias("use"))
    return long.groupBy("species", "use").agg(F.count(F.lit(1)).alias("n"))


def coordinate_status(lat: str, lon: str) -> Column:
    """Whether two coordinate answers are blank, unparseable, out_of_range or ok."""
    y, x = number(lat), number(lon)
    in_range = y.between(-90, 90) & x.between(-180, 180) & (y != 0) & (x != 0)
    return (F.when(~is_present(lat) | ~is_present(lon), "blank")
            .when(y.isNull() | x.isNull(), "unparseable")
            .when(~in_range, "out_of_range").otherwise("ok"))


def plot_coordinate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of each plot's edge coordinates and the usable values."""
    ans = Survey(spark, base_dir).plots.answers({"lat": "plot_edge-Latitude",
                                                 "lon": "plot_edge-Longitude"})
    out = ans.select("load_id", "record_no", coordinate_status("lat", "lon").alias("status"),
                     number("lat").alias("_lat"), number("lon").alias("_lon"))
    ok = F.col("status") == "ok"
    return out.select("load_id", "record_no", "status",
                      F.when(ok, F.col("_lat")).alias("latitude"),
                      F.when(ok, F.col("_lon")).alias("longitude"))


def surveyor_yield_ranking(spark: SparkSession, base_dir: str, top: int = 10,
                           min_reports: int = 20) -> DataFrame:
    """Top surveyors by average reported daily yield among those with at
    least ``min_reports`` usable reports."""
    ans = Survey(spark, base_dir).parent.answers({"surveyor": "Input_Surveyor_ID",
                                                  "y": "PGS_total_yield_daily"})
    rows = require_number(ans.filter(is_present("surveyor")), "y")
    g = rows.groupBy("surveyor").agg(F.avg("_v").alias("average_yield"),
                                     F.count(F.lit(1)).alias("n"))
    order = [F.col("average_yield").desc(), F.col("surveyor").asc()]
    best = g.filter(F.col("n") >= min_reports).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "surveyor", "average_yield", "n")


def plot_area_by_crop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plots, plots with a usable area, total and average area per main crop."""
    ans = Survey(spark, base_dir).plots.answers({"crop": "plot_crop_main", "a": "plot_area_rai"})
    area = number("a")
    return ans.groupBy("crop").agg(F.count(F.lit(1)).alias("plots"),
                                   F.count(area).alias("with_area"),
                                   F.sum(area).alias("total_area"),
                                   F.avg(area).alias("average_area"))


def plot_yield_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, total and count of daily plot yield per tenure code."""
    ans = Survey(spark, base_dir).plots.answers({"tenure": "plot_PGS_tenure",
                                                 "y": "plot_PGS_yield_day"})
    rows = require_number(require_present(ans, ["tenure"]), "y")
    return rows.groupBy("tenure").agg(F.avg("_v").alias("average"), F.sum("_v").alias("total"),
                                      F.count(F.lit(1)).alias("n"))


def approx_yield_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily plot yield per tenure
    code (rank error at most n / accuracy), with the exact count."""
    ans = Survey(spark, base_dir).plots.answers({"tenure": "plot_PGS_tenure",
                                                 "y": "plot_PGS_yield_day"})
    rows = require_number(ans, "y")
    q = F.percentile_approx("_v", [0.5, 0.9], accuracy)
    g = rows.groupBy("tenure").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("tenure", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_farmers_per_surveyor(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people (exact-text birth date, name, surname)
    per surveyor with HyperLogLog++, and the exact submission count."""
    ans = Survey(spark, base_dir).parent.answers({"surveyor": "Input_Surveyor_ID", "b": "_age",
                                                  "f": "farmer_name", "l": "farmer_surname"})
    rows = require_present(ans, ["surveyor", "f", "l"])
    person = F.struct("b", "f", "l")
    return rows.groupBy("surveyor").agg(F.approx_count_distinct(person, rsd).alias("people"),
                                        F.count(F.lit(1)).alias("submissions"))


def average_rule_by_field(spark: SparkSession, base_dir: str, table: str = "survey_parent",
                          field: str = "PGS_total_yield_daily",
                          group: str = "Input_Surveyor_ID") -> DataFrame:
    """Mean of a numeric answer per group, both chosen by header name at run
    time; groups compare ignoring case and accents."""
    forms = {"survey_parent": "parent", "survey_plots": "plots", "survey_somrom": "somrom"}
    ans = Survey(spark, base_dir)[forms[table]].answers({"v": field, "g": group})
    out = numeric_average(ans, "v", "g", label="group_label", collate_group=True)
    return out.select("group_label", F.col("average").cast("double").alias("average"), "n")
