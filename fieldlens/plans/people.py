"""People jobs: distinct individuals, repeat numbering, history, gender
consistency and household / farm clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions.text import collated, is_present, iso_instant
from fieldlens.operators.entities import (PERSON_ANSWERS, distinct_individuals_from,
                                          identity_keys, person_records)
from fieldlens.operators.graph import connected_components
from fieldlens.operators.sequence import number_within_groups
from fieldlens.plans.loading import _out
from fieldlens.sources.landing import ORDER, Survey
from fieldlens.sources.sinks import save

IDENTITY = ["birth_date_text", "farmer_name", "farmer_surname"]


def distinct_individuals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """First current submission of each person (birth date, name, surname
    ignoring case and accents), blank names dropped after numbering.  Stored
    as the individuals snapshot and read back."""
    people = distinct_individuals_from(person_records(Survey(spark, base_dir).parent))
    return save(people, _out(spark, out_dir, "individuals"))


def submission_occurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number repeat submissions of each person by arrival order, with the
    size of the person's group; nothing is dropped."""
    recs = person_records(Survey(spark, base_dir).parent)
    keys = [F.coalesce(F.col(c), F.lit("")) for c in IDENTITY]
    numbered = number_within_groups(recs, [collated(k) for k in keys], [F.col(c) for c in ORDER],
                                    rank_col="occurrence", size_col="group_size")
    return numbered.select("load_id", "record_no", "submission_key",
                           F.col("occurrence").cast("int").alias("occurrence"), "group_size")


def _named_records(spark: SparkSession, base_dir: str, extra: dict[str, str]) -> DataFrame:
    recs = Survey(spark, base_dir).parent.answers({**PERSON_ANSWERS, **extra})
    return recs.filter(is_present("farmer_name") & is_present("farmer_surname"))


def individual_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: submissions, file sets and first / last survey time,
    labelled by the answers of the person's first record."""
    recs = _named_records(spark, base_dir, {"received": "SubmissionDate"})
    recs = recs.withColumn("received", iso_instant("received"))
    first = F.min(F.struct(*ORDER, "submission_key", *IDENTITY)).alias("f")
    g = recs.groupBy(*identity_keys(IDENTITY)).agg(
        first, F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("fileset_id").alias("file_sets"),
        F.min("received").alias("first_seen"), F.max("received").alias("last_seen"))
    return g.select(F.col("f.submission_key").alias("first_key"), "f.birth_date_text",
                    "f.farmer_name", "f.farmer_surname", "submissions", "file_sets",
                    "first_seen", "last_seen")


def gender_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whose repeated submissions disagree on gender (genders
    compared ignoring case and accents)."""
    recs = _named_records(spark, base_dir, {})
    g = F.when(is_present("gender"), collated("gender"))
    out = recs.groupBy(*identity_keys(IDENTITY)).agg(
        F.min(F.struct(*ORDER, "submission_key")).alias("f"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(g).alias("genders"),
        F.count_if(~is_present("gender")).alias("blank_genders"))
    return out.filter(F.col("genders") >= 2).select(
        F.col("f.submission_key").alias("first_key"), "records", "genders", "blank_genders")


def farm_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of submission KEYs linked by a shared farm id
    or the same person; each KEY gets the smallest KEY of its component."""
    recs = Survey(spark, base_dir).parent.answers(
        {"k": "KEY", "farm": "Input_Farm_ID", "b": "_age", "f": "farmer_name",
         "l": "farmer_surname"}).filter(is_present("k"))
    farm_edges = recs.filter(is_present("farm")).select(F.col("k").alias("node"), "farm")
    person = recs.filter(is_present("b") & is_present("f") & is_present("l"))
    person_edges = person.select(F.col("k").alias("node"),
                                 *[collated(c).alias(f"_p{i}") for i, c in enumerate(["b", "f", "l"])])
    nodes = recs.select(F.col("k").alias("node"))
    labels = connected_components(nodes, [(farm_edges, ["farm"]),
                                          (person_edges, ["_p0", "_p1", "_p2"])])
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("submission_key"),
                                              F.col("label").alias("cluster_id"), "cluster_size")

