"""A made-up survey, small enough to work out every answer by hand.

Parent file p1.csv lacks the consent column; it is sent again with a corrected
yield and one more submission, and then cut short.  p2.csv holds one
submission twice.  One plot is an orphan.
"""

import datetime as dt

DAY = [dt.datetime(2023, 1, d) for d in range(1, 6)]
V2 = ["SubmissionDate", "start", "end", "consent", "deviceid", "_age", "Input_Farm_ID", "farmer_name",
      "farmer_surname", "Input_Surveyor_ID", "gender", "farm_gps", "PGS_total_yield_daily", "KEY"]
V1 = [h for h in V2 if h != "consent"]
PLOTS = ["plot_edge-Latitude", "plot_edge-Longitude", "plot_area_rai", "PARENT_KEY", "KEY"]
GARDENS = ["somrom_crops", "PARENT_KEY", "KEY"]


def _visit(start, end):
    return [f"2023-01-01T{t}:00.000+07:00" for t in ("23:30", start, end)]


K1 = _visit("08:00", "08:30") + ["D1", "1980-01-01", "F1", "Somchai", "Dee", "S1", "male", "14 100 0 5"]
K2 = _visit("09:30", "10:00") + ["D1", "1980-01-01", "F2", "SOMCHAI", "dee", "S1", "Male", "15 100 0 5", "12kg", "k2"]
K3 = _visit("08:00", "08:30") + ["", "", "", "", "", "S2", "", "", "", "k3"]
K4 = _visit("08:00", "08:30") + ["no", "D2", "1970-7-4", "F2", "Noi", "Rak", "S2", "female", "14 100 0 5", "20", "k4"]
K5 = _visit("08:00", "08:30") + ["yes", "D2", "2023-02-30", "", "Lek", "Rak", "S2", "female", "", "-3", "k5"]

#: (file set, file name, load id, time of load, records with the header first)
PARENT_LOADS = [
    (1, "p1.csv", 1, DAY[0], [V1, K1 + ["10", "k1"], K2]),
    (1, "p1.csv", 2, DAY[2], [V1, K1 + ["11", "k1"], K2, K3]),
    (1, "p1.csv", 3, DAY[3], [V1, K1]),
    (2, "p2.csv", 4, DAY[1], [V2, K4, K4, K5]),
]
PLOT_LOADS = [
    (1, "p1-plot.csv", 11, DAY[0], [PLOTS, ["14.1", "100.2", "5", "k1", "k1/plot[1]"],
                                    ["", "100.2", "7.5", "k1", "k1/plot[2]"],
                                    ["14.1", "100.2", "9", "k9", "k9/plot[1]"]]),
    (2, "p2-plot.csv", 12, DAY[1], [PLOTS, ["95", "100.2", "x", "k4", "k4/plot[1]"]]),
]
GARDEN_LOADS = [(1, "p1-somrom.csv", 21, DAY[0], [GARDENS, ["durian", "k1", "k1/somrom[1]"]])]


def landing(spark, loads, width):
    """Landing rows of loads."""
    rows = [(load * 100 + n, fileset, name, load, at, n, *record, *[None] * (width - len(record)))
            for fileset, name, load, at, records in loads for n, record in enumerate(records, 1)]
    fields = ", ".join(f"csv_field{i + 1} string" for i in range(width))
    return spark.createDataFrame(rows, "id bigint, fileset_id bigint, file_name string, load_id bigint, "
                                       f"loaded_at timestamp, record_no int, {fields}")


def write_survey(spark, folder):
    for table, loads, width in (("survey_parent", PARENT_LOADS, 14), ("survey_plots", PLOT_LOADS, 5),
                                ("survey_somrom", GARDEN_LOADS, 3)):
        landing(spark, loads, width).write.parquet(f"{folder}/{table}.parquet")
    rule = ("id int, sourceDbTable string, sourceDbField string, operation string, groupId int, "
            "groupDbField string, {} operationOrderId int")
    person = "_age,farmer_name, farmer_surname"
    spark.createDataFrame([
        (1, "survey_parent", "_age", "AVERAGE", 1, "gender", person, 1),
        (2, "survey_parent", "Input_Farm_ID", "PLOT", 2, None, None, 1),
        (3, "survey_parent", "PGS_total_yield_daily", "PLOT", 2, None, None, 2),
        (4, "survey_parent", "farm_size", "AVERAGE", 3, None, None, 1),
        (5, "individuals", "_age", "AVERAGE", 4, None, None, 1),
    ], rule.format("uniqueFields string,")).write.parquet(f"{folder}/analysis_rules.parquet")
    spark.createDataFrame([
        (1, "survey_parent", "PGS_total_yield_daily", "AVERAGE", 1, "Input_Farm_ID", 2, 1),
        (2, "results", "label", "PLOT", 2, None, 3, 1),
        (3, "results", "value", "PLOT", 2, None, 3, 2),
        (4, "results", "value", "AVERAGE", 3, None, 0, 1),
        (5, "results", "value", "AVERAGE", 4, None, 5, 1),
        (6, "results", "value", "AVERAGE", 5, None, 4, 1),
        (7, "results", "value", "AVERAGE", 6, None, None, 1),
        (8, "survey_parent", "farm_size", "AVERAGE", 7, None, 6, 1),
    ], rule.format("parentGroupId int,")).write.parquet(f"{folder}/rule_chains.parquet")
