"""Unit tests of the job's rules on small made-up rows."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from tests.tables import stamp, write
from wellspring.functions.aggregates import modal_value, rollup_response, total, weighted_mean
from wellspring.functions.columns import collection_day, is_numeric_code, to_number, utc_date
from wellspring.functions.ordered import exact_quantiles
from wellspring.operators.areas import rollup_areas
from wellspring.plans import jobs


def test_sign_alone_decides_detection(spark, folder):
    write(folder, "samples", [
        {"SampleID": "s1", "PWSID": "A", "Contaminant": "C", "MRL": 4.0, "AnalyticalResultsSign": "<", "AnalyticalResultValue": 99.0},
        {"SampleID": "s2", "PWSID": "A", "Contaminant": "C", "MRL": 4.0, "AnalyticalResultsSign": None, "AnalyticalResultValue": 1.0},
        {"SampleID": "s3", "PWSID": "A", "Contaminant": "C", "MRL": None, "AnalyticalResultsSign": "<"},
        {"SampleID": "s4", "PWSID": "A", "Contaminant": "C", "MRL": 4.0, "AnalyticalResultsSign": " <", "AnalyticalResultValue": 2.0},
    ])
    rows = {r["SampleID"]: r for r in jobs.impute_non_detects_job(spark, folder).collect()}
    assert math.isclose(rows["s1"]["Value"], 4 / math.sqrt(2)) and rows["s1"]["Detected"] == 0
    assert rows["s2"]["Value"] == 1.0 and rows["s2"]["Detected"] == 1
    assert rows["s3"]["Value"] is None and rows["s3"]["Detected"] == 0
    assert rows["s4"]["Value"] == 2.0 and rows["s4"]["Detected"] == 1
    (summary,) = jobs.sample_summary_job(spark, folder).collect()
    assert summary["NumSamples"] == 4 and summary["NumDetections"] == 2
    assert math.isclose(summary["MaxConcentration"], 4 / math.sqrt(2))


def test_first_non_null_follows_input_order_per_column(spark, folder):
    write(folder, "samples", [
        {"PWSID": "A", "Contaminant": "C", "MRL": None, "Units": "ng/L", "State": None, "ReportedAt": stamp(5)},
        {"PWSID": "A", "Contaminant": "C", "MRL": 2.0, "Units": None, "State": "TX", "ReportedAt": stamp(1)},
        {"PWSID": "A", "Contaminant": "C", "MRL": 3.0, "Units": "ug/L", "State": "OK", "ReportedAt": stamp(0)},
        {"PWSID": None, "Contaminant": "C", "MRL": 9.0, "Units": "ug/L", "State": "NM"},
    ])
    (row,) = jobs.sample_summary_job(spark, folder).collect()
    assert (row["MRL"], row["Units"], row["State"]) == (2.0, "ng/L", "TX")


def test_state_lookup_is_code_point_minimum_and_unresolved_stays_null(spark, folder):
    write(folder, "samples", [
        {"PWSID": "A", "Contaminant": "C", "State": "tx"},
        {"PWSID": "B", "Contaminant": "C", "State": "TX"},
        {"PWSID": "R", "Contaminant": "C", "State": "06"},
        {"PWSID": "Q", "Contaminant": "C", "State": "٠٧"},
        {"PWSID": "U", "Contaminant": "C", "State": "09"},
    ])
    write(folder, "zips", [
        {"PWSID": "A", "ZIPCODE": "75001"}, {"PWSID": "B", "ZIPCODE": "75002"},
        {"PWSID": "R", "ZIPCODE": "75003"}, {"PWSID": "Q", "ZIPCODE": "75004"},
        {"PWSID": "U", "ZIPCODE": "99901"},
    ])
    rows = {r["PWSID"]: r["State"] for r in jobs.located_summary_job(spark, folder).collect()}
    assert rows == {"A": "tx", "B": "TX", "R": "TX", "Q": "TX", "U": None}


def test_to_number_accepts_only_plain_decimals(spark):
    cases = ["1,250", "unknown", "", None, "12.0", " 4500 ", "-1", "NAN", "12d", "0x1p3", "inf", ".5", "1e3"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(to_number("s")).collect()]
    assert got == [None, None, None, None, 12.0, 4500.0, -1.0, None, None, None, None, 0.5, 1000.0]


def test_numeric_codes_include_unicode_digits(spark):
    df = spark.createDataFrame([("01",), ("٠٣",), ("0A",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(is_numeric_code("s")).collect()] == [True, True, False, None, False]


def test_weighted_mean_propagates_nulls_and_modes_break_ties_low(spark):
    df = spark.createDataFrame(
        [("g", 1.0, 1.0, "SW", None), ("g", 3.0, 3.0, "GW", None), ("h", None, 1.0, None, None),
         ("h", 2.0, 1.0, None, None)],
        "k string, x double, w double, s string, c double",
    )
    rows = {r["k"]: r for r in df.groupBy("k").agg(
        weighted_mean("x", "w").alias("m"), modal_value("s").alias("s"), total("c").alias("c")).collect()}
    assert rows["g"]["m"] == 2.5 and rows["h"]["m"] is None
    assert rows["g"]["s"] == "GW" and rows["h"]["s"] is None
    assert rows["g"]["c"] == 0


def test_rollup_response_ranks_answers(spark):
    df = spark.createDataFrame([("a", "No"), ("a", "DK"), ("b", "Maybe"), ("c", None), ("d", "Yes"), ("d", "DK")],
                               "k string, r string")
    got = {r["k"]: r["v"] for r in df.groupBy("k").agg(rollup_response("r").alias("v")).collect()}
    assert got == {"a": "DK", "b": "No", "c": None, "d": "Yes"}


def test_survey_ties_go_to_first_answer(spark, folder):
    write(folder, "survey", [
        {"PWSID": "A", "AdditionalDataElement": "PFASOccurrence", "Response": "yes"},
        {"PWSID": "A", "AdditionalDataElement": "PFASOccurrence", "Response": None},
        {"PWSID": "B", "AdditionalDataElement": "PFASOccurrence", "Response": None},
        {"PWSID": "B", "AdditionalDataElement": "PFASOccurrence", "Response": "No"},
        {"PWSID": "C", "AdditionalDataElement": "PFASTreatment", "Response": None},
        {"PWSID": "D", "AdditionalDataElement": "DisinfectantType", "Response": "CL"},
        {"PWSID": "D", "AdditionalDataElement": "PotentialPFASSourcesDetail", "Response": "ao"},
    ])
    rows = {r["PWSID"]: r for r in jobs.survey_features_job(spark, folder).collect()}
    assert rows["A"]["PriorPFAS"] == "yes"
    assert rows["B"]["PriorPFAS"] == "No"
    assert rows["C"]["HasPFASTreatment"] == 1 and rows["C"]["PriorPFAS"] is None
    assert rows["D"]["Src_Airport"] == 0 and rows["D"]["HasPFASTreatment"] == 0


def test_exact_quantiles_interpolate_and_survive_repartitioning(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 5.0, -2.0, 0.0, 1e-9, 7.5]
    df = spark.createDataFrame([("k", v) for v in values] + [("j", 2.0)], "k string, v double").repartition(7)
    rows = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75, 1.0]).collect()}
    s = sorted(values)

    def interp(p):
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    assert rows["k"]["n"] == len(values)
    for got, p in zip(rows["k"]["q"], [0.25, 0.5, 0.75, 1.0]):
        assert math.isclose(got, interp(p), rel_tol=1e-12, abs_tol=1e-15)
    assert rows["j"]["q"] == [2.0, 2.0, 2.0, 2.0]


def test_quartiles_match_interpolation_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (6.0,)], "x double").withColumn("k", F.lit(0))
    (row,) = exact_quantiles(df, ["k"], "x", [0.25, 0.5, 0.75]).collect()
    assert row["q"] == [1.75, 2.5, 3.75]


def test_dates(spark):
    df = spark.createDataFrame([("01/31/2024",), ("2024-02-29",), ("02/30/2023",), ("1/5/2023",), (None,), ("2023-13-01",)],
                               "d string")
    got = [r[0] for r in df.select(collection_day("d")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-01-31", "2024-02-29", None, None, None, None]
    ts = spark.createDataFrame([(stamp(23),)], "t timestamp")
    assert str(ts.select(utc_date("t")).first()[0]) == "2024-0101"[:4] + "-01-01"


def test_rollup_scaling_populations_keeps_means(spark):
    base = [("010", "C", "A", 1.0, 2.0, 100.0), ("010", "C", "B", 3.0, 4.0, 300.0)]

    def frame(scale):
        rows = [(z, c, p, m, x, w * scale) for z, c, p, m, x, w in base]
        df = spark.createDataFrame(rows, "Zip3 string, Contaminant string, PWSID string, MeanConcentration double, "
                                         "MaxConcentration double, PopulationServed double")
        for c in ["MRL", "DetectionRate", "ServiceConnections"]:
            df = df.withColumn(c, F.lit(1.0))
        for c in ["NumSamples", "NumDetections"]:
            df = df.withColumn(c, F.lit(1).cast("bigint"))
        for c in ["Units", "State", "WaterSourceType", "PriorPFAS", "KnownPFASSources"]:
            df = df.withColumn(c, F.lit(None).cast("string"))
        from wellspring.config import SOURCE_COLUMNS
        for c in [*SOURCE_COLUMNS, "HasPFASTreatment"]:
            df = df.withColumn(c, F.lit(0))
        return rollup_areas(df).first()

    a, b = frame(1.0), frame(7.0)
    assert math.isclose(a["MeanConcentration"], 2.5) and math.isclose(b["MeanConcentration"], 2.5)
    assert math.isclose(a["MaxConcentration"], b["MaxConcentration"])


def test_describe_matches_direct_statistics(spark):
    from wellspring.operators.profile import describe_numeric

    values = [5, 1, 9, 9, 2, 7, 3.5]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    q1, median, q3 = statistics.quantiles(values, n=4, method="inclusive")
    expected = {"Count": 7, "Mean": statistics.mean(values), "StdDev": statistics.stdev(values),
                "Min": 1, "Q1": q1, "Median": median, "Q3": q3, "Max": 9}
    got = describe_numeric(df, "x").first().asDict()
    assert got.keys() == expected.keys()
    for k in expected:
        assert math.isclose(got[k], expected[k], rel_tol=1e-12), k
