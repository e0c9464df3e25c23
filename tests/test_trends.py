"""Trends by ranks, resampled intervals and silent sampling points against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, permutations

import numpy as np

from tests.tables import write
from wellspring.operators.intervals import area_mean_intervals
from wellspring.operators.trends import concentration_trends
from wellspring.plans import jobs
from wellspring.streaming import silence


def plain_order(a, b):
    """1 if result b is certainly higher than a, -1 if certainly lower; results are (day, detected, value, reporting level)."""
    (_, da, va, ma), (_, db, vb, mb) = a, b
    if da and db:
        return 0 if None in (va, vb) or abs(va - vb) <= 1e-9 * max(abs(va), abs(vb)) else (1 if vb > va else -1)
    if db and None not in (vb, ma) and vb >= ma * (1 - 1e-9):
        return 1
    if da and not db and None not in (va, mb) and va >= mb * (1 - 1e-9):
        return -1
    return 0


def balance(results):
    found = [plain_order(*sorted(pair, key=lambda r: r[0])) for pair in combinations(results, 2) if pair[0][0] != pair[1][0]]
    return found.count(1), found.count(-1)


def test_trends_equal_all_orders(spark):
    """Invented results of up to five per sampling point, so that every order of them can be tried."""
    chance, rows, expected = random.Random(5), [], {}
    for system in range(25):
        rises = falls = variance = 0
        for point in range(2):
            results = [
                (dt.date(2024, 1, 1) + dt.timedelta(days=chance.randint(0, 4)), chance.random() < 0.7,
                 chance.choice([1.0, 1.0 + 1e-12, 2.0, 3.0, None]), chance.choice([1.0, 2.0, None]))
                for _ in range(chance.randint(1, 5))
            ]
            results = [(day, d, v if d else None, m) for day, d, v, m in results]
            rows += [(f"S{system}", None if point else "F", "P", "PFOA", day, int(d), v, m) for day, d, v, m in results]
            own = balance(results)
            rises, falls = rises + own[0], falls + own[1]
            days = [r[0] for r in results]
            differences = [up - down for up, down in (balance([(day, *r[1:]) for day, r in zip(days, order)]) for order in permutations(results))]
            variance += np.mean(np.square(differences))
        if rises + falls:
            expected[f"S{system}"] = (rises, falls, (rises - falls) / variance**0.5)
    rows.append(("S99", "F", "P", "PFOA", None, 1, 5.0, 1.0))
    columns = "PWSID string, FacilityID string, SamplePointID string, Contaminant string, CollectionDay date, Detected int, ValueUgL double, MRLUgL double"
    found = {r["PWSID"]: (r["NumRises"], r["NumFalls"], r["Z"]) for r in concentration_trends(spark.createDataFrame(rows, columns)).collect()}
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[k], expected[k]) for k in expected)


def test_interval_bounds_lie_where_they_should(spark):
    chance = np.random.default_rng(2)
    rows, groups = [], {}
    for group, count in enumerate((1, 2, 3, 12, 60)):
        own = [(float(chance.exponential()), float(chance.integers(1, 1000))) for _ in range(count)]
        groups[f"{group:03d}"] = own
        rows += [(f"{group:03d}", "PFOA", f"S{k}", value, people) for k, (value, people) in enumerate(own)]
    rows += [("900", "PFOA", "A", None, 5.0), ("900", "PFOA", "B", 1.0, 5.0), ("901", "PFOA", "A", 1.0, 5.0), ("901", "PFOA", "A", 3.0, 5.0)]
    frame = spark.createDataFrame(rows, "Zip3 string, Contaminant string, PWSID string, MeanConcentration double, PopulationServed double")
    found = {r["Zip3"]: r for r in area_mean_intervals(frame).collect()}
    assert found["900"]["MeanConcentration"] is found["900"]["Lower"] is found["900"]["Upper"] is None
    assert found["901"]["NumSystems"] == 1 and found["901"]["Lower"] == found["901"]["Upper"] == found["901"]["MeanConcentration"] == 2.0
    for name, own in groups.items():
        values, people = np.array(own).T
        row, drawn = found[name], chance.integers(len(own), size=(100_000, len(own)))
        means = (values * people)[drawn].sum(axis=1) / people[drawn].sum(axis=1)
        assert np.isclose(row["MeanConcentration"], (values * people).sum() / people.sum()) and row["NumSystems"] == len(own)
        near = 1e-9 * abs(means)
        assert (means <= row["Lower"] + near).mean() >= 0.01 and (means < row["Lower"] - near).mean() <= 0.05
        assert (means >= row["Upper"] - near).mean() >= 0.01 and (means > row["Upper"] + near).mean() <= 0.05
    again = area_mean_intervals(frame.repartition(5)).collect()
    assert {r["Zip3"]: (r["Lower"], r["Upper"]) for r in again} == {k: (r["Lower"], r["Upper"]) for k, r in found.items()}


def test_silences_are_told_once_across_restarts(spark, tmp_path):
    """Invented results arriving file by file; a point falls silent, is told, resumes and falls silent again."""
    def row(point, day, event, water="SW"):
        return {"SampleID": "x", "PWSID": "A", "SamplePointID": point, "SampleEventCode": event, "FacilityWaterType": water,
                "ReportedAt": dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)}

    files = [
        [row("p", 0, "SE1"), row("q", 0, "SE1", "GW"), row("q", 10, "SE2", "GW"), row("r", 0, "SE1"), row("r", 215, "SE1")],
        [row("s", 216, "SE1"), row("s", 216, "SE1")],
        [row("p", 300, "SE2")],
        [row("s", 300, None), row("r", 400, "SE2"), row("t", 516, None)],
    ]
    expected = [set(), {("p", 0, 1)}, {("p", 0, 1)}, {("p", 0, 1), ("p", 300, 2), ("s", 300, 1)}]
    source, start = tmp_path / "in", dt.datetime(2023, 1, 1)
    source.mkdir()
    for number, (rows, told) in enumerate(zip(files, expected, strict=True)):
        write(str(tmp_path), "samples", rows)
        (tmp_path / "samples.parquet").rename(source / f"samples-{number}.parquet")
        for _ in range(2):  # a rerun without new files changes nothing
            found = silence.silent_point_alerts(spark, str(source), str(tmp_path / "store")).collect()
            assert len(found) == len(told)
            assert {(r["SamplePointID"], (r["LastReportedAt"] - start).days, r["NumEvents"]) for r in found} == told


def test_repaired_zip_codes_are_one(spark, tmp_path):
    # Made-up spellings of one ZIP code, and codes that cannot be repaired.
    spellings = ["01234", "1234", " 01234", "01234-5678", "\t1234-5678 ", " 1234"]
    write(str(tmp_path), "zips", [{"PWSID": "A", "ZIPCODE": z} for z in [*spellings, None, "", "x1234", "012345", "-1234"]])
    write(str(tmp_path), "analytes", [{"Contaminant": "PFOA"}])
    result = {"SampleID": "1", "PWSID": "A", "Contaminant": "PFOA", "Units": "ng/L", "AnalyticalResultsSign": "=", "AnalyticalResultValue": 5.0}
    write(str(tmp_path), "samples", [result])
    (row,) = jobs.zip_code_report_job(spark, str(tmp_path)).collect()
    assert tuple(row) == ("01234", "PFOA", 1, 1, 0.005, "A")
