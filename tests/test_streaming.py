"""Streaming and incremental jobs over several arriving files, with restarts."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import diff, duck
from tests.tables import stamp, write
from wellspring.plans import jobs
from wellspring.plans.reference_sql import reference_sql
from wellspring.schemas import REGISTRY
from wellspring.streaming import incremental
from wellspring.streaming import queries as streams

SQL = reference_sql()


def _row(i, pwsid, contaminant, sign, value, day="01/02/2024", mrl=1.0, units="ug/L", state="TX", sample=None):
    return {
        "SampleID": sample or f"S{i}", "PWSID": pwsid, "Contaminant": contaminant, "MRL": mrl, "Units": units,
        "AnalyticalResultsSign": sign, "AnalyticalResultValue": value, "State": state, "CollectionDate": day,
        "SampleEventCode": "SE1", "ReportedAt": stamp(i),
    }


# Made-up results arriving in three files; the third re-sends a line of the first.
BATCHES = [
    [_row(0, "A", "PFOA", "<", None), _row(1, "A", "PFOA", "=", 3.0), _row(2, "B", "PFOS", "=", 2.0)],
    [_row(3, "A", "PFOA", "=", 5.0, mrl=None), _row(4, "B", "PFOS", "<", None, day="2022-01-01"),
     _row(5, None, "PFOS", "=", 1.0)],
    [_row(1, "A", "PFOA", "=", 3.0), _row(6, "C", "PFOA", "=", 9.0, state="09")],
]


def land(folder: str, upto: int) -> None:
    import os
    import tempfile

    for i, rows in enumerate(BATCHES[:upto]):
        target = f"{folder}/samples-{i:03d}.parquet"
        if not os.path.exists(target):
            tmp = tempfile.mkdtemp()
            write(tmp, "samples", rows)
            os.replace(f"{tmp}/samples.parquet", target)


def test_ingest_drops_resent_lines_and_survives_restart(spark, tmp_path):
    source, root = tmp_path / "landing", tmp_path / "store"
    source.mkdir()
    land(str(source), 2)
    first = streams.ingest_results(spark, str(source), str(root)).count()
    assert first == 6
    land(str(source), 3)
    again = streams.ingest_results(spark, str(source), str(root))
    assert again.count() == 7
    assert streams.ingest_results(spark, str(source), str(root)).count() == 7


def test_running_summary_and_alerts_match_batch_answers(spark, tmp_path):
    source, root = tmp_path / "landing", tmp_path / "store"
    source.mkdir()
    land(str(source), 1)
    streams.running_summary(spark, str(source), str(root / "summary"))
    streams.new_detection_alerts(spark, str(source), str(root / "alerts"))
    land(str(source), 3)
    summary = {(r["PWSID"], r["Contaminant"]): r for r in
               streams.running_summary(spark, str(source), str(root / "summary")).collect()}
    assert summary[("A", "PFOA")]["NumSamples"] == 3
    assert summary[("A", "PFOA")]["MaxConcentration"] == 5.0
    assert summary[("A", "PFOA")]["MRL"] == 1.0
    alerts = streams.new_detection_alerts(spark, str(source), str(root / "alerts")).collect()
    keyed = {(r["PWSID"], r["Contaminant"]): r for r in alerts}
    assert len(alerts) == len(keyed) == 3
    assert keyed[("A", "PFOA")]["SampleID"] == "S1"


def test_weekly_counts_set_aside_late_rows(spark, tmp_path):
    source, root = tmp_path / "landing", tmp_path / "store"
    source.mkdir()
    land(str(source), 3)
    rows = streams.weekly_detections(spark, str(source), str(root)).collect()
    assert sum(r["NumResults"] for r in rows) == 6
    from wellspring.streaming.store import VersionedTable

    late = VersionedTable(spark, f"{root}/late").read_all()
    assert late.count() == 1


def test_incremental_system_table_equals_batch(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    rows = [r for b in BATCHES for r in b]
    rows[6]["ReportedAt"] = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    # A later quarter brings a system whose state sorts first in C's prefix, so
    # C, untouched by that batch, must resolve to it.
    late = _row(9, "D", "PFOS", "=", 1.0, state="AL")
    late["ReportedAt"] = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    write(str(data), "samples", rows + [late])
    write(str(data), "zips", [{"PWSID": "A", "ZIPCODE": "75001"}, {"PWSID": "B", "ZIPCODE": "75002"},
                              {"PWSID": "C", "ZIPCODE": "75003"}, {"PWSID": "D", "ZIPCODE": "75004"}])
    write(str(data), "survey", [{"PWSID": "A", "AdditionalDataElement": "PFASOccurrence", "Response": "Yes"}])
    write(str(data), "registry", [{"PWSID": "A", "SUBMISSIONYEARQUARTER": "2025Q1", "POPULATION_SERVED_COUNT": "10"}])
    write(str(data), "analytes", [])
    root = str(tmp_path / "inc")
    samples = jobs.samples_of(spark, str(data))
    zips, survey = jobs.table(spark, str(data), "zips"), jobs.survey_of(spark, str(data))
    stored = incremental.system_table_incremental(spark, samples, zips, survey, root)
    assert stored is not None
    con = duck(str(data))
    assert not diff(stored, con, SQL["system_table"])
    again = incremental.system_table_incremental(spark, samples, zips, survey, root)
    assert not diff(again, con, SQL["system_table"])
    state = {(r["PWSID"], r["Contaminant"]): r["State"] for r in again.collect()}
    assert state[("C", "PFOA")] == "AL"
    assert len(pq.ParquetFile(f"{data}/samples.parquet").schema_arrow) == 17


def test_merges_take_rows_that_arrive_late_in_any_quarter(spark, tmp_path):
    """Invented results: more rows for a merged quarter, then an older quarter, then nothing new."""
    steps = [[("B", "2024-05-02")], [("A", "2024-05-20")], [("C", "2024-01-15"), ("D", None)], []]
    landed = []
    for number, new in enumerate(steps):
        for pwsid, day in new:
            row = _row(len(landed), pwsid, "PFOA", "=", 2.0)
            row["ReportedAt"] = day and dt.datetime.fromisoformat(f"{day}T00:00:00+00:00")
            landed.append(row)
        data = tmp_path / f"data{number}"
        data.mkdir()
        write(str(data), "samples", landed)
        write(str(data), "zips", [{"PWSID": p, "ZIPCODE": "75001"} for p in "ABCD"])
        write(str(data), "survey", [{"PWSID": "A", "AdditionalDataElement": "PFASOccurrence", "Response": "Yes"}])
        write(str(data), "registry", [{"PWSID": "A"}])
        write(str(data), "analytes", [])
        samples = jobs.samples_of(spark, str(data))
        zips, survey = jobs.table(spark, str(data), "zips"), jobs.survey_of(spark, str(data))
        latest = incremental.merge_latest_results(spark, samples, str(tmp_path / "latest"))
        assert sorted(r["PWSID"] for r in latest.collect()) == sorted(r["PWSID"] for r in landed)
        table = incremental.system_table_incremental(spark, samples, zips, survey, str(tmp_path / "system"))
        assert not diff(table, duck(str(data)), SQL["system_table"])


def test_registry_merge_takes_any_quarter_spelling_and_late_quarters(spark, tmp_path):
    columns = "PWSID string, SUBMISSIONYEARQUARTER string"
    rows = [("A", "2025Q2"), ("B", "2025-Q1"), ("C", None)]
    for new, expected in (([], "2025Q2"), ([("A", "2024Q4")], "2025Q2"), ([("A", "2025Q3")], "2025Q3")):
        rows += new
        registry = spark.createDataFrame(rows, columns)
        for name in REGISTRY.fieldNames()[2:]:
            registry = registry.withColumn(name, F.lit(None).cast("string"))
        merged = {r["PWSID"]: r["SUBMISSIONYEARQUARTER"] for r in incremental.merge_registry(spark, registry, str(tmp_path)).collect()}
        assert merged == {"A": expected, "B": "2025-Q1", "C": None}


def test_ingest_keeps_old_rows_and_drops_late_repeats_of_a_table_in_parts(spark, tmp_path):
    """Invented results in a folder of part files: an old row after newer ones, and a repeat sent months later."""
    table, old, new = tmp_path / "in" / "samples.parquet", _row(0, "A", "PFOA", "=", 1.0), _row(1, "B", "PFOA", "=", 1.0)
    table.mkdir(parents=True)
    new["ReportedAt"] = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    for number, rows in enumerate([[new], [old], [old, new]]):
        write(str(tmp_path), "samples", rows)
        (tmp_path / "samples.parquet").rename(table / f"part-{number}.parquet")
        found = streams.ingest_results(spark, str(tmp_path / "in"), str(tmp_path / "store"))
        assert found.count() == min(number + 1, 2)


def test_alerts_take_the_earliest_detection_of_all_waiting_files(spark, tmp_path):
    """Invented results: the file read last holds the detection reported first."""
    source = tmp_path / "landing"
    source.mkdir()
    for number, rows in enumerate([[_row(5, "A", "PFOA", "=", 1.0)], [_row(2, "A", "PFOA", "=", 2.0)]]):
        write(str(tmp_path), "samples", rows)
        (tmp_path / "samples.parquet").rename(source / f"samples-{number}.parquet")
    found = {
        files: streams.new_detection_alerts(spark, str(source), f"{tmp_path}/{files}", max_files=files).first()["SampleID"]
        for files in (None, 1)
    }
    assert found == {None: "S2", 1: "S5"}  # one file a batch shows what a split backlog would do


def test_stored_tables_follow_changes_that_keep_the_number_of_rows(spark, tmp_path):
    """Invented rows of which one changes or moves at a time; every stored table must equal a rebuild."""
    rows = [_row(1, "A", "PFOA", "=", 1.0), _row(2, "B", "PFOA", "=", 2.0), _row(1, "A", "PFOA", "=", 5.0, sample="S1")]
    rows[2]["ReportedAt"] = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    tables = {
        "samples": rows, "zips": [{"PWSID": "A", "ZIPCODE": "75001"}, {"PWSID": "B", "ZIPCODE": "76001"}],
        "survey": [{"PWSID": "A", "AdditionalDataElement": "PFASOccurrence", "Response": "Yes"}],
        "registry": [{"PWSID": "A", "SUBMISSIONYEARQUARTER": "2025Q1", "POPULATION_SERVED_COUNT": "10"},
                     {"PWSID": "A", "SUBMISSIONYEARQUARTER": "2025Q2", "POPULATION_SERVED_COUNT": "20"}],
        "analytes": [],
    }
    changes = [
        ("zips", 1, {"ZIPCODE": "90001"}), ("survey", 0, {"Response": "No"}), ("samples", 0, {"AnalyticalResultValue": 7.0}),
        ("registry", 1, {"POPULATION_SERVED_COUNT": "30"}), ("registry", 1, {"PWSID": "B"}),
        ("samples", 2, {"PWSID": "B", "SampleID": "S9"}),  # the older version of S1 is current again
    ]
    data = str(tmp_path)
    for name, number, change in [("zips", 0, {}), *changes]:
        tables[name][number] |= change
        for table, own in tables.items():
            if table == name or not change:
                write(data, table, own)
        con = duck(data)
        assert not diff(jobs.system_table_incremental_job(spark, data), con, SQL["system_table"])
        assert not diff(jobs.latest_results_job(spark, data), con, SQL["latest_results"])
        assert not diff(jobs.registry_latest_job(spark, data), con, SQL["registry_latest"])
        assert jobs.area_table_preview_job(spark, data).collect() == sorted(jobs.area_rows(spark, data).collect())
