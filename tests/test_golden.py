"""The hand-sized golden case: 13 made-up results through both output tables."""

from __future__ import annotations

import math

import pytest

from tests.tables import csv_rows, write
from wellspring.__main__ import main
from wellspring.config import SOURCE_COLUMNS
from wellspring.operators.geography import detections_by_contaminant
from wellspring.plans import jobs, pipeline
from wellspring.sources import delimited, sinks

# Made-up results, ZIP codes, survey answers and registry rows for the test.
SAMPLES = """
PWSID,CollectionDate,Contaminant,MRL,Units,AnalyticalResultsSign,AnalyticalResultValue,State
A,1/5/2023,C1,4,,<,99,MA
A,4/5/2023,C1,3,ug/L,=,10,MA
B,1/9/2023,C1,2,ug/L,=,6,NH
01T,2/1/2023,C1,5,ug/L,=,8,01
A,1/5/2023,C2,1,ug/L,,,MA
B,1/9/2023,C2,1,ug/L,=,5,NH
A,1/5/2023,PFDA,3,ug/L,=,7,MA
P,3/1/2023,C1,4,ug/L,=,9,PR
N,3/1/2023,C1,4,ug/L,=,9,VT
Z,3/1/2023,C1,4,ug/L,=,9,NH
X,3/1/2023,C1,4,ug/L,=,9,NH
U,3/1/2023,C1,4,ug/L,=,9,09
,3/1/2023,C1,4,ug/L,=,9,MA
"""

ZIPS = """
PWSID,ZIPCODE
A,01001
A,01002
B,01003
B,03001
01T,01004
P,00601
Z,03002
X,03003
U,99901
"""

SURVEY = """
PWSID,AdditionalDataElement,Response
A,PFASOccurrence,No
A,PFASOccurrence,DK
B,PFASOccurrence,Maybe
A,PotentialPFASSources,No
A,PotentialPFASSources,Yes
A,PotentialPFASSourcesDetail,AO
A,PotentialPFASSourcesDetail,AO
B,PotentialPFASSourcesDetail,MB
B,PotentialPFASSourcesDetail,ZZ
A,PFASTreatment,NMT
01T,PFASTreatment,
Z,PFASTreatment,NMT
Z,PFASTreatment,GAC
"""

REGISTRY = """
PWSID,POPULATION_SERVED_COUNT,GW_SW_CODE,SERVICE_CONNECTIONS_COUNT
A,100,GW,40
B,300,SW,
01T,100,,10
P,500,SW,200
N,50,GW,20
Z,0,GW,1
X,unknown,GW,1
"""

EXPECTED_SYSTEM = """
PWSID,Contaminant,MeanConcentration,MaxConcentration,MRL,Units,DetectionRate,NumSamples,NumDetections,State,Zip3,PriorPFAS,KnownPFASSources,Src_Airport,Src_MilitaryBase,HasPFASTreatment
01T,C1,8,8,5,ug/L,1,1,1,MA,010,,,0,0,1
A,C1,6.414214,10,4,ug/L,0.5,2,1,MA,010,DK,Yes,1,0,0
A,C2,,,1,ug/L,1,1,1,MA,010,DK,Yes,1,0,0
B,C1,6,6,2,ug/L,1,1,1,NH,010,Maybe,,0,1,0
B,C1,6,6,2,ug/L,1,1,1,NH,030,Maybe,,0,1,0
B,C2,5,5,1,ug/L,1,1,1,NH,010,Maybe,,0,1,0
B,C2,5,5,1,ug/L,1,1,1,NH,030,Maybe,,0,1,0
U,C1,9,9,4,ug/L,1,1,1,,999,,,0,0,0
X,C1,9,9,4,ug/L,1,1,1,NH,030,,,0,0,0
Z,C1,9,9,4,ug/L,1,1,1,NH,030,,,0,0,1
"""

EXPECTED_AREA = """
Zip3,Contaminant,MeanConcentration,MaxConcentration,MRL,Units,DetectionRate,NumSamples,NumDetections,NumSystems,State,PopulationServed,ServiceConnections,WaterSourceType,PriorPFAS,KnownPFASSources,HasPFASTreatment,Src_Airport,Src_MilitaryBase
010,C1,6.482843,7.2,5,ug/L,0.9,4,3,3,MA,500,50,GW,DK,Yes,1,0.2,0.6
010,C2,,,1,ug/L,1,2,2,2,MA,400,40,GW,DK,Yes,0,0.25,0.75
030,C1,6,6,2,ug/L,1,1,1,1,NH,300,0,SW,No,,0,0,1
030,C2,5,5,1,ug/L,1,1,1,1,NH,300,0,SW,No,,0,0,1
"""


def write_fixture(folder: str, samples=SAMPLES, zips=ZIPS, survey=SURVEY, registry=REGISTRY) -> None:
    write(folder, "samples", csv_rows(samples, ("MRL", "AnalyticalResultValue")))
    write(folder, "zips", csv_rows(zips))
    write(folder, "survey", csv_rows(survey))
    write(folder, "registry", csv_rows(registry))


def same(actual, expected) -> bool:
    if expected in (None, ""):
        return actual is None
    if isinstance(actual, (int, float)) and not isinstance(actual, bool):
        return math.isclose(float(actual), float(expected), rel_tol=0, abs_tol=5e-7)
    return str(actual) == expected


def check(rows, expected_text: str, keys: tuple[str, ...], defaults: dict | None = None) -> None:
    expected = csv_rows(expected_text)
    got = {tuple(r[k] for k in keys): r.asDict() for r in rows}
    assert len(rows) == len(expected)
    for e in expected:
        g = got[tuple(e[k] for k in keys)]
        for name, value in e.items():
            assert same(g[name], value), (name, g[name], value)
        for name, value in (defaults or {}).items():
            if name not in e:
                assert g[name] == value, (name, g[name])


OTHER_FLAGS = {c: 0 for c in SOURCE_COLUMNS if c not in ("Src_Airport", "Src_MilitaryBase")}


def test_system_table(spark, folder):
    write_fixture(folder)
    rows = jobs.system_table_rows(spark, folder).collect()
    check(rows, EXPECTED_SYSTEM, ("PWSID", "Contaminant", "Zip3"), OTHER_FLAGS)


def test_area_table(spark, folder):
    write_fixture(folder)
    rows = jobs.area_rows(spark, folder).collect()
    check(rows, EXPECTED_AREA, ("Zip3", "Contaminant"), {c: 0.0 for c in OTHER_FLAGS})


def test_written_area_table_round_trip(spark, folder):
    write_fixture(folder)
    rows = jobs.area_table_job(spark, folder).collect()
    check(rows, EXPECTED_AREA, ("Zip3", "Contaminant"))
    assert {r["Zip3"] for r in rows} == {"010", "030"}


def test_detection_ranking(spark, folder):
    write_fixture(folder)
    ranked = detections_by_contaminant(jobs.located_of(spark, folder)).collect()
    assert {(r["Contaminant"], r["NumDetections"], r["Rank"]) for r in ranked} == {
        ("C1", 8, 1), ("C2", 3, 2), ("PFDA", 1, 3)
    }


def test_stage_row_counts(spark, folder):
    write_fixture(folder)
    summary = jobs.sample_summary_job(spark, folder)
    located = jobs.located_of(spark, folder)
    assert summary.count() == 11
    assert located.count() == 12
    assert jobs.system_table_rows(spark, folder).count() == 10
    assert jobs.area_rows(spark, folder).count() == 4


def _delimited(tmp, name: str, text: str, sep: str) -> str:
    path = f"{tmp}/{name}.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text.strip().replace(",", sep) + "\n")
    return path


def test_golden_from_delimited_files(spark, tmp_path):
    samples = delimited.read_samples(spark, _delimited(tmp_path, "samples", SAMPLES, ","))
    zips = delimited.read_zips(spark, _delimited(tmp_path, "zips", ZIPS, "\t"))
    survey = delimited.read_survey(spark, _delimited(tmp_path, "survey", SURVEY, "\t"))
    registry = delimited.read_registry(spark, _delimited(tmp_path, "registry", REGISTRY, ","))
    system = pipeline.system_table(samples, zips, survey)
    check(system.collect(), EXPECTED_SYSTEM, ("PWSID", "Contaminant", "Zip3"), OTHER_FLAGS)
    check(pipeline.area_table(system, registry).collect(), EXPECTED_AREA, ("Zip3", "Contaminant"))


def test_import_then_run_from_the_command_line(spark, tmp_path, capsys):
    files = [f"--{name}={_delimited(tmp_path, name, text, sep)}" for name, text, sep in (
        ("samples", SAMPLES, ","), ("zips", ZIPS, "\t"), ("survey", SURVEY, "\t"), ("registry", REGISTRY, ","))]
    main(["import", f"{tmp_path}/tables", *files])
    main(["run", f"{tmp_path}/tables", f"{tmp_path}/out"])
    assert "4 rows" in capsys.readouterr().out
    area = sinks.read_area_table(spark, f"{tmp_path}/out/area_table")
    check(area.collect(), EXPECTED_AREA, ("Zip3", "Contaminant"))


@pytest.mark.parametrize("change", ["second_nh", "register_u", "blank_x", "duplicate_a", "bad_numbers"])
def test_variants(spark, folder, change):
    samples, zips, survey, registry = SAMPLES, ZIPS, SURVEY, REGISTRY
    if change == "second_nh":
        samples = samples.rstrip() + "\nM,3/1/2023,C1,4,ug/L,=,9,NH\n"
        zips = zips.rstrip() + "\nM,01005\n"
    elif change == "register_u":
        registry = registry.rstrip() + "\nU,10,GW,1\n"
    elif change == "blank_x":
        samples = samples.replace("X,3/1/2023,C1,4,ug/L,=,9,NH", "X,3/1/2023,C1,4,ug/L,=,9,")
    elif change == "duplicate_a":
        registry = registry.rstrip() + "\nA,100,GW,40\n"
    elif change == "bad_numbers":
        registry = registry.replace("N,50,GW,20", "N,NAN,GW,20").replace("01T,100,,10", "01T,12d,,10")
    write_fixture(folder, samples, zips, survey, registry)
    system = {(r["PWSID"], r["Contaminant"], r["Zip3"]): r for r in jobs.system_table_rows(spark, folder).collect()}
    area = {(r["Zip3"], r["Contaminant"]): r for r in jobs.area_rows(spark, folder).collect()}
    if change == "second_nh":
        assert system[("01T", "C1", "010")]["State"] == "MA"
    elif change == "register_u":
        assert area[("999", "C1")]["State"] is None
    elif change == "blank_x":
        assert system[("X", "C1", "030")]["State"] is None
    elif change == "duplicate_a":
        assert area[("010", "C1")]["PopulationServed"] == 600
        assert area[("010", "C1")]["NumSystems"] == 3
    elif change == "bad_numbers":
        assert area[("010", "C1")]["NumSystems"] == 2


def test_none_token_reads_as_null_and_counts_as_treated(spark, tmp_path):
    survey_text = SURVEY.replace("A,PFASTreatment,NMT", "A,PFASTreatment,None")
    samples = delimited.read_samples(spark, _delimited(tmp_path, "samples", SAMPLES, ","))
    zips = delimited.read_zips(spark, _delimited(tmp_path, "zips", ZIPS, "\t"))
    survey = delimited.read_survey(spark, _delimited(tmp_path, "survey", survey_text, "\t"))
    rows = {(r["PWSID"], r["Contaminant"], r["Zip3"]): r for r in pipeline.system_table(samples, zips, survey).collect()}
    assert rows[("A", "C1", "010")]["HasPFASTreatment"] == 1
