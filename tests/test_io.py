"""Delimited readers and table sinks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wellspring import session
from wellspring.config import NULL_TOKENS
from wellspring.plans import jobs
from wellspring.schemas import AREA_COLUMNS
from wellspring.sources import delimited, sinks
from wellspring.sources.tables import read_table
from wellspring.streaming.queries import read_result_stream


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return str(path)


def test_missing_tokens_quotes_and_leading_zeros(spark, tmp_path):
    # Made-up results with every missing-value token, a doubled quote and reordered columns.
    lines = ["State,PWSID,Contaminant,MRL,SamplePointName,AnalyticalResultsSign,AnalyticalResultValue,Extra"]
    for i, token in enumerate(NULL_TOKENS):
        lines.append(f'01,0{i:02d},PFOA,{token},"Well ""{i}"", east",<,,x')
    lines.append('01,099,PFOA,0.004,plain,=,1e-3,x')
    path = _write(tmp_path / "samples.csv", "\n".join(lines) + "\n")
    rows = delimited.read_samples(spark, path).collect()
    assert [r["MRL"] for r in rows[:-1]] == [None] * len(NULL_TOKENS)
    assert rows[0]["SamplePointName"] == 'Well "0", east'
    assert rows[-1]["MRL"] == 0.004 and rows[-1]["AnalyticalResultValue"] == 0.001
    assert {r["State"] for r in rows} == {"01"} and rows[0]["PWSID"] == "000"
    assert rows[0]["ReportedAt"] is None
    positions = [r["_seq"]["pos"] for r in rows]
    assert positions == sorted(positions)


def test_tab_separated_readers_keep_text(spark, tmp_path):
    zips = delimited.read_zips(spark, _write(tmp_path / "z.txt", "PWSID\tZIPCODE\nA\t01234\nB\t NA\nC\tNULL\n"))
    assert [r["ZIPCODE"] for r in zips.collect()] == ["01234", " NA", None]
    reg = delimited.read_registry(spark, _write(
        tmp_path / "r.csv", 'PWSID,POPULATION_SERVED_COUNT,GW_SW_CODE,SERVICE_CONNECTIONS_COUNT,X\nA,"1,250",GW,\n'),
        columns=delimited.REGISTRY_COLUMNS)
    (row,) = reg.collect()
    assert row["POPULATION_SERVED_COUNT"] == "1,250" and row["SERVICE_CONNECTIONS_COUNT"] is None


def test_area_table_round_trip_keeps_values_and_prefixes(spark, tmp_path):
    values = {c: None for c in AREA_COLUMNS}
    values.update(Zip3="010", Contaminant="6:2 FTS", MeanConcentration=0.0001, MRL=1e-9, Units="µg/L",
                  NumSamples=3, NumDetections=1, NumSystems=1, PopulationServed=12.0, HasPFASTreatment=1,
                  Src_Airport=0.25, PriorPFAS='say "no"')
    from wellspring.schemas import AREA_TABLE

    df = spark.createDataFrame([tuple(values[c] for c in AREA_COLUMNS)], AREA_TABLE)
    out = str(tmp_path / "area")
    sinks.write_area_table(df, out)
    with pytest.raises(Exception):
        sinks.write_area_table(df, out)
    (row,) = sinks.read_area_table(spark, out).collect()
    for c, v in values.items():
        assert row[c] == v, c


def test_stored_csv_keeps_empty_text_nulls_quotes_and_line_breaks(spark, tmp_path):
    # Made-up texts that are easily damaged in delimited files.
    texts = [None, "", " ", '"', 'say "no", twice', "two\nlines", "a\r\nb", "NULL", "\\", ' lead', "trail\\"]
    df = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "id int, text string, x double")
    out = str(tmp_path / "texts")
    sinks.write_csv_table(df, out, ["id"])
    stored = {r["id"]: r["text"] for r in sinks.read_csv_table(spark, out, df.schema).collect()}
    assert stored == dict(enumerate(texts))


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_replaced_tables_are_whole_after_reruns_and_stops(spark, tmp_path, monkeypatch, fmt):
    out = f"{tmp_path}/table"

    def write_and_read(first: int) -> None:
        df = spark.range(first, first + 5, numPartitions=2).selectExpr("id", "'x' AS text")
        stored = sinks.replace_table(df, out, schema=df.schema, fmt=fmt)
        plain = spark.read.option("header", True).format(fmt).load(out)
        for found in (stored, plain):
            assert found.columns == ["id", "text"] and sorted(int(r["id"]) for r in found.collect()) == list(range(first, first + 5))

    write_and_read(0)
    write_and_read(10)
    moves = []

    def stop_at_second_move(*args, **kwargs):
        if moves:
            raise KeyboardInterrupt
        moves.append(args)
        move(*args, **kwargs)

    move = sinks._move_parts
    monkeypatch.setattr(sinks, "_move_parts", stop_at_second_move)
    with pytest.raises(KeyboardInterrupt):
        write_and_read(20)
    assert not sinks.is_complete(spark, out)
    monkeypatch.undo()
    write_and_read(30)
    assert sinks.is_complete(spark, out)


def test_area_jobs_leave_one_table_in_their_folders(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job, name in ((jobs.system_table_job, "system_table"), (jobs.area_table_job, "area_job/area_table")):
        job(spark, folder)
        rows = job(spark, folder).count()
        plain = spark.read.format("csv" if "area" in name else "parquet").option("header", True).load(jobs.output_path(spark, folder, name))
        assert plain.count() == rows > 0
    core = jobs.area_table_preview_job(spark, folder, n=5, columns=sinks.CORE_COLUMNS)
    assert core.columns == list(sinks.CORE_COLUMNS) and core.count() == 5


@pytest.mark.parametrize("options, expected", [({}, True), ({"multi_line": False}, False)])
def test_files_without_line_breaks_can_be_split(spark, monkeypatch, options, expected):
    read = []
    monkeypatch.setattr(jobs, "import_files", lambda *args, multi_line: read.append(multi_line))
    monkeypatch.setattr(jobs, "run_area_pipeline", lambda *args, **kwargs: None)
    jobs.area_table_from_files(spark, {}, "unused", **options)
    assert read == [expected]


def test_scan_tasks_read_a_bounded_size(spark, folder):
    wide = {"spark.sql.files.maxPartitionBytes": "128m", "spark.sql.files.openCostInBytes": "4m", "spark.sql.files.minPartitionNum": "1"}
    before = {key: spark.conf.get(key, None) for key in wide}
    try:
        for key, value in wide.items():
            spark.conf.set(key, value)
        spark.range(12).select(F.col("id").cast("string").alias("PWSID")).repartition(12).write.parquet(f"{folder}/zips.parquet")
        assert read_table(spark, folder, "zips").rdd.getNumPartitions() > 1
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5m")
        read_table(spark, folder, "zips")
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "5m"
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_tasks_after_a_shuffle_follow_the_stored_size(spark, folder, monkeypatch):
    few = {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
    before = {key: spark.conf.get(key, None) for key in few}
    monkeypatch.setattr(session, "TABLE_BYTES_PER_TASK", 1000)
    try:
        for key, value in few.items():
            spark.conf.set(key, value)
        for name, systems in (("zips", 10), ("samples", 20_000)):
            spark.range(systems).select(F.col("id").cast("string").alias("PWSID")).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        read_table(spark, folder, "zips")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        read_result_stream(spark, folder)
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert tasks > 20
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        read_table(spark, folder, "samples")
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == tasks
        assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")) == session.SHUFFLE_BYTES
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_the_default_number_of_shuffle_tasks_follows_the_stored_size_too(spark, folder, monkeypatch):
    key = "spark.sql.shuffle.partitions"
    plain = spark.newSession()
    plain.conf.unset(key)
    usual = int(plain.conf.get(key))
    plain.range(20_000).select(F.col("id").cast("string").alias("PWSID")).coalesce(1).write.parquet(f"{folder}/samples.parquet")
    monkeypatch.setattr(session, "TABLE_BYTES_PER_TASK", session.stored_bytes(plain, f"{folder}/samples.parquet") // (2 * usual))
    read_table(plain, folder, "samples")
    assert int(plain.conf.get(key)) >= 2 * usual


def test_imported_results_keep_their_position_without_a_sort(spark, tmp_path):
    given = tmp_path / "given"
    given.mkdir()
    _write(given / "a.csv", "SampleID,PWSID\nS1,P1\nS2,P1\n")
    _write(given / "b.csv", "SampleID,PWSID\n" + "".join(f"S{n},P1\n" for n in range(3, 60)))
    delimited.import_files(spark, {"samples": str(given)}, str(tmp_path / "imported"), multi_line=True)
    rows = read_table(spark, str(tmp_path / "imported"), "samples", with_order=True).orderBy("_seq").collect()
    assert [r["SampleID"] for r in rows] == [f"S{n}" for n in range(1, 60)]
    assert {r["_seq"]["path"].rpartition("/")[2] for r in rows} == {"a.csv", "b.csv"}
