"""Atomic table replacement and the stream-maintained conviction fact."""

import tempfile
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civmetrics.plans import star
from civmetrics.sources.schemas import HOMICIDE_RECORDS, RAW_SCHEMAS
from civmetrics.sources.tables import read_source
from civmetrics.sources.warehouse import Warehouse
from civmetrics.streaming.homicide_stream import maintain_fact_homicide
from tests.compare import assert_same_rows
from tests.conftest import sample_dir


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")


def test_replace_is_atomic_and_repeatable(spark):
    wh = fresh_warehouse(spark)
    assert wh.replace("t", spark.range(5)) == 5
    assert wh.replace("t", spark.range(7)) == 7
    assert wh.table("t").count() == 7
    # A write that stops half-way lands only in the spare slot: readers keep the old table.
    spare = wh._slot_path("t", "a" if wh._current_slot("t") == "b" else "b")
    spark.range(100).write.mode("overwrite").parquet(spare)
    again = Warehouse(spark, wh.root)
    assert again.table("t").count() == 7
    assert again.replace("t", spark.range(3)) == 3
    assert Warehouse(spark, wh.root).table("t").count() == 3


def _write_parts(folder: str, frames) -> None:
    schema = pa.schema([(f.name, pa.string() if f.dataType.simpleString() == "string" else
                         pa.int32() if f.dataType.simpleString() == "int" else pa.float64())
                        for f in HOMICIDE_RECORDS.fields])
    for i, rows in enumerate(frames):
        table = pa.Table.from_pylist([r.asDict() for r in rows], schema=schema)
        pq.write_table(table, f"{folder}/part-{i:03d}-{uuid.uuid4().hex[:6]}.parquet")


def test_stream_pairs_late_rows_and_restarts_without_repeats(spark):
    records = read_source(spark, sample_dir("sf0.001"), "homicide_records")
    rows = records.orderBy("year", "country", "unit_of_measurement", "value").collect()
    rates = [r for r in rows if r["unit_of_measurement"] != "Counts"]
    counts = [r for r in rows if r["unit_of_measurement"] == "Counts"]
    # Rates come first, counts later and in two pieces: every pairing needs state.
    half = len(counts) // 2
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = fresh_warehouse(spark)
    _write_parts(folder, [rates, counts[:half]])
    first = maintain_fact_homicide(spark, folder, wh, max_files_per_trigger=1)
    assert first.count() > 0
    _write_parts(folder, [counts[half:]])
    final = maintain_fact_homicide(spark, folder, wh, max_files_per_trigger=1)
    expected = star.fact_homicide(records)
    assert sorted(final.collect()) == sorted(expected.collect())
    # A restart with nothing new neither loses nor repeats rows.
    again = maintain_fact_homicide(spark, folder, Warehouse(spark, wh.root))
    assert sorted(again.collect()) == sorted(expected.collect())


def test_stream_over_source_folder_matches_batch(spark):
    from civmetrics.streaming.homicide_stream import fact_homicide_stream
    src = sample_dir("odd")
    got = fact_homicide_stream(spark, src)
    want = star.fact_homicide(read_source(spark, src, "homicide_records"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_refresh_twice_gives_same_tables(spark):
    from civmetrics.plans.loading import daily_refresh
    src = sample_dir("sf0.001")
    first = sorted(daily_refresh(spark, src).collect())
    second = sorted(daily_refresh(spark, src).collect())
    assert first == second
    wh = Warehouse(spark)
    mart = wh.table("datamart")
    assert mart.count() == dict(first)["datamart"]
    assert_same_rows(mart.select(*mart.columns), spark_sql_free(spark, src))


def spark_sql_free(spark, src):
    """The mart built straight from the sources, wrapped to look like a DuckDB relation."""
    from civmetrics.plans.study import Study

    class Rel:
        def __init__(self, df):
            self._df = df

        def df(self):
            return self._df.toPandas()

    return Rel(Study(spark, src).datamart())


def test_stream_reads_a_folder_of_part_files(spark):
    from civmetrics.streaming.homicide_stream import fact_homicide_stream
    records = read_source(spark, sample_dir("sf0.001"), "homicide_records")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records.repartition(3).write.parquet(f"{src}/homicide_records.parquet")
    got = fact_homicide_stream(spark, src)
    want = star.fact_homicide(records)
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_reads_replaced_and_removed_files_anew(spark):
    records = read_source(spark, sample_dir("sf0.001"), "homicide_records")
    rows = records.collect()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = fresh_warehouse(spark)
    _write_parts(folder, [rows[::2], rows[1::2]])
    maintain_fact_homicide(spark, folder, wh)
    first, second = sorted(Path(folder).glob("*.parquet"))
    pq.write_table(pq.read_table(first).slice(0, len(rows) // 4), first)
    for _ in range(2):
        got = maintain_fact_homicide(spark, folder, wh)
        assert sorted(got.collect()) == sorted(star.fact_homicide(spark.read.parquet(folder)).collect())
        second.unlink(missing_ok=True)


def test_csv_exports_stage_like_the_parquet_inputs(spark):
    from civmetrics.plans.loading import STAGED_SOURCES, stage_csv_sources, staged_name
    from civmetrics.sources.files import write_csv
    src = sample_dir("odd")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seps = {"education_spending": ";"}
    for name in STAGED_SOURCES:
        write_csv(read_source(spark, src, name), f"{folder}/{name}", sep=seps.get(name, ","), null_value="\\N")
    wh = fresh_warehouse(spark)
    counts = stage_csv_sources(spark, {n: (f"{folder}/{n}", seps.get(n, ",")) for n in STAGED_SOURCES}, wh,
                               null_value="\\N")
    for row in counts.collect():
        original = read_source(spark, src, row["source_table"])
        staged = wh.table(staged_name(row["source_table"]))
        assert row["staged_rows"] == original.count()
        assert staged.exceptAll(original).count() == 0 and original.exceptAll(staged).count() == 0


def test_stream_batch_rewrites_only_its_years(spark):
    records = read_source(spark, sample_dir("sf0.001"), "homicide_records")
    late = records.where("year = 2005").limit(40).collect()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = fresh_warehouse(spark)

    def files() -> dict[str, set]:
        found = {}
        for table in ("homicide_measure_state", "fact_homicide_stream"):
            [name] = {p.name for p in Path(wh.root).glob(f"{table}_*")}
            for path in wh.parts(name).inputFiles():
                found.setdefault(path.split("part=")[1].split("/")[0], set()).add(path)
        return found

    _write_parts(folder, [records.collect()])
    maintain_fact_homicide(spark, folder, wh)
    before = files()
    _write_parts(folder, [late])
    got = maintain_fact_homicide(spark, folder, wh)
    assert {year for year, paths in files().items() if paths != before[year]} == {"2005"}
    assert sorted(got.collect()) == sorted(star.fact_homicide(spark.read.parquet(folder)).collect())


def test_refresh_goes_on_after_a_stop(spark, monkeypatch):
    """Stopped while the mart is built, the next run writes the mart alone; changed inputs start anew."""
    from civmetrics.plans import loading

    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_SCHEMAS:
        pq.write_table(pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet"), f"{src}/{name}.parquet")
    wh = fresh_warehouse(spark)
    monkeypatch.setattr(loading, "Warehouse", lambda _: Warehouse(spark, wh.root))
    written = lambda: {p.parent.name: len(list(p.parent.glob("slot=*"))) for p in Path(wh.root).glob("*/slot=*")}
    with monkeypatch.context() as stopped:
        stopped.setattr(star, "datamart", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loading.daily_refresh(spark, src)
    assert not wh.exists("dim_country") and len(written()) == 8
    counts = sorted(loading.daily_refresh(spark, src).collect())
    assert set(written().values()) == {1} and len(written()) == 9
    assert [(n, wh.table(n).count()) for n, _ in counts] == [tuple(r) for r in counts]
    table = pq.read_table(f"{src}/education_indicators.parquet")
    pq.write_table(table.slice(0, len(table) // 2), f"{src}/education_indicators.parquet")
    assert dict(loading.daily_refresh(spark, src).collect())["fact_education"] == len(table) // 2
