"""Landing files are loaded once and in full, and the catalog is rebuilt from all records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import full_load, ingest, landing_refresh
from marquee.sources.batch_store import BatchStore
from marquee.sources.tables import EXPORT_FIELDS, read_table, read_titles
from tests.conftest import duck, rows_of, sql_rows
from tests.test_landing import brute_force


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "landing"), ingest.LANDING_TABLES)


def test_files_are_loaded_once(spark, odd_dir, store):
    lines = read_table(spark, odd_dir, "export_lines")
    names = sorted(r.export_file for r in lines.select("export_file").distinct().collect())
    first = lines.filter(F.col("export_file") <= names[len(names) // 2 - 1])
    assert store.read("accepted").count() == 0
    assert ingest.load_new_files(first, store)
    assert ingest.load_new_files(first, store) is None
    assert ingest.load_new_files(lines, store)
    assert ingest.load_new_files(lines, store) is None
    _, rejected, accepted = brute_force(lines.collect())
    assert sorted(map(tuple, store.read("accepted").collect()), key=repr) == accepted
    assert sorted(map(tuple, store.read("quarantine").collect()), key=repr) == rejected
    assert store.read("files").count() == lines.select("export_file").distinct().count()


@pytest.mark.parametrize("stopped_at", ["accepted", "quarantine", "files", "complete"])
def test_a_stopped_run_is_done_again(spark, small_dir, store, monkeypatch, stopped_at):
    from pyspark.sql.readwriter import DataFrameWriter

    lines = read_table(spark, small_dir, "export_lines")
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **options):
        if f"/{stopped_at}/" in path:
            raise RuntimeError("stopped")
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.load_new_files(lines, store)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    assert store.read("accepted").count() == store.read("files").count() == 0
    assert ingest.load_new_files(lines, store)
    assert rows_of(store.read("accepted")) == rows_of(ingest.accepted_records(lines))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_catalog_of_all_records(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    got = rows_of(landing_refresh.run_landing_catalog_refresh(spark, root))
    assert rows_of(landing_refresh.run_landing_catalog_refresh(spark, root)) == got
    lines = read_table(spark, root, "export_lines").collect()
    landed = {}
    for line in lines:
        landed[line.export_file] = min(line.landed_at, landed.get(line.export_file, line.landed_at))
    accepted = sorted(brute_force(lines)[2], key=lambda r: (landed[r[0]], r[0].encode(), r[1]))
    fields = ", ".join(f'"{c}"' for c in EXPORT_FIELDS)
    con = duck(root)
    con.execute(f"CREATE TABLE records AS SELECT rec_no, {fields} FROM titles")
    last = con.execute("SELECT max(rec_no) FROM records").fetchall()[0][0]
    con.executemany(f"INSERT INTO records VALUES ({', '.join('?' * 13)})", [(last + 1 + i, *r[2:]) for i, r in enumerate(accepted)])
    con.execute("DROP VIEW titles")
    con.execute("ALTER TABLE records RENAME TO titles")
    assert got == sql_rows(con, full_load.CATALOG_FIRST_DIRECTOR_SQL)
    assert len(got) > full_load.build_catalog(read_titles(spark, root)).count()
