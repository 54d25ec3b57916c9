"""Tests for readers, writers, keyed tables and the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from kerbflow.errors import DataQualityError
from kerbflow.operators.frames import local_table
from kerbflow.sinks import keyed
from kerbflow.sinks.keyed import ConnectorTable, KeyedTable
from kerbflow.sinks.reports import write_report
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.sources import files
from kerbflow.sources.catalog import read_zones, register_inputs
from kerbflow.workspace import checkpoint, make_unique_path, materialize_to_parquet
from tests.comparing import collect_tuples

SCHEMA = "part INT, id INT, version INT"


@pytest.fixture
def rows(spark):
    return lambda *values: local_table(spark, values, SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), TableLayout(SCHEMA, ("part",)))


def test_upsert_replaces_by_key_and_preserves_other_partitions(store, rows):
    table = KeyedTable(store, ("part", "id"))
    assert collect_tuples(table.read()) == []
    table.upsert(rows((1, 1, 5), (1, 2, 5), (2, 1, 5)))
    original_files = set(Path(store.path).glob("part=2/*"))
    for _ in range(2):
        table.upsert(rows((1, 1, 4), (3, 1, 4)))
    table.upsert(rows())
    assert collect_tuples(table.read()) == [(1, 1, 4), (1, 2, 5), (2, 1, 5), (3, 1, 4)]
    assert set(Path(store.path).glob("part=2/*")) == original_files


def test_precedence_keeps_a_newer_stored_row(store, rows):
    table = KeyedTable(store, ("part", "id"), precedence="version DESC")
    table.upsert(rows((1, 1, 5), (1, 2, 5)))
    table.upsert(rows((1, 1, 4), (1, 2, 6)))
    assert collect_tuples(table.read()) == [(1, 1, 5), (1, 2, 6)]


def read_physical_rows(store):
    """Return the rows on disk, including superseded versions but excluding tombstones."""
    df = store.spark.read.parquet(store.path).filter("NOT _deleted")
    return collect_tuples(df, "part", "id", "version")


def test_delete_can_empty_a_partition_and_the_table(store, rows):
    table = KeyedTable(store, ("part", "id"))
    table.upsert(rows((1, 1, 1), (2, 1, 1), (2, 2, 2), (3, 1, 3)))
    table.upsert(rows((4, 1, 1)))
    table.delete("version = 1")
    assert (
        collect_tuples(table.read())
        == read_physical_rows(store)
        == [(2, 2, 2), (3, 1, 3)]
    )
    table.delete("true")
    assert collect_tuples(table.read()) == read_physical_rows(store) == []


def test_upsert_is_append_only_until_compaction(store, rows):
    table = KeyedTable(store, ("part", "id"))
    initial_rows = [(1, n, 0) for n in range(1000)]
    table.upsert(rows(*initial_rows))
    original_files = set(Path(store.path).rglob("*.parquet"))
    table.upsert(rows((1, 0, 1)))
    table.upsert(rows((1, 1, -1)), delete_where="version < 0")
    assert (
        original_files < set(Path(store.path).rglob("*.parquet"))
        and len(read_physical_rows(store)) == 1001
    )
    assert collect_tuples(table.read()) == [(1, 0, 1), *initial_rows[2:]]
    table.upsert(rows((1, 2, 3)))
    assert (
        collect_tuples(table.read())
        == read_physical_rows(store)
        == [(1, 0, 1), (1, 2, 3), *initial_rows[3:]]
    )


@pytest.mark.parametrize("failing_commit", [1, 2])
def test_crash_during_commit_causes_no_data_loss(
    store, rows, monkeypatch, failing_commit
):
    """The failing batch appends its run in commit 1 and compacts two runs in commit 2."""
    monkeypatch.setattr(keyed, "MERGE_WIDTH", 2)
    table = KeyedTable(store, ("part", "id"))
    commits = []
    table.upsert(rows((1, 1, 1), (1, 2, 1)))

    def write_with_injected_failure(spark, path, line):
        commits.append(path)
        files.write_note(spark, path, line)
        if len(commits) == failing_commit:
            Path(path).write_text(line[:5])
            raise ConnectionError("a failure that is made up for the test")

    monkeypatch.setattr(keyed, "write_note", write_with_injected_failure)
    with pytest.raises(ConnectionError):
        table.upsert(rows((1, 2, 2)))
    assert collect_tuples(table.read()) == [(1, 1, 1), (1, 2, failing_commit)]
    table.upsert(rows((1, 2, 2)))
    table.upsert(rows((1, 1, -1), (1, 3, 3)), delete_where="version < 0")
    assert collect_tuples(table.read()) == [(1, 2, 2), (1, 3, 3)]


def test_connector_table_supports_any_data_source(spark, tmp_path, rows):
    table = ConnectorTable(spark, "orc", {"path": str(tmp_path / "table")})
    table.upsert(rows((1, 2, 3)))
    assert collect_tuples(table.read()) == [(1, 2, 3)]


def test_verify_detects_row_count_and_schema_mismatches(spark, store, rows):
    assert store.overwrite(rows((1, 1, 1), (2, 1, 1))) == 2
    store.verify(2)
    with pytest.raises(DataQualityError, match="holds 2 rows"):
        store.verify(3)
    with pytest.raises(DataQualityError, match="columns"):
        ParquetTable(
            spark, store.path, TableLayout(f"{SCHEMA}, note STRING", ("part",))
        ).verify(2)


def test_read_zones_drops_malformed_csv_rows(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        'id,name,w,e,s,n\n1," Quay, Old ", 2 ,1,3,4\n2,Half,1,?,3,4\nx,Odd,1,2,3,4\n'
    )
    assert collect_tuples(read_zones(spark, str(path)).frame) == [
        (1, "Quay, Old", 1, 2, 3, 4, 1.5, 3.5)
    ]
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_zones(spark, str(tmp_path / "absent.csv"))


def test_fingerprint_detects_nested_file_changes(spark, tmp_path):
    nested_file = tmp_path / "month=1" / "part"
    nested_file.parent.mkdir()
    nested_file.write_text("a")
    original_fingerprint = files.compute_fingerprint(spark, [str(tmp_path)])
    assert files.compute_fingerprint(spark, [str(tmp_path)]) == original_fingerprint
    nested_file.write_text("ab")
    assert files.compute_fingerprint(spark, [str(tmp_path)]) != original_fingerprint


def test_write_report_outputs_aligned_text(spark, tmp_path):
    report_df = spark.sql("SELECT 'p95' AS measure, 1.5D AS sec, NULL AS note")
    write_report(report_df, str(tmp_path / "report"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_report(report_df, str(tmp_path))
    write_report(report_df, str(tmp_path / "report"), replace=True)
    (report_file,) = tmp_path.glob("report/*.txt")
    assert report_file.read_text().splitlines()[::2] == [
        "| measure | sec    | note |",
        "| p95     | 1.5000 | -    |",
    ]


def test_inputs_can_be_queried_with_sql(spark, town_dir):
    register_inputs(spark, town_dir)
    assert spark.sql("SELECT max(population) FROM zone_residents").first()[0] == 9000


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_paths = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_paths and df.count() == 3
    )
    assert all(
        checkpoint_dir in path
        for path in materialize_to_parquet(df, "numbers").inputFiles()
    )
    assert make_unique_path(spark, "scratch").startswith(checkpoint_dir)
