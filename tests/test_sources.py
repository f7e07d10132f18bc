"""Test warehouse tables, CSV ingestion, checkpoint configuration and the HTTP source."""

import io
from datetime import datetime
from email.message import Message
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from gridgap.plans.weather_store import maintain
from gridgap.scratch import get_checkpoint_dir
from gridgap.sources import warehouse as warehouse_module
from gridgap.sources import web
from gridgap.sources.csv_files import load_csv_tables, read_csv
from gridgap.sources.warehouse import MissingTableError, View, Warehouse
from tests.support import create_df, to_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_missing_table_raises_and_new_table_is_empty(warehouse):
    with pytest.raises(MissingTableError, match="no table pairs"):
        warehouse.read("pairs")
    warehouse.create("pairs", KEY_VALUE_SCHEMA)
    assert warehouse.read("pairs").columns == ["key", "value"]
    assert to_sorted_rows(warehouse.read("pairs")) == []


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.replace(
        "pairs", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    )
    warehouse.replace("pairs", snapshot_df.withColumn("value", F.col("value") + 1))
    assert to_sorted_rows(snapshot_df) == [("a", 1)]
    assert to_sorted_rows(Warehouse(spark, warehouse.root.path).read("pairs")) == [
        ("a", 2)
    ]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(100, numPartitions=4).select(
        F.expr("if(id = 99, raise_error('lost'), id) AS id")
    )
    with pytest.raises(Exception, match="lost"):
        getattr(warehouse, write)("numbers", failing_df)
    assert to_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_initial_files_are_not_modified(spark, warehouse, tmp_path):
    create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]).write.parquet(
        str(tmp_path / "given")
    )
    initial_files = sorted((tmp_path / "given").iterdir())
    warehouse.create("pairs", KEY_VALUE_SCHEMA, str(tmp_path / "given"))
    assert to_sorted_rows(
        warehouse.append("pairs", create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    ) == [("b", 2)]
    warehouse.create("pairs", KEY_VALUE_SCHEMA)
    assert to_sorted_rows(warehouse.read("pairs")) == [("a", 1), ("b", 2)]
    assert sorted((tmp_path / "given").iterdir()) == initial_files


def test_warehouse_can_be_moved(spark, warehouse, tmp_path):
    warehouse.replace("pairs", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    new_root = Path(warehouse.root.path).rename(tmp_path / "new place")
    assert to_sorted_rows(Warehouse(spark, str(new_root)).read("pairs")) == [("a", 1)]


def test_append_supports_partitioned_initial_files(spark, warehouse, tmp_path):
    create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]).write.partitionBy(
        "key"
    ).parquet(str(tmp_path / "given"))
    warehouse.create("pairs", KEY_VALUE_SCHEMA, str(tmp_path / "given"))
    assert to_sorted_rows(warehouse.read("pairs")) == [("a", 1), ("b", 2)]
    warehouse.append("pairs", create_df(spark, KEY_VALUE_SCHEMA, [("c", 3)]))
    assert to_sorted_rows(warehouse.read("pairs")) == [("a", 1), ("b", 2), ("c", 3)]


def test_batch_append_is_idempotent_across_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_UNMERGED_BATCHES", 2)
    for batch_id in (0, 0, 1, 1, 2, 2):
        appended_df = warehouse.append(
            "pairs", create_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id
        )
        assert to_sorted_rows(appended_df) == [("a", batch_id)]
    assert to_sorted_rows(warehouse.read("pairs")) == [("a", 0), ("a", 1), ("a", 2)]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.create("pairs", KEY_VALUE_SCHEMA)
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append("pairs", create_df(spark, "key string, value double"))


def test_upsert_results_are_consistent_across_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_UNMERGED_UPSERTS", 2)
    expected_latest, expected_max = {}, {}
    for batch in [{"a": 5, None: 1}, {"a": 3, "b": 1}, {None: 2}, {"a": 4}, {"b": 0}]:
        warehouse.upsert(
            "last_written", create_df(spark, KEY_VALUE_SCHEMA, batch.items()), ["key"]
        )
        warehouse.upsert(
            "greatest",
            create_df(spark, KEY_VALUE_SCHEMA, batch.items()),
            ["key"],
            newest_by=["value"],
        )
        expected_latest |= batch
        expected_max |= {
            key: max(value, expected_max.get(key, value))
            for key, value in batch.items()
        }
        assert sorted(
            to_sorted_rows(warehouse.read("last_written")), key=str
        ) == sorted(expected_latest.items(), key=str)
        assert sorted(to_sorted_rows(warehouse.read("greatest")), key=str) == sorted(
            expected_max.items(), key=str
        )


def test_publish_is_atomic_across_tables(spark, warehouse):
    class PartialCommitWarehouse(Warehouse):
        def _commit(self, name, version, release=None):
            if name == "second":
                raise RuntimeError("lost")
            super()._commit(name, version, release)

    warehouse.publish({"first": spark.range(1), "second": spark.range(1)})
    with pytest.raises(Exception, match="lost"):
        warehouse.publish(
            {
                "first": spark.range(2),
                "second": spark.range(2).where("raise_error('lost') IS NULL"),
            }
        )
    with pytest.raises(RuntimeError, match="lost"):
        PartialCommitWarehouse(spark, warehouse.root.path).publish(
            {"first": spark.range(3), "second": spark.range(3)}
        )
    assert [df.count() for df in warehouse.reopened().register().values()] == [1, 1]
    warehouse.publish({"first": spark.range(4), "second": spark.range(4)})
    assert [df.count() for df in warehouse.reopened().register().values()] == [4, 4]


def test_view_retains_published_snapshot_after_reopening_warehouse(spark, warehouse):
    warehouse.replace("pairs", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]))
    warehouse.publish({"doubled": View("pairs", ["value * 2 AS twice"], "key = 'b'")})
    warehouse.replace("pairs", create_df(spark, KEY_VALUE_SCHEMA))
    warehouse.discard_own_superseded("pairs")
    assert to_sorted_rows(warehouse.reopened().read("doubled")) == [(4,)]


def test_upsert_compacts_only_partitions_over_threshold(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_UNMERGED_UPSERTS", 2)
    warehouse.create("pairs", KEY_VALUE_SCHEMA, partition_by="length(key)")
    warehouse.upsert(
        "pairs",
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 0), ("bb", 0), (None, 0)]),
        ["key"],
    )
    untouched_files = warehouse.read("pairs", partitions=[2]).inputFiles()
    for value in (1, 2):
        warehouse.upsert(
            "pairs", create_df(spark, KEY_VALUE_SCHEMA, [("a", value)]), ["key"]
        )
        assert to_sorted_rows(warehouse.read("pairs")) == [
            ("a", value),
            ("bb", 0),
            (None, 0),
        ]
    assert warehouse.read("pairs", partitions=[2]).inputFiles() == untouched_files
    assert len(warehouse.read("pairs", partitions=[1, 7]).inputFiles()) == 1


def test_maintenance_deletes_only_current_run_files_and_is_idempotent(spark, warehouse):
    warehouse.create("pairs", KEY_VALUE_SCHEMA, partition_by="value")
    warehouse.append("pairs", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]))
    next_run_warehouse = Warehouse(spark, warehouse.root.path)
    next_run_warehouse.append("pairs", create_df(spark, KEY_VALUE_SCHEMA, [("c", 1)]))
    (superseded_path,) = maintain(next_run_warehouse, "pairs")
    files = sorted(Path(warehouse.root.path).rglob("*"))
    assert to_sorted_rows(
        spark.read.parquet((warehouse.root / superseded_path).path)
    ) == [("a", 1)]
    assert sum(file.suffix == ".parquet" for file in files) == 3
    assert to_sorted_rows(warehouse.read("pairs")) == [("a", 1), ("b", 2), ("c", 1)]
    assert (
        maintain(next_run_warehouse, "pairs") == [superseded_path]
        and sorted(Path(warehouse.root.path).rglob("*")) == files
    )


def test_create_json_does_not_overwrite_existing_file(warehouse):
    (warehouse.root / "note.json").create_json({"by": "first"})
    with pytest.raises(FileExistsError):
        (warehouse.root / "note.json").create_json({"by": "second"})
    assert (warehouse.root / "note.json").read_json() == {"by": "first"}


def test_cluster_requires_explicit_checkpoint_dir():
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"


def test_csv_load_preserves_values(warehouse, tmp_path):
    files = {
        "raw_customers": 'ID,NAME\nc1, padded \nc1, padded \n,\nc2,"a, ""b""\\"\n#3,"two\nlines"\nc4,""\nc5,名前\n',
        "raw_stores": "id,name,opened_at,tax_rate\ns1,null,2025-03-09T02:30:59.9999,0.075\n",
        "raw_supplies": 'id,name,cost,perishable,sku\r\nm1,x,-3,True,A\r\nm2,"x\r\ny",,False,A\r\n',
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    tables = load_csv_tables(str(tmp_path), files, warehouse)
    assert to_sorted_rows(tables["raw_customers"]) == [
        ("#3", "two\nlines"),
        ("c1", " padded "),
        ("c1", " padded "),
        ("c2", 'a, "b"\\'),
        ("c4", None),
        ("c5", "名前"),
        (None, None),
    ]
    assert to_sorted_rows(tables["raw_stores"]) == [
        ("s1", "null", datetime(2025, 3, 9, 2, 30, 59, 999900), 0.075)
    ]
    assert to_sorted_rows(tables["raw_supplies"]) == [
        ("m1", "x", -3, True, "A"),
        ("m2", "x\r\ny", None, False, "A"),
    ]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_handles_mixed_line_endings(spark, tmp_path, line_breaks):
    files = [
        b"n,key\n1,a\n",
        b'n,key\r\n2,b\r\n\r\n3,"c"\r\n',
        b"n,key\n4,d\r\n5,e\n",
        b"n,key\r\n6,f\n7,g",
    ]
    for index, content in enumerate(files):
        (tmp_path / f"{index}.csv").write_bytes(content)
    assert to_sorted_rows(
        read_csv(spark, str(tmp_path), "n int, key string", line_breaks)
    ) == list(enumerate("abcdefg", 1))


def test_csv_with_single_line_records_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "pairs.csv").write_bytes(
        b"key,value\r\n" + b"".join(b"k,%d\r\n" % n for n in range(500))
    )
    df = read_csv(
        spark, str(tmp_path / "pairs.csv"), KEY_VALUE_SCHEMA, line_breaks=False
    )
    assert df.rdd.getNumPartitions() > 1
    assert to_sorted_rows(df) == [("k", n) for n in range(500)]


def test_csv_with_multiline_records_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    expected_rows = [
        (n, 'a "b"\r\n\n' * (200 if n == 7 else n % 3) + "c") for n in range(300)
    ]
    records = "".join(
        '{},"{}"\r\n'.format(n, text.replace('"', '""')) for n, text in expected_rows
    )
    (tmp_path / "notes.csv").write_bytes(f"n,text\n{records}".encode())
    df = read_csv(spark, str(tmp_path / "notes.csv"), "n int, text string")
    actual_rows = to_sorted_rows(
        df.selectExpr("n", "text", "spark_partition_id() AS task")
    )
    assert [row[:2] for row in actual_rows] == expected_rows
    assert len({partition_id for *_, partition_id in actual_rows}) > 1


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        "name,id,cost,perishable,sku\nx,m1,3,True,A\n",
        "id,name,cost,perishable,sku\nm1,x,3.5,True,A\n",
        "id,name,cost,perishable,sku\nm1,x,3\n",
    ],
)
def test_malformed_csv_raises_without_creating_table(warehouse, tmp_path, content):
    (tmp_path / "raw_supplies.csv").write_text(content)
    with pytest.raises(Exception, match="raw_supplies.csv"):
        load_csv_tables(str(tmp_path), ["raw_supplies"], warehouse)
    assert not warehouse.exists("raw_supplies")


def test_http_get_returns_error_responses_without_raising(monkeypatch):
    def mock_urlopen(request, timeout):
        if request.full_url.endswith("missing"):
            raise HTTPError(
                request.full_url, 404, "Not Found", Message(), io.BytesIO(b"gone")
            )
        return addinfourl(
            io.BytesIO(f"é {timeout}".encode()), Message(), request.full_url, 200
        )

    monkeypatch.setattr(web, "urlopen", mock_urlopen)
    assert web.http_get("https://feed.invalid/there", 15) == (200, "é 15")
    assert web.http_get("https://feed.invalid/missing", 15) == (404, "gone")


def test_http_get_percent_encodes_urls_without_double_encoding(monkeypatch):
    def echo_url(request, timeout):
        return addinfourl(
            io.BytesIO(request.full_url.encode()), Message(), request.full_url, 200
        )

    monkeypatch.setattr(web, "urlopen", echo_url)
    requested_url = web.http_get("https://feed.invalid/A B/É?zone=a%2Fb&list=x,y", 15)[
        1
    ]
    assert requested_url == "https://feed.invalid/A%20B/%C3%89?zone=a%2Fb&list=x,y"
