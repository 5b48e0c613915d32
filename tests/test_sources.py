from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyforge import cli
from tallyforge.plans.sales import kpi_revenue_calendar
from tallyforge.runtime import (
    collect_bounded,
    get_checkpoint_dir,
    create_local_dataframe,
)
from tallyforge.sources import files
from tallyforge.sources.database import Database, KeyRange
from tallyforge.sources.stores import UpsertTable, VersionedTable
from tallyforge.sources.tables import list_tables
from tests.rough_data import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, load


@pytest.mark.parametrize("sep", [",", "\t"])
def test_csv_round_trip(spark, tmp_path, sep):
    schema = "id int, text string, at timestamp_ntz"
    rows = [
        (row_id, text, datetime(2023, 3, 12, 2, 30, 0, row_id))
        for row_id, text in enumerate([*EDGE_CASE_TEXTS, None, "a\r\nb", '"'])
    ]
    files.write_csv(
        create_local_dataframe(spark, rows, schema).coalesce(1),
        str(tmp_path),
        mode="append",
        sep=sep,
        rows_per_file=5,
    )
    assert len(list(tmp_path.glob("*.csv"))) == 3
    assert_same_rows(
        files.read_csv(spark, str(tmp_path), schema, sep=sep, multiLine=True), rows
    )


def test_reads_csv_table_with_string_dates(spark, small, tmp_path):
    load(small, "orders").to_csv(tmp_path / "orders.csv", index=False)
    assert list_tables(spark, str(tmp_path)) == ["orders"]
    assert_same_rows(
        kpi_revenue_calendar(spark, str(tmp_path)),
        kpi_revenue_calendar(spark, small).collect(),
    )


def test_json_matrices_require_matching_headers(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        '[["a.b", "c"], ["1", null], ["2"]]\n[["a.b", "c"]]\n'
    )
    assert_same_rows(
        files.read_json_matrices(spark, str(tmp_path)), [("1", None), ("2", None)]
    )
    (tmp_path / "two.json").write_text('[["other"], ["3"]]\n')
    with pytest.raises(ValueError, match="one common header"):
        files.read_json_matrices(spark, str(tmp_path))


def test_documents_are_labelled_by_parent_directory(spark, tmp_path):
    for label in ("c++ news", "cars"):
        (tmp_path / label).mkdir()
        (tmp_path / label / "1.txt").write_text(f"about\n{label}")
    result = files.read_labelled_documents(spark, str(tmp_path)).drop("doc_id")
    assert_same_rows(result, [("about\nc++ news", "c++ news"), ("about\ncars", "cars")])


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().where(
                F.when(F.col("id") == 3, F.raise_error("stopped")).isNull()
            )
        )
    assert table.read().count() == 5
    table.replace(table.read().where("id < 2"))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_batch_replay_recovers_partially_committed_merge(spark, tmp_path):
    schema = "key int, amount int, part int"
    table = UpsertTable(spark, str(tmp_path / "table"), schema, ["key"], "part")
    table.merge(
        create_local_dataframe(spark, [(1, 10, 0), (2, 20, 0), (3, 30, 1)], schema), 0
    )
    updates = create_local_dataframe(spark, [(2, 21, 0), (4, 40, 2)], schema)
    table.merge(updates, 1)
    # Simulate a job failure while this partition's files were being replaced.
    create_local_dataframe(spark, [], "key int, amount int").write.mode(
        "overwrite"
    ).parquet(f"{table.path}/part=0")
    table.merge(updates, 1)
    assert_same_rows(table.read(), [(1, 10, 0), (2, 21, 0), (3, 30, 1), (4, 40, 2)])


def test_jdbc_reads_are_partitioned_and_repr_hides_credentials():
    # The URL and password are dummy test values.
    database = Database("jdbc:postgresql://db.example/marts", {"password": "made-up"})
    options = database.query_options(
        "SELECT * FROM products; ", KeyRange("product_id", 0, 1000, 16)
    )
    assert (options["dbtable"], options["numPartitions"]) == (
        "(SELECT * FROM products) source",
        "16",
    )
    assert options["password"] not in repr(database)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 classes"):
        collect_bounded(spark.range(4), 3, "classes")


def test_cli_passes_options_and_writes_result(spark, small, tmp_path):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    cli.main(
        [
            "weather_top_station_seasons",
            small,
            "--stations",
            "2",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    spark.conf.set("spark.sql.session.timeZone", original_timezone)
    assert pd.read_parquet(tmp_path / "result")["place"].tolist() == [1, 2]
    assert all(
        name in cli.build_parser().format_help()
        for name in ("supplier_scorecard", "stream_flow_meter")
    )
