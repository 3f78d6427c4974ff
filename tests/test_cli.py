"""End-to-end CLI tests, from input files to persisted results."""

import pytest

from tallyhouse.cli import main
from tallyhouse.learning.model import save_model
from tallyhouse.marketplace.orders import DEFAULT_ORDER_ID
from tallyhouse.marketplace.sql import TOP_PRODUCTS
from tallyhouse.marketplace.tables import TABLE_NAMES
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.csv_ledger import read_imported
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import read_published
from tests.credit.samples import make_upload_record
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_table,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=6)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), TABLES)


def test_import_then_report(spark, folder, tmp_path):
    for table_name in TABLE_NAMES:
        file_name = (
            "catalogue" if table_name == "shop_products" else f"{table_name}.csv"
        )
        write_csv(read_table(spark, folder, table_name), f"{tmp_path}/csv/{file_name}")
    options = ["--database", "from_cli", "--file", "shop_products", "catalogue"]
    main(["import-marketplace", f"{tmp_path}/csv", f"{tmp_path}/tables", *options])
    main(
        [
            "run-reports",
            f"{tmp_path}/tables",
            f"{tmp_path}/out",
            "--only",
            "top_products",
        ]
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["top_products"]
    report_df = read_published(spark, f"{tmp_path}/out/top_products").select(
        "product_id", "n_sales"
    )
    assert_matches_sql(
        report_df, f"SELECT product_id, n_sales FROM ({TOP_PRODUCTS})", folder
    )


def test_import_csv_prints_record_counts_per_file(spark, tmp_path, capsys):
    # Intentionally malformed: the second record has an extra field.
    (tmp_path / "in.csv").write_text("price,id\n1.50,1\n2,50,2\n")
    schema_ddl = "id int, price double"
    main(
        ["import-csv", f"{tmp_path}/in.csv", f"{tmp_path}/out", "--columns", schema_ddl]
    )
    assert "in.csv\t2\t1\t1" in capsys.readouterr().out
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/out/loaded").drop("source_file"), [(1, 1.5)]
    )


def test_import_csv_salvages_truncated_semicolon_delimited_file(
    spark, tmp_path, capsys
):
    # Intentionally malformed: the last quoted field is unterminated.
    (tmp_path / "in.csv").write_text('id;note\n1;a, b\n2;"cut\noff')
    options = [
        "--columns",
        "id int, note string",
        "--separator",
        "semicolon",
        "--salvage",
    ]
    main(["import-csv", f"{tmp_path}/in.csv", f"{tmp_path}/out", *options])
    assert "in.csv\t3\t1\t2" in capsys.readouterr().out
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/out/loaded").drop("source_file"),
        [(1, "a, b")],
    )


def test_incremental_import_loads_only_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    options = ["--columns", "city string", "--encoding", "windows-1252", "--only-new"]
    for month, city in enumerate(["São Paulo", "Niterói"]):
        (tmp_path / "in" / f"{month}.csv").write_text(f"city\n{city}\n", "windows-1252")
        main(["import-csv", f"{tmp_path}/in", f"{tmp_path}/out", *options])
    loaded_df = read_imported(spark, f"{tmp_path}/out").loaded
    assert_rows_equal(loaded_df.drop("source_file"), [("São Paulo", 1), ("Niterói", 2)])


def test_show_order_prints_all_items_of_large_order(spark, tmp_path, capsys):
    keys = {"order_id": "large", "product_id": "p", "seller_id": "s"}
    tables = {
        f"shop_{key.removesuffix('_id')}s": [{key: value}]
        for key, value in keys.items()
    }
    input_dir = write_tables(tmp_path, tables | {"shop_order_items": [keys] * 282})
    main(["show-order", input_dir, "large"])
    assert capsys.readouterr().out.count("large") == 282


def test_train_then_score(spark, applications, tmp_path):
    training_path = f"{tmp_path}/past.csv"
    model_dir = f"{tmp_path}/model"
    training_df = applications.drop("application_id")
    write_csv(
        training_df.withColumnRenamed("max_delq_ever", "MaxDelqEver"), training_path
    )
    (tmp_path / "sent").mkdir()
    (tmp_path / "sent" / "branch.csv").write_text(
        make_upload_record(1, 95, 40)["csv_text"]
    )
    main(["train", training_path, model_dir, "--trees", "2", "--log-first"])
    main(["score-uploads", f"{tmp_path}/sent", model_dir, f"{tmp_path}/files"])
    main(
        [
            "score-table",
            training_path,
            model_dir,
            f"{tmp_path}/table",
            "--keep",
            "application_id",
        ]
    )
    predictions_df = read_published(spark, f"{tmp_path}/files/predictions")
    expected = [("branch.csv", 1, "Good"), ("branch.csv", 2, "Bad")]
    assert_rows_equal(
        predictions_df.select("file_name", "row_no", "risk_class"), expected
    )
    assert (
        read_published(spark, f"{tmp_path}/table/predictions").count()
        == applications.count()
    )


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            "store-layouts {data} {out} --buckets 2 --database cli_layouts",
            "max_key_rows",
        ),
        ("convert-payments {data} {out}", "invalid"),
        ("merge-orders {data} {data}/shop_order_updates.parquet {out}", "toys"),
        (f"show-order {{data}} {DEFAULT_ORDER_ID}", DEFAULT_ORDER_ID),
        (f"show-order {{data}} {DEFAULT_ORDER_ID} --output {{out}}", "count"),
        (
            "status-history {data} {data}/shop_order_updates.parquet {out}",
            "days_in_status",
        ),
        ("quarantine {data} {out}", "no_customer"),
        (
            "run-reports {data} {out} --only order_detail --order-id none",
            "order_detail\t0",
        ),
        (f"search-orders {{data}} order_id {DEFAULT_ORDER_ID}", DEFAULT_ORDER_ID),
        (
            "level-tables {data}/passengers.parquet {out} --factors pclass --by sex",
            "pclass_2",
        ),
        ("explore {data}/passengers.parquet {out}", "survival_pct"),
    ],
)
def test_batch_commands_print_their_summary(
    spark, folder, tmp_path, capsys, command, printed
):
    main([arg.format(data=folder, out=tmp_path) for arg in command.split()])
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "printed"),
    [
        ("stream-status-board", "shop_order_updates", "toys"),
        ("stream-monthly-sales", "shop_payments", "2022-01-01"),
        ("stream-review-scores", "shop_reviews", "2022-01-01"),
    ],
)
def test_streaming_commands_process_available_data_and_stop(
    spark, folder, tmp_path, capsys, command, table, printed
):
    write_table(tmp_path / "inbox" / "first.parquet", table, TABLES[table])
    main([command, f"{tmp_path}/inbox", folder, f"{tmp_path}/out"])
    assert printed in capsys.readouterr().out and not spark.streams.active


def test_stream_scoring_uses_saved_model(spark, small_model, tmp_path, capsys):
    save_model(spark, small_model, f"{tmp_path}/model")
    write_table(
        tmp_path / "inbox" / "first.parquet",
        "credit_uploads",
        [make_upload_record(1, 95, 40)],
    )
    main(
        ["stream-scoring", f"{tmp_path}/inbox", f"{tmp_path}/model", f"{tmp_path}/out"]
    )
    assert "50.0%" in capsys.readouterr().out
