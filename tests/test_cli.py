"""End-to-end CLI tests, from CSV ingestion to a published star schema."""

from datetime import date
from pathlib import Path

import pytest

from salesmart.catalog import discover_queries
from salesmart.cli import main
from salesmart.cli.arguments import SECRET_ENV_VAR
from salesmart.cli.streams import STREAMS
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SCHEMAS,
    SELLERS,
    get_column_names,
)
from salesmart.sources.csv_files import read_csv
from salesmart.sources.tables import ParquetSource
from salesmart.streaming.status import OrderStatus
from tests.support import to_multiset, make_df, write_tables


def test_nightly_runs_load_csv_files_into_warehouse(spark, tmp_path):
    def run(*arguments):
        main([str(argument) for argument in arguments], spark)

    def load_csv(day, records):
        files = []
        for table, record in records.items():
            path = tmp_path / f"{table}_{day}.csv"
            path.write_text(",".join(get_column_names(table)) + "\n" + record)
            files.append(f"{table}={path}")
        run("load-csv", *files, *source, "--quarantine", tmp_path / "quarantine")

    source = ("--source", tmp_path / "source")
    lake = ("--lake", tmp_path / "lake")
    warehouse = "--warehouse", tmp_path / "warehouse", "--database", "from_cli"
    entities = {CUSTOMERS: "c,b,01001,,", SELLERS: "s,,,", PRODUCTS: "p,,,,,,,,"}
    for day, extra_records in [(1, {**entities, PAYMENTS: "", REVIEWS: ""}), (2, {})]:
        order = f"o{day},c,,2024-01-0{day} 12:00:00,,,,"
        load_csv(day, {ORDERS: order, ITEMS: f"o{day},1,p,s,,{day},0", **extra_records})
        run("nightly", *source, *lake, *warehouse, "--date", f"2024-01-0{day}")
    run("reconcile", *source, *lake, "--output", tmp_path / "report")

    facts = spark.table("from_cli.fact_sales")
    assert to_multiset(facts, "order_id", "sales_amount") == to_multiset(
        [("o1", 1), ("o2", 2)]
    )
    report = spark.read.parquet(str(tmp_path / "report"))
    assert to_multiset(report, "missing_rows", "surplus_rows") == {(0, 0): 7}

    load_csv(3, {ORDERS: "late,c,,2024-01-01 18:00:00,,,,"})
    run("missed-days", *source, *lake, "--output", tmp_path / "missed")
    assert to_multiset(spark.read.parquet(str(tmp_path / "missed"))) == to_multiset(
        [(date(2024, 1, 1), 2, 1)]
    )


def test_curates_and_exports_lake_after_resync(spark, tmp_path, capsys, monkeypatch):
    def run(*arguments):
        main([str(argument) for argument in arguments], spark)
        return capsys.readouterr().out.strip()

    source = ("--source", tmp_path)
    lake = ("--lake", tmp_path / "lake")
    warehouse = "--warehouse", tmp_path / "warehouse", "--database", "resynchronised"
    rows = {CUSTOMERS: [("c", "b", "01001")], SELLERS: [("s",)], PRODUCTS: [("p",)]}
    rows[ORDERS] = [("o", "c", None, "2024-01-31 23:30:00")]
    for command, price in (("nightly", 1.0), ("resync", 2.0)):
        write_tables(tmp_path, {**rows, ITEMS: [("o", "1", "p", "s", None, price)]})
        run(command, *source, *lake, *warehouse)
    run("load-keyed", *source, *warehouse, "--load-id", "all")
    assert to_multiset(
        spark.table("resynchronised.fact_sales"), "sales_amount"
    ) == to_multiset([(2,)])
    assert to_multiset(
        spark.table("resynchronised.keyed_fact_items"), "seller_key"
    ) == to_multiset([(1,)])

    curated_path = run("curate", *lake, "--curated", tmp_path / "curated")
    assert to_multiset(
        ParquetSource(spark, curated_path).read(ITEMS), "price"
    ) == to_multiset([(2,)])
    documents_path = run("export-orders", *lake, "--export", tmp_path / "documents")
    assert spark.read.json(documents_path).first()["items"][0].price == 2

    export_args = (
        "export-pseudonymised",
        *lake,
        "--export",
        tmp_path / "outside",
        "--min-buyers",
        1,
    )
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=SECRET_ENV_VAR):
        run(*export_args)
    # Dummy secret for this test only.
    monkeypatch.setenv(SECRET_ENV_VAR, "made-up")
    assert (
        spark.read.parquet(f"{run(*export_args)}/{CUSTOMERS}.parquet").first().area
        == "01001"
    )


def test_append_batch_fails_when_batch_is_quarantined(spark, tmp_path):
    def append_batch(batch_number, df):
        path = str(tmp_path / batch_number)
        root = str(tmp_path / "table")
        df.write.parquet(path)
        main(["append-batch", path, "--number", batch_number, "--root", root], spark)

    append_batch("1", make_df(spark, "n int", [(1,)]))
    with pytest.raises(SystemExit, match="n changes from int to string"):
        append_batch("2", make_df(spark, "n string", [("two",)]))


def test_export_can_be_validated_and_cleaned(spark, small_tables, tmp_path, capsys):
    main(
        [
            "export-csv",
            PRODUCTS,
            "--source",
            small_tables,
            "--export",
            f"{tmp_path}/all",
        ],
        spark,
    )
    export_path = capsys.readouterr().out.strip()
    main(
        ["validate-csv", f"{PRODUCTS}={export_path}", "--output", f"{tmp_path}/report"],
        spark,
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/report"), "is_clean"
    ) == to_multiset([(True,)])

    main(["clean-products", export_path, "--export", f"{tmp_path}/complete"], spark)
    cleaned = read_csv(spark, capsys.readouterr().out.strip(), SCHEMAS[PRODUCTS])
    products = ParquetSource(spark, small_tables).read(PRODUCTS)
    assert to_multiset(cleaned) == to_multiset(
        products.dropna().filter("product_category_name <> ''")
    )


def test_stream_writes_table_under_root(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    root = str(tmp_path / "statuses")
    make_df(
        spark, ORDER_CHANGES, [(1, "2024-01-01", "o", "c", "created")]
    ).write.parquet(inbox)
    main(["stream-statuses", "--inbox", inbox, "--root", root], spark)
    statuses = OrderStatus(spark, root).statuses.read()
    assert to_multiset(statuses, "order_id", "order_status") == to_multiset(
        [("o", "created")]
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_without_trigger_interval_stops_after_available_input(
    spark, tmp_path, name
):
    inbox = tmp_path / "inbox"
    root = tmp_path / "root"
    inbox.mkdir()
    args_by_group = {
        "stream": ["--inbox", inbox, "--root", root],
        "lake": ["--lake", tmp_path / "lake"],
        "source": ["--source", tmp_path / "source"],
        "csv_table": [ITEMS],
        "reviews": ["--review-inbox", inbox],
    }
    arguments = [
        str(arg)
        for group in STREAMS[name].groups
        for arg in args_by_group.get(group, [])
    ]
    main([name, *arguments], spark)
    assert (root / "progress").exists() and not spark.streams.active


def test_query_command_prints_result(spark, awkward_tables, capsys):
    main(["query", "dim_seller", "--tables", awkward_tables], spark)
    assert "seller_zip_code_prefix" in capsys.readouterr().out


def test_every_query_is_listed_and_documented(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(discover_queries())
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in discover_queries() if f"`{name}`" not in query_docs] == []


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "nothing", "--tables", "."],
        ["validate-csv", "refunds=a.csv"],
        ["nightly"],
    ],
)
def test_exits_on_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments, spark)
