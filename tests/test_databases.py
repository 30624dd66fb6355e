"""Tests for relational sources and warehouses, using a Derby database embedded in the test Spark process."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from martsmith.sources import JdbcSource
from martsmith.storage.warehouse import (
    CatalogWarehouse,
    ConnectorWarehouse,
    JdbcWarehouse,
    ParquetWarehouse,
)
from tests.support import make_df, to_row_multiset

DERBY_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
SCHEMA = "id long, at timestamp_ntz, amount decimal(12,2), note string"
IDS = [None, -5, *range(1, 200), *range(5_000_000_000, 5_000_000_199)]
ROWS = [
    (
        n,
        datetime(2023, 3, 12, 2, 30),
        Decimal("-0.10"),
        [None, "", " é|\n"][(n or 0) % 3],
    )
    for n in IDS
]


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory) -> str:
    url = f"jdbc:derby:{tmp_path_factory.mktemp('derby')}/db;create=true"
    make_df(spark, SCHEMA, ROWS).write.jdbc(url, "sales", properties=DERBY_OPTIONS)
    return url


def sales(url: str, **settings) -> JdbcSource:
    return JdbcSource(
        url=url,
        options=DERBY_OPTIONS,
        query="SELECT * FROM sales",
        split_column='"id"',
        **settings,
    )


@pytest.mark.parametrize(
    "settings", [{"ranges": 1}, {"ranges": 3}, {"bounds": (1, 100)}, {"balance": False}]
)
def test_partitioned_read_returns_each_row_exactly_once(spark, url, settings):
    assert to_row_multiset(sales(url, **settings).read(spark)) == dict.fromkeys(ROWS, 1)


def test_balanced_ranges_avoid_partition_skew_from_id_gaps(spark, url):
    def get_partition_sizes(source: JdbcSource) -> list[int]:
        return sorted(
            row["count"]
            for row in source.read(spark)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )

    assert get_partition_sizes(sales(url, ranges=4, balance=False)) == [199, 201]
    for num_ranges in (4, 32):
        partition_sizes = get_partition_sizes(sales(url, ranges=num_ranges))
        assert (
            len(partition_sizes) == num_ranges
            and partition_sizes[-1] <= 1.4 * len(ROWS) / num_ranges
        )


def test_jdbc_warehouse_reads_in_parallel_and_pushes_down_counts(spark, url, capsys):
    warehouse = JdbcWarehouse(url=url, options=DERBY_OPTIONS, readers=4)
    sales_df = warehouse.read(spark, "sales", "id")
    assert to_row_multiset(sales_df) == dict.fromkeys(ROWS, 1)
    assert all(
        90 <= row["count"] <= 110
        for row in sales_df.groupBy(spark_partition_id()).count().collect()
    )
    assert to_row_multiset(warehouse.counts(spark, "sales", "id")) == {
        (len(IDS), len(IDS) - 1): 1
    }
    warehouse.counts(spark, "sales", "id").explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_catalog_table_exposes_only_latest_successful_load_to_sql(spark, tmp_path):
    warehouse = CatalogWarehouse(root=str(tmp_path / "a mart"))
    warehouse.replace("PUBLISHED.SALES", spark.range(10))
    warehouse.replace(
        "PUBLISHED.SALES", spark.range(5).selectExpr("string(id) AS code")
    )
    with pytest.raises(PySparkException):
        warehouse.replace(
            "PUBLISHED.SALES",
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
        )
    assert to_row_multiset(spark.newSession().sql("SELECT * FROM PUBLISHED.SALES")) == {
        (str(n),): 1 for n in range(5)
    }


def test_predicate_is_pushed_down_to_database(spark, url):
    assert sales(url).read(spark, '"id" < 3').count() == 3
    empty_df = sales(url).read(spark, "\"at\" > '2024-01-01 00:00:00'")
    assert empty_df.columns == ["id", "at", "amount", "note"] and empty_df.isEmpty()


def test_secrets_are_read_from_environment_and_omitted_from_repr(monkeypatch):
    source = JdbcSource(
        url="jdbc:none", query="SELECT 1", secrets={"password": "SALES_PASSWORD"}
    )
    with pytest.raises(KeyError, match="SALES_PASSWORD"):
        source.connector_options()
    # Dummy password used only by this test.
    monkeypatch.setenv("SALES_PASSWORD", "not-a-real-password")
    assert source.connector_options() == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(source)


@pytest.mark.parametrize("kind", ["jdbc", "parquet"])
@pytest.mark.parametrize("max_writers", [None, 1])
def test_table_replacement_is_atomic(spark, url, tmp_path, kind, max_writers):
    warehouse = {
        "jdbc": JdbcWarehouse(
            url=url,
            options=DERBY_OPTIONS,
            rename="RENAME TABLE {table} TO {name}",
            max_writers=max_writers,
        ),
        "parquet": ParquetWarehouse(root=str(tmp_path), max_writers=max_writers),
    }[kind]
    warehouse.replace("DATAMART.SALES", make_df(spark, "earlier int", [(1,)]))
    warehouse.replace("DATAMART.SALES", make_df(spark, SCHEMA, ROWS))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "DATAMART.SALES",
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
        )
    assert to_row_multiset(warehouse.read(spark, "DATAMART.SALES")) == dict.fromkeys(
        ROWS, 1
    )


def test_rejected_write_leaves_no_staging_table(spark, url):
    options = DERBY_OPTIONS | {"createTableColumnTypes": "note VARCHAR(2)"}
    warehouse = JdbcWarehouse(
        url=url, options=options, rename="RENAME TABLE {table} TO {name}"
    )
    warehouse.replace("NOTES", make_df(spark, "note string", [("ok",)]))
    with pytest.raises(Exception, match="(?i)truncation|exceeds"):
        warehouse.replace(
            "NOTES", make_df(spark, "note string", [("ok",), ("too long",)])
        )
    assert to_row_multiset(warehouse.read(spark, "NOTES")) == {("ok",): 1}
    catalog_query = "SELECT tablename FROM sys.systables WHERE tablename LIKE 'NOTES%'"
    catalog_source = JdbcSource(url=url, options=DERBY_OPTIONS, query=catalog_query)
    assert to_row_multiset(catalog_source.read(spark)) == {("NOTES",): 1}


def test_max_writers_limits_output_file_count(spark, tmp_path):
    df = spark.range(100, numPartitions=8)
    warehouse = ParquetWarehouse(root=str(tmp_path), max_writers=2)
    warehouse.replace("T", df)
    assert len(warehouse.read(spark, "T").inputFiles()) == 2

    connector = ConnectorWarehouse(format="orc", table_option="path", max_writers=1)
    connector.replace(f"{tmp_path}/orc", df)
    assert len(connector.read(spark, f"{tmp_path}/orc").inputFiles()) == 1
    assert to_row_multiset(connector.read(spark, f"{tmp_path}/orc")) == to_row_multiset(
        df
    )
