import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from martsmith.sources import DelimitedSource, delimited, records
from martsmith.sources.records import UnclosedQuoteError
from tests.support import to_row_multiset, settings


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "r_1.csv").write_text(
        '\n  \nid|NAME|extra\n1|"a|b"|x\n2\n3|""|x|surplus\n\nid|NAME|extra\n'
    )
    (tmp_path / "r_2.csv").write_bytes("﻿Name|ID|name\r\n é | 007 |second\r\n".encode())
    (tmp_path / "r_3.csv").write_text("id\n4")
    (tmp_path / "r_header_only.csv").write_text("id|name\n")
    (tmp_path / "r_empty.csv").write_text("")
    (tmp_path / "r_4.csv.tmp").write_text("id|name\n9|unfinished\n")
    source = DelimitedSource(
        location=str(tmp_path), pattern="r_*.csv", columns=["id", "name"]
    )
    assert to_row_multiset(source.read(spark)) == dict.fromkeys(
        [
            ("1", "a|b"),
            ("2", None),
            ("3", None),
            ("id", "NAME"),
            (" 007 ", " é "),
            ("4", None),
        ],
        1,
    )


def test_columns_are_discovered_from_all_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID,Unit Price\n1,2\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"id,unit price,a.b\n3,4,5\n"))
    df = DelimitedSource(location=str(tmp_path), delimiter=",").read(spark)
    assert df.columns == ["id", "unit price", "a.b"]
    assert to_row_multiset(df) == {("1", "2", None): 1, ("3", "4", "5"): 1}


def test_header_applies_to_all_splits_of_large_file(spark, as_if_large, tmp_path):
    (tmp_path / "big.csv").write_text(
        "\n" * 5000 + "b|a\n" + "".join(f"{n}|{-n}\n" for n in range(3000))
    )
    source = DelimitedSource(location=str(tmp_path), columns=["a", "b"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert source.lines(spark).select("line_no.block").distinct().count() > 5
        assert to_row_multiset(source.read(spark)) == {
            (str(-n), str(n)): 1 for n in range(3000)
        }


def test_directory_without_matching_files_returns_no_rows(spark, tmp_path):
    assert (
        DelimitedSource(location=str(tmp_path), pattern="*.csv", columns=["a"])
        .read(spark)
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="no usable header"):
        DelimitedSource(location=str(tmp_path), pattern="*.csv").read(spark)


def test_backslash_escapes_quotes_and_backslashes(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "\n".join(['"a\\"b"|c|d', r'"say \"x|y\""|"end\\"|c:\new', r'""|"\\\"|\n"|'])
    )
    df = DelimitedSource(location=str(tmp_path), escape="\\").read(spark)
    assert df.columns == ['a"b', "c", "d"]
    assert to_row_multiset(df) == {
        ('say "x|y"', "end\\", "c:\\new"): 1,
        (None, '\\"|\\n', None): 1,
    }


def test_header_has_no_column_limit(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        "\n".join("|".join(f"{prefix}{n}" for n in range(2100)) for prefix in "cv")
    )
    df = DelimitedSource(location=str(tmp_path)).read(spark)
    assert len(df.columns) == 2100 and df.select("c2099").first()[0] == "v2099"


@pytest.mark.parametrize(
    ("quote", "escape", "line_end"),
    [('"', None, "\n"), ("'", None, "\r\n"), ('"', "\\", "\n")],
)
def test_multiline_records_are_parsed_across_file_splits(
    spark, as_if_large, tmp_path, quote, escape, line_end
):
    def quote_field(value: str) -> str:
        value = value.replace(escape, 2 * escape) if escape else value
        return quote + value.replace(quote, (escape or quote) + quote) + quote

    rng = random.Random(0)
    fragments = [
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        '"',
        "'",
        "|",
        "\\",
        " ",
        "é😀",
        '\n7|"a"|"b"\n',
        "id|a|b",
    ]
    rows = [
        (str(n), *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in "ab"))
        for n in range(1500)
    ]
    rows[700] = ("700", "a field that fills many blocks\n" * 300, "")
    lines = [
        "id|a|b",
        *("|".join([row_id, *map(quote_field, values)]) for row_id, *values in rows),
    ]
    (tmp_path / "big.csv").write_bytes(line_end.join(lines).encode())
    (tmp_path / "other.csv").write_bytes(
        f"\nb|id\n{quote}x\ny{quote}|last\n\n".encode()
    )

    dialect = {"quote": quote, "escape": escape, "multiline": True}
    source = DelimitedSource(
        location=str(tmp_path), columns=["id", "a", "b"], **dialect
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1999",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert source.lines(spark).select("line_no.block").distinct().count() > 15
        actual = to_row_multiset(source.read(spark))
    assert actual == {
        tuple(value or None for value in row): 1
        for row in [*rows, ("last", "", "x\ny")]
    }


@pytest.mark.parametrize("ending", ["", '"\n'])
def test_unclosed_quote_error_includes_file_name(spark, tmp_path, ending):
    # The file is deliberately malformed.
    (tmp_path / "cut.csv").write_text(
        'id|note\n1|"begins\n' + "2|more\n" * 2000 + ending
    )
    source = DelimitedSource(
        location=str(tmp_path),
        multiline=True,
        max_record_bytes=5000 if ending else 10**6,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        with pytest.raises(UnclosedQuoteError, match="cut.csv"):
            source.read(spark)


def test_multiline_mode_avoids_shuffle_for_single_line_records(spark, tmp_path, capsys):
    (tmp_path / "plain.csv").write_bytes(b'id|note\r\n1|"a ""b"""\r\n')
    source = DelimitedSource(location=str(tmp_path), multiline=True)
    source.lines(spark).explain()
    assert "Exchange" not in capsys.readouterr().out and to_row_multiset(
        source.read(spark)
    ) == {("1", 'a "b"'): 1}


def test_records_in_large_block_are_reassembled_in_parallel(
    spark, tmp_path, monkeypatch
):
    # A gzip file is not splittable, so it is read as one block regardless of size.
    text = "id|note\n" + "".join(f'{n}|"a\nb\nc"\n' for n in range(100_000))
    (tmp_path / "big.csv.gz").write_bytes(gzip.compress(text.encode()))

    def count_records_per_partition() -> list[int]:
        records_df = DelimitedSource(location=str(tmp_path), multiline=True).lines(
            spark
        )
        return list(to_row_multiset(records_df.select(spark_partition_id())).values())

    assert (
        sum(default_counts := count_records_per_partition()) == 100_001
        and max(default_counts) < 50_000
    )
    monkeypatch.setattr(records, "_TASK_BYTES", 1 << 20)
    assert sum(small_task_counts := count_records_per_partition()) == 100_001 and len(
        small_task_counts
    ) > 2 * len(default_counts)


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_splitting_blocks_preserves_record_content_and_order(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    rng, records_by_file = random.Random(1), {}
    for name, count in (("a.csv", 900), ("b.csv", 4), ("c.csv", 4)):
        newline_counts = rng.choices([0, 1, 2, 40], [30, 5, 5, 1], k=count)
        records_by_file[name] = [
            '"id\n"|note',
            *(
                f'{n}|"' + 'x""\n' * newline_count + '"'
                for n, newline_count in enumerate(newline_counts)
            ),
        ]
        (tmp_path / name).write_text("\n".join(records_by_file[name]))

    monkeypatch.setattr(records, "_STRETCH_LINES", 7)
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "2999",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(
        spark,
        split_settings | {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes},
    ):
        actual = sorted(
            DelimitedSource(location=str(tmp_path), multiline=True)
            .lines(spark)
            .collect()
        )
    expected = [
        (name, text) for name, texts in records_by_file.items() for text in texts
    ]
    assert [
        (row.file_name.rpartition("/")[2], row.line_text) for row in actual
    ] == expected


def test_header_detection_scans_one_record_per_block(
    spark, as_if_large, tmp_path, monkeypatch
):
    def spy_file_headers(lines_df, *dialect):
        scanned_counts.append(lines_df.count())
        return original_file_headers(lines_df, *dialect)

    scanned_counts = []
    original_file_headers = delimited.file_headers
    monkeypatch.setattr(delimited, "file_headers", spy_file_headers)
    (tmp_path / "big.csv").write_text(
        "\n" * 5000 + '"b\nc"|a\n' + "".join(f'"{n}\n"|{-n}\n' for n in range(2000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = to_row_multiset(
            DelimitedSource(
                location=str(tmp_path), multiline=True, columns=["a", "b\nc"]
            ).read(spark)
        )
    assert (
        actual == {(str(-n), f"{n}\n"): 1 for n in range(2000)}
        and scanned_counts[0] < 10
    )
