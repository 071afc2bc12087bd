"""Delimited source files: columns by each file's own header, exact cells, and silver tables from files alone."""

import pytest

from stormlake import queries as Q
from stormlake.session import pin
from stormlake.sources.published import PublishedTable
from stormlake.sources.sinks import write_source_files
from stormlake.sources.tables import read_feed, with_source_lines


def test_cells_are_found_by_the_header_of_their_file(spark, tmp_path):
    files = {
        "1.csv": 'a;b;c\n1;" x ";"two\nlines; ""q"""\n2;;""\n',
        "2.csv": "C ; B;other;A\r\n3;4;5;6\r\n",
        "3.csv": '"b";a;c;b\nfirst;7;8;last\n',  # of a repeated name the last column counts
        "4.csv": "a;b;c\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    feed = with_source_lines(pin(read_feed(spark, str(tmp_path), ["b", "a", "c"])))
    found = sorted((r["src_file"][-5:], r["src_line"], r["a"], r["b"], r["c"]) for r in feed.collect())
    assert found == [("1.csv", 2, "1", " x ", 'two\nlines; "q"'), ("1.csv", 3, "2", None, ""), ("2.csv", 2, "6", "4", "3"), ("3.csv", 2, "7", "last", "8")]
    with pytest.raises(ValueError, match="other"):
        read_feed(spark, str(tmp_path), ["a", "other"])
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_feed(spark, str(tmp_path / "empty"), ["a"])


def test_any_text_comes_back_as_it_was(spark, tmp_path):
    texts = [None, "", " ", " a ", '"', 'a"b', ";", "a\nb", "a\r\nb", "\r", "\\", '\\"', "é日", "#x", "\t", "null", "day=1/x%2Fy"]
    rows = [(t, t, f"raw/day=2026-01-2{i % 3}/file {i % 2}.csv", i // 6 + 2) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, b string, src_file string, src_line long")
    write_source_files(df, ["a", "b"], str(tmp_path / "feed"))
    back = with_source_lines(pin(read_feed(spark, str(tmp_path / "feed"), ["a", "b"])))
    assert sorted(map(str, map(tuple, back.select(df.columns).collect()))) == sorted(map(str, rows))
    assert len(list((tmp_path / "feed").rglob("part-*.csv"))) == 6


def test_silver_tables_from_files_are_those_from_tables(spark, data_dir, tmp_path):
    base, warehouse = f"{data_dir}/odd", str(tmp_path / "warehouse")
    counts = {r["feed"]: r for r in Q.rebuild_from_bronze_files(spark, base, str(tmp_path / "files"), warehouse).collect()}
    for feed, name in {"cdr": "silver_cdr", "network_logs": "silver_network_logs", "call_tests": "silver_call_tests", "towers": "silver_towers"}.items():
        expected, stored = getattr(Q, name)(spark, base), PublishedTable(spark, f"{warehouse}/{name}").read()
        assert stored.count() == expected.count() == counts[feed]["silver_rows"]
        assert stored.exceptAll(expected).count() == 0
    assert sum(r["rejected_rows"] for r in counts.values()) == Q.quarantine_audit(spark, base).count()
