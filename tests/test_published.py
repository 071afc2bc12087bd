"""Publication in one step: a reader finds the former table or the new one, wherever a writer stops."""

import pytest

from stormlake import queries as Q
from stormlake.plans import batch
from stormlake.plans.marts import MartGuardError
from stormlake.sources.published import PublishedTable


class Stopped(Exception):
    pass


class StopsBeforeRename:
    """A file system under which a writer stops when it is about to put its record in place."""

    def __init__(self, system):
        self.system = system

    def __getattr__(self, name):
        if name == "makeQualified":
            raise Stopped
        return getattr(self.system, name)


def rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_a_reader_finds_a_whole_version_wherever_the_writer_stops(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        table.read()
    old, new = (spark.range(n).selectExpr("id", "id % 2 = 0 as even") for n in (3, 5))
    table.publish(old)
    before = rows(table)

    with pytest.raises(Exception, match="made to fail"):  # while the files are being written
        table.publish(new.selectExpr("if(id = 4, raise_error('made to fail'), id) as id", "even"))
    assert rows(table) == before

    def stop(*_):
        raise Stopped

    with pytest.raises(Stopped):  # when the files are complete
        table.publish(new, check=stop)
    assert rows(table) == before
    with monkeypatch.context() as patch:  # when the record is written but not in place
        patch.setattr(table, "_fs", StopsBeforeRename(table._fs))
        with pytest.raises(Stopped):
            table.publish(new)
    assert rows(table) == before
    assert table.publish(new).count() == 5 and len(rows(table)) == 5


def test_of_two_writers_at_once_one_fails(spark, tmp_path):
    one, other = (PublishedTable(spark, str(tmp_path / "t")) for _ in range(2))
    with pytest.raises(Exception, match="exists"):
        one.publish(spark.range(3), check=lambda _: other.publish(spark.range(9)))
    assert one.read().count() == 9


def test_replacing_parts_leaves_the_files_of_others(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"))
    table.publish_parts(spark.createDataFrame([(1, "a/b"), (2, "b"), (3, "c")], "id long, part string"), "part", ["a/b", "b", "c"])
    parts = table._latest()["parts"]
    table.publish_parts(spark.createDataFrame([(4, "b")], "id long, part string"), "part", ["b", "c"])
    assert rows(table) == [(1, "a/b"), (4, "b")] and table._latest()["parts"]["a/b"] == parts["a/b"]
    with pytest.raises(ValueError):
        table.publish_parts(spark.createDataFrame([(5, "d")], "id long, part string"), "part", ["b"])
    assert table.publish(spark.createDataFrame([], "id long, part string")).count() == 0


def test_marts_are_checked_as_stored_and_published_again_alike(spark, data_dir, tmp_path, caplog):
    for _ in range(2):
        checks = Q.publish_marts(spark, f"{data_dir}/sf0.001", str(tmp_path)).collect()
    assert len(checks) == 6 and all(r["passed"] for r in checks)
    for name in batch.CORE_COLUMNS:
        assert PublishedTable(spark, str(tmp_path / name)).read().count() == next(r["rows"] for r in checks if r["table_name"] == name)
    columns = "telefone string, data_referencia date, desistencia boolean"
    with pytest.raises(MartGuardError, match="desistencia"):
        batch.core_column_nulls(spark.createDataFrame([("1", None, None)], columns).selectExpr("telefone", "current_date() as data_referencia", "desistencia"), "churn_risk_daily")
    assert all(passed for *_, passed in batch.core_column_nulls(spark.createDataFrame([], columns), "churn_risk_daily")) and "is empty" in caplog.text
