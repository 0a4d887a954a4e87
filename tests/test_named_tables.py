"""Tables reached by name, format and options: file formats, a catalog and a connector without folders."""

import os
import pickle

import pytest
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, WriterCommitMessage

from engagekit.plans import storage
from engagekit.sources.named import NamedTable, refresh
from engagekit.sources.tables import load_table, table_path
from tests.support import assert_same

TEXT_OPTIONS = {"header": "true", "nullValue": "\u0000", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "multiLine": "true", "escape": '"'}


class Shelf(DataSource):
    """A stand-in for a warehouse connector: tables are named entries of a store that the options name."""

    @classmethod
    def name(cls):
        return "shelf"

    def entry(self):
        name = self.options["path"]
        assert "/" not in name
        return os.path.join(self.options["store"], name + ".pickle")

    def schema(self):
        return pickle.load(open(self.entry(), "rb"))[0]

    def reader(self, schema):
        entry = self.entry()

        class Reader(DataSourceReader):
            def read(self, partition):
                yield from pickle.load(open(entry, "rb"))[1]
        return Reader()

    def writer(self, schema, overwrite):
        entry, ddl = self.entry(), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

        class Writer(DataSourceArrowWriter):
            def write(self, batches):
                return Rows([tuple(r.values()) for b in batches for r in b.to_pylist()])

            def commit(self, messages):
                old = [] if overwrite else pickle.load(open(entry, "rb"))[1]
                with open(entry, "wb") as out:
                    pickle.dump((ddl, old + [r for m in messages for r in m.rows]), out)
        return Writer()


class Rows(WriterCommitMessage):
    def __init__(self, rows):
        self.rows = rows


@pytest.fixture(params=["parquet", "csv", "orc", "catalog", "shelf"])
def target(request, spark, tmp_path):
    if request.param == "catalog":
        name = f"segments_{os.getpid()}"
        yield NamedTable(name, None)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    elif request.param == "shelf":
        from pyspark import cloudpickle
        import sys
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        spark.dataSource.register(Shelf)
        yield NamedTable("segments", "shelf", {"store": str(tmp_path)})
    else:
        yield NamedTable(str(tmp_path / "segments"), request.param, TEXT_OPTIONS if request.param == "csv" else {})


def test_refresh_gives_the_same_rows_for_every_target(spark, odd, target):
    older = load_table(spark, odd, "segment_arrivals").limit(3)
    target.overwrite(older)
    for _ in range(2):
        assert_same(storage.table_refresh(spark, odd, target), storage.TABLE_REFRESH_SQL, odd)


def test_columns_are_matched_by_name_between_formats(spark, tmp_path):
    # Made-up rows; the second table has its columns in another order.
    first, second, target = (NamedTable(str(tmp_path / n), f, TEXT_OPTIONS if f == "csv" else {})
                             for n, f in (("a", "json"), ("b", "parquet"), ("c", "csv")))
    first.overwrite(spark.createDataFrame([("x,\n", 1), ('"', 2)], "name string, n long"))
    second.overwrite(spark.createDataFrame([(3, ""), (None, " y ")], "n long, name string"))
    got = refresh(spark, first, second, target)
    assert {(r["name"], r["n"]) for r in got.collect()} == {("x,\n", 1), ('"', 2), ("", 3), (" y ", None)}


def test_default_target(spark, sf001):
    assert_same(storage.table_refresh(spark, sf001), storage.TABLE_REFRESH_SQL, sf001)
    assert NamedTable(table_path(sf001, "chapters")).read(spark).count() > 0
