"""Tables that are known by name only.

A table lives behind a data source (a warehouse connector, a file format) or in the
session's catalog. Either way it is opened, replaced and extended by its name, format and
options; nothing here assumes that the name is a folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from engagekit.sources.tables import read_table


@dataclass(frozen=True)
class NamedTable:
    """A table's ``name``, the data source ``fmt`` that holds it, and that source's ``options``.

    Without ``fmt`` the name is one of the session's catalog (Hive, Iceberg, Delta Lake, ...).
    """

    name: str
    fmt: str | None = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """All rows; with ``schema``, its columns in its types, for sources that hold text only."""
        rows = (spark.read.options(**self.options).table(self.name) if self.fmt is None
                else read_table(spark, self.name, self.fmt, self.options))
        if schema is None:
            return rows
        return rows.select(*[F.col(f"`{c.name}`").cast(c.dataType).alias(c.name) for c in schema])

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the contents by ``rows``."""
        self._save(rows.write.mode("overwrite"))

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` to the contents."""
        self._save(rows.write.mode("append"))

    def _save(self, writer: DataFrameWriter) -> None:
        if self.fmt is None:
            writer.options(**self.options).saveAsTable(self.name)
        else:
            writer.format(self.fmt).options(**self.options).save(self.name)


def refresh(spark: SparkSession, current: NamedTable, arrivals: NamedTable, target: NamedTable) -> DataFrame:
    """Replace ``target`` by the rows of ``current``, append those of ``arrivals``, and read it back.

    Columns are matched by name and keep their types, whatever the three formats are. A run
    that stopped halfway is simply repeated: it starts by replacing the contents again.
    Appending in the order of the first write keeps sources that go by position right.
    """
    rows = current.read(spark)
    target.overwrite(rows)
    target.append(arrivals.read(spark).select(*[F.col(f"`{c}`") for c in rows.columns]))
    return target.read(spark, rows.schema)
