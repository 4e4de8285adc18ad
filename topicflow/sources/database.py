"""A keyed table in any SQL database as a Spark sink: a batch gets there wholly or not at all, and once.

Tasks put their rows into a second table. When all of them are done, the driver moves the rows
over in one transaction, which also notes the batch's number. So a batch that fails halfway
leaves nothing to be seen, and one that is delivered again changes nothing. It works with any
database that has a DB-API 2 driver for Python::

    table = Table("posts", keys=["id_str"], connect=lambda: psycopg.connect(dsn), mark="%s")
    table.create(documents.schema)
    spark.dataSource.register(table.sink("posts"))
    stream.writeStream.format("posts").option("checkpointLocation", path).start()

In ``foreachBatch``, write the batch with its number:
``batch.write.format("posts").mode("append").option("batch", epoch_id).save()``.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as S
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

# Tasks need no installed copy of this package: its classes are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SQL_TYPES = {
    S.StringType: "TEXT", S.BooleanType: "BOOLEAN", S.IntegerType: "INTEGER", S.LongType: "BIGINT",
    S.DoubleType: "DOUBLE PRECISION", S.TimestampType: "TIMESTAMP", S.DateType: "DATE",
}
ROWS = 1000


def plain(df: DataFrame) -> DataFrame:
    """``df`` with maps, arrays and structs as JSON texts, so that every column fits a database's."""
    nested = (S.MapType, S.ArrayType, S.StructType)
    return df.select(*(F.to_json(f.name).alias(f.name) if isinstance(f.dataType, nested) else f.name for f in df.schema))


@dataclass
class Part(WriterCommitMessage):
    """What one task has put aside."""

    name: str


@dataclass(frozen=True)
class Table:
    """A table with one row per key.

    ``connect`` opens a connection; it is called in the driver and in tasks. ``mark`` is how the
    driver of the database marks a value in a statement. ``order`` names columns that tell which
    row of a key is newer: an older row then never takes the place of a newer one. ``gone`` is a
    condition on rows that stand for a deletion: they take their key out of the table. Keys must
    not be null and must not repeat within a batch. Only one stream may write to a table.
    """

    name: str
    keys: Sequence[str]
    connect: Callable
    order: Sequence[str] = ()
    gone: str | None = None
    mark: str = "?"

    def create(self, schema: S.StructType) -> None:
        """Create the table and its two helpers, ``<name>_waiting`` and ``<name>_batches``, where missing."""
        columns = ", ".join(f"{f.name} {SQL_TYPES[type(f.dataType)]}" for f in schema)
        with closing(self.connect()) as db:
            cursor = db.cursor()
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, PRIMARY KEY ({', '.join(self.keys)}))")
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {self.name}_waiting ({columns}, part_name TEXT)")
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {self.name}_batches (number BIGINT PRIMARY KEY)")
            db.commit()

    def put_aside(self, rows: Iterator[S.Row], columns: Sequence[str]) -> Part:
        """Store a task's rows where readers of the table don't see them."""
        part = Part(uuid.uuid4().hex)
        marks = ", ".join([self.mark] * (len(columns) + 1))
        with closing(self.connect()) as db:
            cursor = db.cursor()
            while some := [(*row, part.name) for row in islice(rows, ROWS)]:
                cursor.executemany(f"INSERT INTO {self.name}_waiting ({', '.join(columns)}, part_name) VALUES ({marks})", some)
            db.commit()
        return part

    def publish(self, parts: Sequence[Part | None], columns: Sequence[str], batch: int | None = None) -> None:
        """Move the rows of all parts into the table, unless this batch was published before."""
        table, waiting, batches = self.name, f"{self.name}_waiting", f"{self.name}_batches"
        same = " AND ".join(f"w.{k} = {table}.{k}" for k in self.keys)
        newer = f" AND ({', '.join(f'w.{c}' for c in self.order)}) >= ({', '.join(f'{table}.{c}' for c in self.order)})" if self.order else ""
        with closing(self.connect()) as db:
            cursor = db.cursor()
            if batch is not None:
                cursor.execute(f"SELECT count(*) FROM {batches} WHERE number = {self.mark}", (batch,))
                known = cursor.fetchone()[0]
            if batch is None or not known:
                # Rows of tasks that failed or ran twice have a part's name that nobody reported.
                names = [(part.name,) for part in parts if part]
                cursor.executemany(f"UPDATE {waiting} SET part_name = '' WHERE part_name = {self.mark}", names)
                cursor.execute(f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {waiting} w WHERE w.part_name = '' AND {same}{newer})")
                cursor.execute(
                    f"INSERT INTO {table} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {waiting} w "
                    f"WHERE part_name = '' AND NOT EXISTS (SELECT 1 FROM {table} WHERE {same})"
                )
                if self.gone:
                    cursor.execute(f"DELETE FROM {table} WHERE {self.gone}")
                if batch is not None:
                    cursor.execute(f"INSERT INTO {batches} VALUES ({self.mark})", (batch,))
            cursor.execute(f"DELETE FROM {waiting}")
            db.commit()

    def discard(self) -> None:
        """Forget what tasks of a failed batch have put aside."""
        with closing(self.connect()) as db:
            db.cursor().execute(f"DELETE FROM {self.name}_waiting")
            db.commit()

    def sink(self, name: str) -> type[DataSource]:
        """A data source called ``name`` that writes into this table; register it with the session."""
        table = self

        class Writer(DataSourceStreamWriter, DataSourceWriter):
            def __init__(self, columns: list[str], batch: int | None):
                self.columns, self.batch = columns, batch

            def write(self, iterator: Iterator[S.Row]) -> Part:
                return table.put_aside(iterator, self.columns)

            def commit(self, messages: list, batch: int | None = None) -> None:
                table.publish(messages, self.columns, self.batch if batch is None else batch)

            def abort(self, messages: list, batch: int | None = None) -> None:
                table.discard()

        class Sink(DataSource):
            @classmethod
            def name(cls) -> str:
                return name

            def writer(self, schema: S.StructType, overwrite: bool) -> Writer:
                if overwrite:
                    raise ValueError("this sink replaces rows by key; write with mode 'append'")
                batch = self.options.get("batch")
                return Writer(schema.names, None if batch is None else int(batch))

            def streamWriter(self, schema: S.StructType, overwrite: bool) -> Writer:
                return Writer(schema.names, None)

        return Sink
