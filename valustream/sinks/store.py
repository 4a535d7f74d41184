"""The keyed scenario store: a last-write-wins table, as a wide-column store keeps it.

A store like Cassandra never updates in place: every write is appended with its write
time, and a read resolves each key to its latest write.  ``KeyedStore`` does the same on
Parquet through the session catalog.  Readers see a view with the key and value columns.
The table of changes under it is partitioned by ``change_id`` (the batch of a stream, or a
merge number); a write replaces its own change set only, so a replayed batch leaves the store
unchanged, and the view takes, per key, the row of the greatest change id.  Rows loaded before
any change carry change id -1.

Provisioning sets up a keyspace-like namespace created with one replica, and a table
keyed on ``sc`` created when missing, optionally dropped first.  Names are
checked identifiers; values only ever travel as DataFrame rows, never inside statements.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
BASE_CHANGE = -1
#: Ends the name of the table that holds every write; the plain name shows each key's latest.
CHANGES = "_changes"
_TYPES = {"STRING", "INT", "BIGINT", "DOUBLE", "BINARY"}


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def _literal_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def provision(
    spark: SparkSession,
    namespace: str,
    table: str,
    location: str | None = None,
    drop_table: bool = False,
    replication: int = 1,
    key_columns: dict[str, str] | None = None,
    value_columns: dict[str, str] | None = None,
) -> str:
    """Create the namespace and the keyed table when missing; returns ``namespace.table``.

    ``location`` places the namespace's managed tables (a shared folder on a cluster).
    With ``drop_table`` the table and its rows are dropped first, then recreated empty.
    """
    ns, tb, changes = _ident(namespace), _ident(table), _ident(table + CHANGES)
    loc = f" LOCATION {_literal_path(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {ns}{loc} "
        f"WITH DBPROPERTIES ('class' = 'SimpleStrategy', 'replication_factor' = '{int(replication)}')"
    )
    if drop_table:
        spark.sql(f"DROP TABLE IF EXISTS {ns}.{changes}")
    key_columns = key_columns or {"sc": "STRING"}
    value_columns = value_columns or {"mtms": "STRING"}
    for t in list(key_columns.values()) + list(value_columns.values()):
        if t not in _TYPES:
            raise ValueError(f"unsupported column type {t!r}")
    cols = ", ".join(
        [f"{_ident(c)} {t} NOT NULL" for c, t in key_columns.items()]
        + [f"{_ident(c)} {t}" for c, t in value_columns.items()]
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {ns}.{changes} ({cols}, change_id BIGINT) USING parquet "
        f"PARTITIONED BY (change_id) TBLPROPERTIES ('primary_key' = '{','.join(key_columns)}')"
    )
    keys = ", ".join(map(_ident, key_columns))
    latest = ", ".join(f"_latest.{_ident(c)}" for c in value_columns)
    values = ", ".join(map(_ident, value_columns))
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {ns}.{tb} AS SELECT {keys}, {latest} FROM "
        f"(SELECT {keys}, max_by(struct({values}), change_id) AS _latest FROM {ns}.{changes} GROUP BY {keys})"
    )
    return f"{namespace}.{table}"


class KeyedStore:
    """A provisioned last-write-wins table keyed on ``keys``."""

    def __init__(self, spark: SparkSession, name: str, keys: list[str]):
        self.spark = spark
        self.name = name
        self.keys = list(keys)

    def _columns(self) -> list[str]:
        return self.read().columns

    def write_changes(self, rows: DataFrame, change_id: int) -> None:
        """Replace change set ``change_id`` with ``rows`` (one row per key)."""
        import uuid

        cols = self._columns()
        view = f"_changes_{uuid.uuid4().hex[:12]}"
        # The rows' own session: inside a stream's foreachBatch that is the stream's session.
        session = rows.sparkSession
        rows.select(*cols).createOrReplaceTempView(view)
        try:
            # A static partition: exactly this change set is replaced, whatever the session's
            # overwrite mode.  The rows come from the view, never from the statement text.
            session.sql(
                f"INSERT OVERWRITE TABLE {self.name}{CHANGES} PARTITION (change_id = {int(change_id)}) "
                f"SELECT {', '.join(_ident(c) for c in cols)} FROM {view}"
            )
        finally:
            session.catalog.dropTempView(view)

    def load_base(self, rows: DataFrame) -> None:
        """Load the rows that stand before any change."""
        self.write_changes(rows, BASE_CHANGE)

    def next_change(self) -> int:
        """A change id above all that the store holds."""
        last = self.changes().agg(F.max("change_id")).first()[0]
        return 0 if last is None else max(int(last), BASE_CHANGE) + 1

    def changes(self) -> DataFrame:
        """Every write with its ``change_id``."""
        return self.spark.table(self.name + CHANGES)

    def read(self) -> DataFrame:
        """The store as it stands: per key, its latest write."""
        return self.spark.table(self.name)

    def count(self) -> int:
        return self.read().count()


# Options of the public Spark Cassandra connector, for clusters that run the store there.
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def write_cassandra(rows: DataFrame, keyspace: str, table: str) -> None:
    """Append rows to a Cassandra table through the Spark connector.

    A Cassandra insert is an upsert on the table's primary key, so appending each batch's
    survivors per key gives the same last-write-wins store as :class:`KeyedStore`.  The
    connector is not part of this library's dependencies; this is a thin option mapping.
    """
    rows.write.format(CASSANDRA_FORMAT).mode("append").options(keyspace=keyspace, table=table).save()


class CassandraWriter:
    """Writes the rows of scenario groups one by one into a Cassandra table keyed on ``sc``.

    ``connect`` opens a session of the ``cassandra-driver`` package, for instance
    ``lambda: Cluster(["host"]).connect("keyspace")``; it runs on the executors.  Each write carries a write time made of its
    batch and position, so a scenario keeps its last record in whatever order tasks write.  Values are bound to a
    prepared statement.  A write that fails raises, which fails the job.
    """

    def __init__(self, connect: Callable[[], object], table: str):
        if not _IDENT.match(table):
            raise ValueError(f"not a plain identifier: {table!r}")
        self.connect = connect
        self.statement = f"INSERT INTO {table} (sc, mtms) VALUES (?, ?) USING TIMESTAMP ?"

    def __call__(self, rows: Iterable[Row]) -> None:
        session = self.connect()
        insert = session.prepare(self.statement)
        for row in rows:
            session.execute(insert, (row.sc, row.mtms, (row.batch_id + 1 << 32) + row.pos))
