"""JDBC connections and SQL dialects for relational databases."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import convert_timezone, lit

from tablehaul.errors import DatabaseError
from tablehaul.functions.names import column
from tablehaul.operators.column_types import SourceColumn

CONNECTION_CONF_PREFIX = "spark.tablehaul.connection"
FETCH_SIZE = 20_000
ALL_ROWS_PREDICATE = "1 = 1"

IDENTIFIER_PATTERN = re.compile(r'\w+|\[[^\]]+\]|"[^"]+"')
TABLE_NAME_PATTERN = re.compile(rf"(?:(?:{IDENTIFIER_PATTERN.pattern})(?:\.(?!$)|$))+")
SECRET_OPTION_PATTERN = re.compile(r"(?i)password|pwd|secret|token")
URL_SECRET_PATTERN = re.compile(
    r"(?i)(?:password|pwd|secret|token)\w*=|//[^/:@;]+:[^/@;]+@"
)
# SQLSTATE classes that databases use to report a missing table.
TABLE_NOT_FOUND_SQLSTATES = ("42", "S0", "3F")


@dataclass(frozen=True)
class SqlDialect:
    """Database-specific SQL syntax and capabilities. Defaults follow standard SQL.

    Attributes:
        catalog: Metadata view listing the columns of every table, if available.
        read_without_locks: Session statement that stops reads from blocking writers, where needed.
        count: Count aggregate that does not overflow at 32 bits.
        rename: Template that renames table ``{old}`` to ``{new}`` within its schema.
        sized_text: Template for a string type with a ``{width}`` of at most ``max_width``.
        compare_text: Template that makes the string ``{column}`` usable in comparisons.
        types: Overrides for the standard column types, keyed by Spark type name.
        runs_whole_scripts: Whether a single request can contain multiple statements.
        backslash_escapes: Whether backslash is an escape character in string literals.
        text_literal: Template that turns the quoted ``{text}`` into a Unicode-safe literal.
        default_schema: Schema used for unqualified table names.
        numbered: Query template selecting ``{column}`` from ``{rows}`` as ``item``, with its sorted row number as ``place``.
        indexes_side_tables: Whether auxiliary tables need an index for key lookups.
    """

    catalog: str | None = None
    read_without_locks: str | None = None
    count: str = "COUNT"
    rename: str = "ALTER TABLE {old} RENAME TO {new}"
    sized_text: str = "VARCHAR({width})"
    max_width: int = 65535
    compare_text: str = "{column}"
    types: Mapping[str, str] = field(default_factory=dict)
    runs_whole_scripts: bool = False
    backslash_escapes: bool = False
    text_literal: str = "{text}"
    default_schema: str = "public"
    numbered: str = (
        "SELECT {column} AS item, ROW_NUMBER() OVER (ORDER BY {column}) AS place FROM {rows}"
    )
    indexes_side_tables: bool = False

    def literal(self, value: int | Decimal | date | str) -> str:
        match value:
            case datetime():
                return f"{{ts '{value}'}}"
            case date():
                return f"{{d '{value}'}}"
            case str():
                escaped = (
                    value.replace("\\", "\\\\") if self.backslash_escapes else value
                )
                return self.text_literal.format(
                    text="'" + escaped.replace("'", "''") + "'"
                )
        return f"{Decimal(value):f}"


SQL_DIALECTS = {
    "sqlserver": SqlDialect(
        catalog="information_schema.columns",
        read_without_locks="SET TRANSACTION ISOLATION LEVEL READ UNCOMMITTED",
        count="COUNT_BIG",
        rename="EXEC sp_rename '{old}', {new}",
        sized_text="NVARCHAR({width})",
        max_width=4000,
        types={
            "boolean": "BIT",
            "string": "NVARCHAR(MAX)",
            "timestamp_ntz": "DATETIME2(6)",
        },
        runs_whole_scripts=True,
        text_literal="N{text}",
        default_schema="dbo",
    ),
    "postgresql": SqlDialect(
        "information_schema.columns", types={"string": "TEXT"}, runs_whole_scripts=True
    ),
    "redshift": SqlDialect(
        "information_schema.columns",
        types={"string": "VARCHAR(MAX)"},
        runs_whole_scripts=True,
        backslash_escapes=True,
    ),
    # Spark binds null strings as CLOB on Derby, which VARCHAR columns reject.
    "derby": SqlDialect(
        read_without_locks="SET ISOLATION READ UNCOMMITTED",
        rename="RENAME TABLE {old} TO {new}",
        sized_text="CLOB({width})",
        compare_text="CAST({column} AS VARCHAR(32672))",
        numbered="SELECT item, ROW_NUMBER() OVER () AS place FROM (SELECT {column} AS item FROM {rows} ORDER BY 1) s",
        indexes_side_tables=True,
    ),
}


class Database:
    """A database client configured with a JDBC URL and Spark JDBC options, such as ``user`` and ``password``."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        if not url.startswith("jdbc:"):
            raise ValueError("a database url must start with 'jdbc:'")
        if URL_SECRET_PATTERN.search(url):
            raise ValueError(
                "give credentials as options, not in the url, which JDBC quotes in logs and errors"
            )
        self.spark = spark
        self.family_name = url.split(":")[1]
        self.family = SQL_DIALECTS.get(self.family_name, SqlDialect())
        self.url = url
        self._options = dict(options or {})

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Database":
        """Create a client from the Spark config keys ``spark.tablehaul.connection.<name>.url``, ``.user``, etc."""
        prefix = f"{CONNECTION_CONF_PREFIX}.{name}."
        options = {
            key.removeprefix(prefix): v
            for key, v in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise ValueError(f"connection {name!r} is unknown; set {prefix}url")
        return cls(spark, options.pop("url"), options)

    def __repr__(self) -> str:
        return f"Database({self.family_name})"

    def read(self, table: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Read a table or a ``(subquery) alias`` without locks, with one partition per predicate."""
        options = {"fetchsize": str(FETCH_SIZE), "preferTimestampNTZ": "true"}
        if self.family.read_without_locks:
            options["sessionInitStatement"] = self.family.read_without_locks
        with self.hiding_secrets():
            df = self.spark.read.jdbc(
                self.url,
                table,
                predicates=list(predicates) or None,
                properties=options | self._options,
            )
        return self._shift_clock(df, "UTC", self._jvm_zone())

    def query(self, sql: str) -> list[Row]:
        """Push a query down to the database and collect its result, which should be small."""
        with self.hiding_secrets():
            return self.read(f"({sql}) answer").collect()

    def count(self, table: str, where: str = ALL_ROWS_PREDICATE) -> int:
        return int(
            self.query(
                f"SELECT {self.family.count}(*) AS total FROM {table} WHERE {where}"
            )[0][0]
        )

    def insert(self, df: DataFrame, table: str, max_connections: int) -> None:
        """Append rows to an existing table using at most ``max_connections`` connections."""
        options = {
            "batchsize": str(FETCH_SIZE),
            "numPartitions": str(max_connections),
        } | self._options
        with self.hiding_secrets():
            self._shift_clock(df, self._jvm_zone(), "UTC").write.jdbc(
                self.url, table, "append", options
            )

    def execute(self, *statements: str) -> None:
        """Execute statements on the database in a single transaction."""
        with self._statement() as jdbc_statement:
            for statement in statements:
                jdbc_statement.execute(statement)
            jdbc_statement.getConnection().commit()

    def result_columns(self, table: str) -> list[SourceColumn]:
        """Return the columns of ``table`` from JDBC result set metadata, or an empty list if it does not exist."""
        with self._statement() as jdbc_statement:
            try:
                metadata = jdbc_statement.executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                ).getMetaData()
            except Py4JJavaError as error:
                if (error.java_exception.getSQLState() or "").startswith(
                    TABLE_NOT_FOUND_SQLSTATES
                ):
                    return []
                raise
            return [
                SourceColumn(
                    metadata.getColumnName(i),
                    metadata.getColumnTypeName(i).lower(),
                    length=metadata.getPrecision(i) or None,
                    precision=metadata.getPrecision(i) or None,
                    scale=metadata.getScale(i),
                )
                for i in range(1, metadata.getColumnCount() + 1)
            ]

    def primary_key(self, table: str) -> list[str]:
        """Return the table's primary key columns in key order, or an empty list if it has no primary key."""
        with self._statement() as jdbc_statement:
            connection = jdbc_statement.getConnection()
            metadata = connection.getMetaData()
            stores_upper = metadata.storesUpperCaseIdentifiers()
            stores_lower = metadata.storesLowerCaseIdentifiers()
            fold_case = (
                str.upper if stores_upper else str.lower if stores_lower else str
            )
            parts = [
                part[1:-1] if part[0] in '["' else fold_case(part)
                for part in IDENTIFIER_PATTERN.findall(table)
            ]
            catalog, schema, name = [None, connection.getSchema()][
                : 3 - len(parts)
            ] + parts[-3:]
            result_set = metadata.getPrimaryKeys(catalog, schema, name)
            columns_by_position = {}
            while result_set.next():
                columns_by_position[result_set.getInt("KEY_SEQ")] = (
                    result_set.getString("COLUMN_NAME")
                )
        return [
            columns_by_position[position] for position in sorted(columns_by_position)
        ]

    @contextmanager
    def hiding_secrets(self) -> Iterator[None]:
        """Re-raise Py4J and PySpark errors as ``DatabaseError``, stripping stack traces and redacting credentials."""
        try:
            yield
        except (Py4JError, PySparkException) as error:
            message = "\n".join(
                line for line in str(error).splitlines() if not line.startswith("\t")
            )
            for key, value in self._options.items():
                if value and SECRET_OPTION_PATTERN.search(key):
                    message = message.replace(value, "***")
            raise DatabaseError(message) from None

    @contextmanager
    def _statement(self):
        """Yield a JDBC statement on a new connection, rolling back uncommitted changes on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        with self.hiding_secrets():
            if class_name := self._options.get("driver"):
                driver_class = (
                    java.lang.Thread.currentThread()
                    .getContextClassLoader()
                    .loadClass(class_name)
                )
                connection = driver_class.newInstance().connect(self.url, properties)
            else:
                connection = java.sql.DriverManager.getConnection(self.url, properties)
            try:
                connection.setAutoCommit(False)
                yield connection.createStatement()
            finally:
                if not connection.isClosed():
                    connection.rollback()
                    connection.close()

    def _jvm_zone(self) -> str:
        return (
            getattr(self.spark._jvm, "java.time.ZoneId")
            .systemDefault()
            .normalized()
            .getId()
        )

    @staticmethod
    def _shift_clock(df: DataFrame, from_zone: str, to_zone: str) -> DataFrame:
        """Undo the JVM time zone shift that Spark applies to ``timestamp_ntz`` columns in JDBC reads and writes."""
        if {from_zone, to_zone} <= {"UTC", "Z"}:
            return df
        return df.withColumns(
            {
                name: convert_timezone(lit(from_zone), lit(to_zone), column(name))
                for name, data_type in df.dtypes
                if data_type == "timestamp_ntz"
            }
        )


def validate_table_name(name: str) -> str:
    """Validate and return a table name. It is interpolated into SQL, so this guards against injection."""
    if not TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a table name")
    return name


def quote_column(name: str) -> str:
    """Quote ``name`` as a single standard SQL identifier."""
    return '"' + name.replace('"', '""') + '"'
