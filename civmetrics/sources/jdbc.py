"""JDBC source and sink for relational warehouses.

Callers pass their own URL and connection properties; nothing here holds a
host or login. Reads can be split across tasks on any column that sorts.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    truncate: bool = False,
) -> None:
    """Replace a database table with ``df``.

    ``truncate`` keeps the existing table definition (and its declared keys)
    and only replaces the rows; otherwise the table is dropped and recreated.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", str(bool(truncate)).lower())
        .jdbc(url, table, properties=dict(properties or {}))
    )


def jdbc_source(table: str | None, query: str | None) -> str:
    """What the database is asked for: a table by name, or a query as an aliased subquery."""
    if (table is None) == (query is None):
        raise ValueError("give either a table or a query")
    return table if query is None else f"({query.strip().rstrip(';')}) AS q"


def split_query(source: str, column: str, parts: int) -> str:
    """SQL for the smallest key of each of ``parts`` equally large shares of ``source``, the first share left out."""
    return (f"SELECT min(k) AS k FROM (SELECT {column} AS k, ntile({parts}) OVER (ORDER BY {column}) AS share "
            f"FROM {source} WHERE {column} IS NOT NULL) AS shares WHERE share > 1 GROUP BY share")


def split_predicates(column: str, points: Iterable[object]) -> list[str]:
    """Conditions that each row meets exactly one of: the ranges between the points, NULL in the first.

    Equal points, as a very common key gives, make one range.
    """
    literal = lambda p: str(p) if isinstance(p, (int, float, Decimal)) else "'" + str(p).replace("'", "''") + "'"
    edges = [literal(p) for p in sorted(set(points))]
    if not edges:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges, edges[1:])]
    return [f"({column} < {edges[0]} OR {column} IS NULL)", *inner, f"{column} >= {edges[-1]}"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    column: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read either a table or the result of a SQL query.

    With ``column`` and ``num_partitions``, that many tasks read a share each. The
    database itself names the borders from the column's distribution, so shares
    are about equally large however unevenly the keys are spread.
    """
    source = jdbc_source(table, query)
    props = dict(properties or {})
    if column is None or num_partitions < 2:
        return spark.read.jdbc(url, source, properties=props)
    borders = spark.read.jdbc(url, jdbc_source(None, split_query(source, column, num_partitions)), properties=props)
    return spark.read.jdbc(url, source, predicates=split_predicates(column, [r[0] for r in borders.collect()]), properties=props)
