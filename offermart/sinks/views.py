"""SQL views over stored tables.

A view resolves the table's latest manifest at query time. It therefore returns exactly the current
rows, whichever process wrote them, and never needs to be recreated.
"""

from __future__ import annotations

from offermart import files
from offermart.sinks.table import HIVE_DEFAULT_PARTITION, StoredTable

# Values for the placeholder folder from which Spark infers the partition column types.
_SAMPLE_VALUES = {"date": "1970-01-01", "string": "text"}
_VERSION_SCHEMA = "version bigint, folders array<string>"


def publish_view(
    table: StoredTable, name: str | None = None, database: str | None = None
) -> str:
    """Create a view over the table, named after it by default, and return the qualified name.

    Without a `database` the view is temporary. With one it is persisted in the session's catalog
    and visible to every session that shares that catalog.
    """
    name = name or table.spec.name
    for base_table in filter(None, (table, table.annex())):
        _ensure_initialized(base_table)
    view_type, name = (
        ("VIEW", f"{database}.{name}") if database else ("TEMPORARY VIEW", name)
    )
    table.spark.sql(
        f"CREATE OR REPLACE {view_type} {name} AS {_build_current_rows_sql(table)}"
    )
    return name


def _ensure_initialized(table: StoredTable) -> None:
    """Ensure a manifest and a schema-only file exist, so SQL can resolve even an empty table."""
    if table.version == 0:
        table.record({})
    columns = table.spec.stored_columns
    partition_by = table.spec.partition_by
    segments = (f"{name}={_SAMPLE_VALUES[columns[name]]}" for name in partition_by)
    folder = "/".join([f"{table.path}/data/write=schema", *segments])
    if not files.exists(table.spark, folder):
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
        )
        table.spark.range(0).selectExpr(*null_exprs).drop(*partition_by).write.parquet(
            folder
        )


def _build_current_rows_sql(table: StoredTable) -> str:
    spec = table.spec
    query = _build_snapshot_sql(table)
    if spec.key:
        row_number_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(spec.key)} ORDER BY age DESC)"
        )
        query = f"SELECT * FROM (SELECT *, {row_number_expr} AS place FROM ({query})) WHERE place = 1"
    from_clause = f"({query})"
    if annex := table.annex():
        from_clause += f" LEFT JOIN ({_build_current_rows_sql(annex)}) USING ({', '.join(annex.spec.key)})"
    return f"SELECT {', '.join(spec.columns)} FROM {from_clause}"


def _build_snapshot_sql(table: StoredTable) -> str:
    """Build a query over the latest version's folders, with each one's manifest index as `age`."""
    fs, hadoop_path = files.resolve(table.spark, table.path)
    path = files.escape_glob(fs.makeQualified(hadoop_path).toString()).replace(
        "`", "``"
    )
    columns = {name: f"stored.{name}" for name in table.spec.stored_columns}
    join_conditions = ["concat('write=', stored.write) = split_part(folder, '/', 1)"]
    for depth, name in enumerate(table.spec.partition_by, 2):
        dtype = table.spec.columns[name]
        value_expr = f"coalesce(string(stored.{name}), '{HIVE_DEFAULT_PARTITION}')"
        segment_expr = (
            f"url_decode(replace(split_part(folder, '/', {depth}), '+', '%2B'))"
        )
        join_conditions.append(f"concat('{name}=', {value_expr}) = {segment_expr}")
        columns[name] = (
            f"date(stored.{name})"
            if dtype == "date"
            else f"coalesce(stored.{name}, '')"
        )
    # Manifests are listed before the data, so the data listing includes every folder they reference.
    return f"""
        SELECT {", ".join(f"{column} AS {name}" for name, column in columns.items())}, age
        FROM (SELECT posexplode(max(from_json(value, '{_VERSION_SCHEMA}')).folders) AS (age, folder)
              FROM text.`{path}/versions/*.json` WITH ('wholetext' = 'true'))
        JOIN parquet.`{path}/data` stored ON {" AND ".join(join_conditions)}"""
