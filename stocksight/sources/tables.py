"""Declared schemas of the source extracts and a checked reader.

Column names keep the source database's spelling (``GPSlongitude``).
Money and quantities are ``decimal(19,9)``, dates zone-less timestamps,
identifiers ``bigint`` and small codes ``int``.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stocksight.session import ship_package
from stocksight.sources.stored import exists

MONEY = T.DecimalType(19, 9)
TS = T.TimestampNTZType()
ID = T.LongType()
CODE = T.IntegerType()
TEXT = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "sales_order": _schema(
        ("OrderID", ID), ("CustomerID", ID), ("EmployeeID", ID),
        ("OrderStatusID", CODE), ("OrderDate", TS), ("DesiredDeliveryDate", TS),
        ("GrossTotal", MONEY), ("GPSLatitude", MONEY), ("GPSlongitude", MONEY),
        ("CreatedDate", TS), ("UpdatedBy", ID), ("UpdatedDate", TS)),
    "sales_order_detail": _schema(
        ("OrderID", ID), ("PackID", ID), ("CustomerID", ID),
        ("Quantity", MONEY), ("Price", MONEY)),
    "customer_payment": _schema(
        ("PaymentID", ID), ("CustomerID", ID), ("AppliedAmount", MONEY),
        ("PaymentDate", TS)),
    "stock_transaction": _schema(
        ("TransactionID", ID), ("TransactionTypeID", CODE),
        ("TransactionDate", TS)),
    "stock_history_arc": _schema(
        ("StockHistoryID", ID), ("WarehouseID", ID), ("PackID", ID),
        ("TransactionID", ID), ("QuantityChange", MONEY)),
    "warehouse_stock": _schema(
        ("WarehouseID", ID), ("PackID", ID), ("Quantity", MONEY)),
    "customer_master": _schema(("CustomerID", ID), ("CustomerCode", TEXT)),
    "account_owner": _schema(
        ("AccountID", ID), ("CustomerID", ID), ("EmployeeID", ID)),
    "language_text": _schema(
        ("LabelKind", TEXT), ("LabelID", ID), ("LanguageID", CODE),
        ("Description", TEXT)),
    "item": _schema(("ItemID", ID), ("ItemCode", TEXT), ("ItemCategoryID", CODE)),
    "pack": _schema(
        ("PackID", ID), ("ItemID", ID), ("Quantity", MONEY), ("UpdatedDate", TS)),
    "employee": _schema(
        ("EmployeeID", ID), ("EmployeeCode", TEXT), ("EmployeeTypeID", CODE)),
}

SOURCE_TABLES = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds an incompatible type."""


def check_schema(df: DataFrame, name: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Select the declared columns of ``name`` in order, or raise.

    Every declared column must exist with exactly the declared type; nothing
    is cast or dropped silently.  Extra columns are left out of the result.
    """
    schema = schema or SCHEMAS[name]
    problems = _problems(df.schema, schema)
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def _problems(found: T.StructType, schema: T.StructType) -> list[str]:
    actual = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return problems


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Extract paths whose footer schema was already checked in this process,
# keyed by path and modification time.
_VERIFIED: set[tuple[str, int]] = set()


def _stamp(path: str) -> tuple[str, int] | None:
    try:
        from stocksight.sources.paths import filesystem as open_fs
        filesystem, local = open_fs(path)
        info = filesystem.get_file_info(local)
        return None if info.mtime_ns is None else (path, info.mtime_ns)
    except (ImportError, OSError, ValueError):
        return None


def _odd_files(files: DataFrame, schema: T.StructType) -> DataFrame:
    """Files whose own columns depart from ``schema``, with the problems found."""
    def check(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import from_arrow_schema
        from stocksight.sources.paths import filesystem
        for batch in batches:
            found = []
            for path in batch["path"]:
                store, local = filesystem(path)
                with store.open_input_file(local) as handle:
                    arrow = pq.read_schema(handle)
                problems = _problems(from_arrow_schema(arrow, prefer_timestamp_ntz=True), schema)
                if problems:
                    found.append((path, "; ".join(problems)))
            yield pd.DataFrame(found, columns=["path", "problems"])
    return files.mapInPandas(check, "path string, problems string")


def checked_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the extract at ``path`` once every file of it fits the schema.

    Spark takes a folder's schema from one of its files and fills columns
    that another file lacks with NULL, so the files' own footers are read,
    in parallel.
    """
    df = check_schema(spark.read.parquet(path), name)
    files = [unquote(f) for f in df.inputFiles()]
    if len(files) > 1:
        ship_package(spark)
        slices = min(len(files), 1_000)
        paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(slices)
        odd = _odd_files(paths, SCHEMAS[name]).first()
        if odd:
            raise SchemaMismatch(f"table {name}: {odd.problems} in {odd.path}")
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract from ``base_dir`` and check it against its schema.

    ``base_dir`` holds ``<table>.parquet`` or is a store filled by
    ``load_raw_extracts``.  The first read of an extract checks its files;
    later reads of the unchanged extract pass the declared schema directly.
    """
    path = table_path(base_dir, name)
    stamp = _stamp(path)
    if stamp is None and not exists(spark, path):
        path = f"{base_dir.rstrip('/')}/{name}"
    if stamp is not None and stamp in _VERIFIED:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    df = checked_extract(spark, path, name)
    if stamp is not None:
        _VERIFIED.add(stamp)
    return df


def read_tables(spark: SparkSession, base_dir: str,
                names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several extracts; returns a name-to-DataFrame mapping."""
    return {n: read_table(spark, base_dir, n) for n in names}
