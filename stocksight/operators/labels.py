"""Display-text lookups.

All display texts live in one table, ``language_text``, keyed by
``(LabelKind, LabelID, LanguageID)``.  A lookup filters it to one kind
(and optionally one language) *before* joining, so the filter reaches the
Parquet scan and the joined side stays as small as the catalogue it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.sources.stored import stored_once

ACCOUNT = "Account"
ITEM = "Item"
ITEM_CATEGORY = "ItemCategory"
ORDER_STATUS = "OrderStatus"
EMPLOYEE_TYPE = "EmployeeType"

# Largest lookup broadcast to every task, in rows and in bytes; beyond either
# the join is left to Spark's size-based choice and AQE.
LOOKUP_ROWS = 1_000_000
LOOKUP_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROWS,
                      max_bytes: int = LOOKUP_BYTES) -> DataFrame:
    """Broadcast ``df`` if it is small, measured first.

    Display texts of the fixed catalogues are small, but they share a
    table with account names that grows with the business; Spark sizes a
    filtered scan by its whole file and would then shuffle the facts on a
    key with a handful of values.  One short aggregation settles the
    question.  It runs each time, because a lookup may have grown since.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields
             if f.dataType.typeName() == "string"]
    width = sum(texts, F.lit(16 * len(df.columns)).cast("bigint"))
    size = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return F.broadcast(df) if size.n <= max_rows and (size.b or 0) <= max_bytes else df


def label_texts(language_text: DataFrame, kind: str, key: str, alias: str,
                language_id: int | None = None, broadcast: bool = True) -> DataFrame:
    """Texts of one label kind as ``(key, alias)`` rows.

    Every stored row is kept, so an id with several texts (several wordings
    or a repeated row) yields several rows; joining on it multiplies the
    joined rows, as a SQL join on the raw table would.  Texts of the fixed
    catalogues (every kind but accounts) go through
    :func:`bounded_broadcast` unless ``broadcast`` is False.
    """
    texts = language_text.filter(F.col("LabelKind") == F.lit(kind))
    if language_id is not None:
        texts = texts.filter(F.col("LanguageID") == F.lit(language_id))
    texts = texts.select(F.col("LabelID").alias(key), F.col("Description").alias(alias))
    return texts if kind == ACCOUNT or not broadcast else bounded_broadcast(texts)


def account_names(account_owner: DataFrame, language_text: DataFrame,
                  owner: str, alias: str, language_id: int) -> DataFrame:
    """Account names of customers or employees as ``(owner, alias)`` rows.

    ``owner`` is ``"CustomerID"`` or ``"EmployeeID"``.  A person with several
    accounts, or an account with several texts, has several names; a person
    without an account or text has none.
    """
    accounts = (account_owner.filter(F.col(owner).isNotNull())
                .select(owner, "AccountID"))
    texts = label_texts(language_text, ACCOUNT, "AccountID", alias, language_id)
    names = accounts.join(texts, "AccountID").select(owner, alias)
    # Employees are a fixed catalogue, so their names are a small lookup, but
    # the two tables behind them grow; customer names are joined by key.
    return stored_once(names, "employee-names") if owner == "EmployeeID" else names
