"""Extract quality: line validation, reference checks and the catalogue.

Membership tests ("does this line's order exist?") are left outer joins
against the *distinct* keys of the referenced table, flagged with a
marker column, so every input row is kept exactly once whatever the
referenced table's repeats.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import strip_text
from stocksight.operators.labels import ITEM, ITEM_CATEGORY, ORDER_STATUS
from stocksight.operators.numbering import expand_counts
from stocksight.plans.customers import WHITESPACE_SQL
from stocksight.sources.tables import SCHEMAS

Tables = dict[str, DataFrame]

LINE_COLUMNS = ["OrderID", "PackID", "CustomerID", "Quantity", "Price"]
# Rejection reasons in the order they are tested; a line gets the first.
LINE_REASONS = ("null_order", "unknown_order", "unknown_pack", "null_price",
                "repeat")
# Order lines that one task checks at once.
TASK_LINES = 500_000


def _known(keys: DataFrame, col: str, flag: str) -> DataFrame:
    return (keys.filter(F.col(col).isNotNull()).select(col).distinct()
            .withColumn(flag, F.lit(True)))


def _tag_lines(t: Tables) -> DataFrame:
    """Order lines with the first reason to reject them, dealt out by order.

    The number of tasks follows the number of lines, as each task sorts and
    counts its lines in memory.  Packs are looked up before the lines are dealt
    out, so those of a best-selling pack don't stay together.
    """
    lines = t["sales_order_detail"].select(*LINE_COLUMNS)
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // TASK_LINES + 1)
    orders = t["sales_order"].select("OrderID").repartition(tasks, "OrderID")
    tagged = (lines
              .join(_known(t["pack"], "PackID", "_pack"), "PackID", "left")
              .repartition(tasks, "OrderID")
              .join(_known(orders, "OrderID", "_order"), "OrderID", "left"))
    reason = (F.when(F.col("OrderID").isNull(), F.lit("null_order"))
              .when(F.col("_order").isNull(), F.lit("unknown_order"))
              .when(F.col("_pack").isNull(), F.lit("unknown_pack"))
              .when(F.col("Price").isNull(), F.lit("null_price")))
    return tagged.select(*LINE_COLUMNS, reason.alias("Reason"))


def validated_order_lines(t: Tables) -> DataFrame:
    """Every order line with the Reason for rejecting it, NULL if accepted.

    Each line gets the first failing reason among null_order,
    unknown_order, unknown_pack and null_price.  Of k identical passing
    lines one is accepted and k - 1 are rejected as 'repeat'.

    Identical lines are counted with a partially aggregated ``groupBy`` and
    re-expanded in chunks, so the lines are read once and a line repeated
    a huge number of times is never funnelled through one task.
    """
    counted = (_tag_lines(t).groupBy(*LINE_COLUMNS, "Reason")
               .agg(F.count(F.lit(1)).alias("_n")))
    repeat = F.when(F.col("_copy") > 0, F.lit("repeat"))
    return expand_counts(counted, "_n", "_copy").select(
        *LINE_COLUMNS, F.coalesce("Reason", repeat).alias("Reason"))


def _flagged(df: DataFrame, col: str, keys: DataFrame, key: str,
             flag: str) -> DataFrame:
    """``df`` with ``flag`` true where ``col`` is found among ``keys[key]``."""
    present = (keys.filter(F.col(key).isNotNull()).select(F.col(key).alias(col))
               .distinct().withColumn(flag, F.lit(True)))
    return df.join(present, col, "left")


def _checks(df: DataFrame, checks: dict) -> DataFrame:
    """One aggregation pass over ``df``: a (Check, Rows) row per condition."""
    counts = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(name)
                      for name, cond in checks.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("Check"), F.col(name).alias("Rows"))
                     for name in checks])
    return counts.select(F.explode(rows).alias("r")).select("r.Check", "r.Rows")


def _missing(col: str, flag: str):
    return F.col(col).isNotNull() & F.col(flag).isNull()


def reference_integrity_report(t: Tables) -> DataFrame:
    """Rows whose references point nowhere, one row per check (always ten).

    Each table is scanned once: its references are tested by left joins
    against the distinct keys they point to (small catalogues broadcast by
    size, large key sets shuffled), and all of the table's checks are
    counted in one aggregation.
    """
    statuses = (t["language_text"].filter(F.col("LabelKind") == ORDER_STATUS)
                .select(F.col("LabelID").alias("OrderStatusID")))
    so = t["sales_order"].select("CustomerID", "EmployeeID", "OrderStatusID")
    so = _flagged(so, "CustomerID", t["customer_master"], "CustomerID", "_c")
    so = _flagged(so, "EmployeeID", t["employee"], "EmployeeID", "_e")
    so = _flagged(so, "OrderStatusID", statuses, "OrderStatusID", "_s")
    lines = t["sales_order_detail"].select("OrderID", "PackID")
    lines = _flagged(lines, "OrderID", t["sales_order"], "OrderID", "_o")
    lines = _flagged(lines, "PackID", t["pack"], "PackID", "_p")
    moves = t["stock_history_arc"].select("PackID", "TransactionID")
    moves = _flagged(moves, "PackID", t["pack"], "PackID", "_p")
    moves = _flagged(moves, "TransactionID", t["stock_transaction"], "TransactionID", "_t")
    packs = _flagged(t["pack"].select("ItemID"), "ItemID", t["item"], "ItemID", "_i")
    accounts = t["account_owner"].filter(F.col("CustomerID").isNotNull())
    masters = _flagged(t["customer_master"].select("CustomerID"), "CustomerID",
                       accounts, "CustomerID", "_a")
    parts = [
        _checks(so, {
            "order_unknown_customer": _missing("CustomerID", "_c"),
            "order_unknown_employee": _missing("EmployeeID", "_e"),
            "order_unlabelled_status": F.col("_s").isNull()}),
        _checks(lines, {
            "line_null_order": F.col("OrderID").isNull(),
            "line_unknown_order": _missing("OrderID", "_o"),
            "line_unknown_pack": _missing("PackID", "_p")}),
        _checks(moves, {
            "movement_unknown_pack": _missing("PackID", "_p"),
            "movement_unknown_transaction": _missing("TransactionID", "_t")}),
        _checks(packs, {"pack_unknown_item": _missing("ItemID", "_i")}),
        _checks(masters, {"customer_without_account": F.col("_a").isNull()}),
    ]
    return reduce(DataFrame.unionByName, parts)


def _names(t: Tables, kind: str) -> DataFrame:
    """Per label id of ``kind``: the smallest trimmed non-empty text per language."""
    text = strip_text("Description")
    texts = (t["language_text"].filter(F.col("LabelKind") == kind)
             .select("LabelID", "LanguageID", text.alias("text"))
             .filter(F.col("text").isNotNull() & (F.col("text") != "")))
    return texts.groupBy("LabelID").agg(
        F.min(F.when(F.col("LanguageID") == 1, F.col("text"))).alias("En"),
        F.min(F.when(F.col("LanguageID") == 2, F.col("text"))).alias("Ar"))


def mispriced_lines(t: Tables, factor: float = 2) -> DataFrame:
    """Order lines priced more than ``factor`` times above or below the pack's median price.

    The median is exact.  It comes from the number of lines at each price, so a
    best-selling pack's lines are counted before they are dealt out.
    """
    lines = t["sales_order_detail"].filter("Price > 0").distinct()
    counts = lines.groupBy("PackID", "Price").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("PackID")
    usual = (counts.withColumn("below", F.sum("n").over(whole.orderBy("Price")))
             .withColumn("all", F.sum("n").over(whole)).filter("2 * below >= all")
             .groupBy("PackID").agg(F.min("Price").alias("UsualPrice")))
    factor = F.lit(Decimal(str(factor)))
    return lines.join(usual, "PackID").filter(
        (F.col("Price") > factor * F.col("UsualPrice")) | (F.col("Price") * factor < F.col("UsualPrice"))).select(
        *t["sales_order_detail"].columns, "UsualPrice")


def localized_product_catalog(t: Tables) -> DataFrame:
    """One row per pack with item code, pack size and names in two languages."""
    items = t["item"].select("ItemID", "ItemCode", "ItemCategoryID")
    names = _names(t, ITEM).select(F.col("LabelID").alias("ItemID"),
                                   F.col("En").alias("NameEn"),
                                   F.col("Ar").alias("NameAr"))
    cats = _names(t, ITEM_CATEGORY).select(
        F.col("LabelID").alias("ItemCategoryID"),
        F.col("En").alias("CategoryEn"), F.col("Ar").alias("CategoryAr"))
    return (t["pack"].select("PackID", "ItemID", F.col("Quantity").alias("PackSize"))
            .join(items, "ItemID", "left")
            .join(names, "ItemID", "left")
            .join(cats, "ItemCategoryID", "left")
            .select("PackID", "ItemID", "ItemCode", "ItemCategoryID", "PackSize",
                    "NameEn", "NameAr", "CategoryEn", "CategoryAr"))


VALIDATE_ORDER_LINES_SQL = """
WITH t AS (
  SELECT d.*, CASE
      WHEN d.OrderID IS NULL THEN 'null_order'
      WHEN d.OrderID NOT IN (SELECT OrderID FROM sales_order WHERE OrderID IS NOT NULL) THEN 'unknown_order'
      WHEN d.PackID NOT IN (SELECT PackID FROM pack) THEN 'unknown_pack'
      WHEN d.Price IS NULL THEN 'null_price' END AS Reason
  FROM sales_order_detail d),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY OrderID, PackID, CustomerID, Quantity, Price) AS k
      FROM t WHERE Reason IS NULL)
SELECT OrderID, PackID, CustomerID, Quantity, Price, Reason FROM t WHERE Reason IS NOT NULL
UNION ALL
SELECT OrderID, PackID, CustomerID, Quantity, Price, 'repeat' FROM r WHERE k > 1
"""

REFERENCE_INTEGRITY_REPORT_SQL = """
SELECT 'order_unknown_customer' AS "Check", COUNT(*) AS "Rows" FROM sales_order
  WHERE CustomerID NOT IN (SELECT CustomerID FROM customer_master)
UNION ALL SELECT 'order_unknown_employee', COUNT(*) FROM sales_order
  WHERE EmployeeID NOT IN (SELECT EmployeeID FROM employee)
UNION ALL SELECT 'order_unlabelled_status', COUNT(*) FROM sales_order
  WHERE OrderStatusID IS NULL OR OrderStatusID NOT IN
    (SELECT LabelID FROM language_text WHERE LabelKind = 'OrderStatus')
UNION ALL SELECT 'line_null_order', COUNT(*) FROM sales_order_detail WHERE OrderID IS NULL
UNION ALL SELECT 'line_unknown_order', COUNT(*) FROM sales_order_detail
  WHERE OrderID IS NOT NULL AND OrderID NOT IN
    (SELECT OrderID FROM sales_order WHERE OrderID IS NOT NULL)
UNION ALL SELECT 'line_unknown_pack', COUNT(*) FROM sales_order_detail
  WHERE PackID NOT IN (SELECT PackID FROM pack)
UNION ALL SELECT 'movement_unknown_pack', COUNT(*) FROM stock_history_arc
  WHERE PackID NOT IN (SELECT PackID FROM pack)
UNION ALL SELECT 'movement_unknown_transaction', COUNT(*) FROM stock_history_arc
  WHERE TransactionID IS NOT NULL AND TransactionID NOT IN
    (SELECT TransactionID FROM stock_transaction)
UNION ALL SELECT 'pack_unknown_item', COUNT(*) FROM pack
  WHERE ItemID NOT IN (SELECT ItemID FROM item)
UNION ALL SELECT 'customer_without_account', COUNT(*) FROM customer_master
  WHERE CustomerID NOT IN (SELECT CustomerID FROM account_owner WHERE CustomerID IS NOT NULL)
"""

_NAMES_SQL = f"""
SELECT LabelKind, LabelID, LanguageID, min(t) AS t FROM (
  SELECT LabelKind, LabelID, LanguageID, trim(Description, {WHITESPACE_SQL}) AS t
  FROM language_text) WHERE t IS NOT NULL AND t <> '' GROUP BY ALL
"""

LOCALIZED_PRODUCT_CATALOG_SQL = f"""
WITH n AS ({_NAMES_SQL})
SELECT p.PackID, p.ItemID, i.ItemCode, i.ItemCategoryID, p.Quantity AS PackSize,
       ne.t AS NameEn, na.t AS NameAr, ce.t AS CategoryEn, ca.t AS CategoryAr
FROM pack p LEFT JOIN item i ON p.ItemID = i.ItemID
LEFT JOIN n ne ON ne.LabelKind = 'Item' AND ne.LabelID = p.ItemID AND ne.LanguageID = 1
LEFT JOIN n na ON na.LabelKind = 'Item' AND na.LabelID = p.ItemID AND na.LanguageID = 2
LEFT JOIN n ce ON ce.LabelKind = 'ItemCategory' AND ce.LabelID = i.ItemCategoryID
     AND ce.LanguageID = 1
LEFT JOIN n ca ON ca.LabelKind = 'ItemCategory' AND ca.LabelID = i.ItemCategoryID
     AND ca.LanguageID = 2
"""


def _profile_sql(table: str) -> str:
    fields = SCHEMAS[table].fields
    return "\nUNION ALL\n".join(
        f"SELECT {i} AS Position, '{f.name}' AS ColumnName, "
        f"'{f.dataType.simpleString()}' AS DataType, COUNT({f.name}) AS NonNullCount, "
        f"COUNT(*) AS RowCount FROM {table}"
        for i, f in enumerate(fields))


def _preview_sql(table: str, n: int) -> str:
    order = ", ".join(f"{f.name} NULLS FIRST" for f in SCHEMAS[table].fields)
    return (f"SELECT CAST(ROW_NUMBER() OVER (ORDER BY {order}) AS INTEGER) AS Rank, * "
            f"FROM {table} ORDER BY {order} LIMIT {n}")


PROFILE_COLUMNS_SQL = _profile_sql("sales_order")
PREVIEW_ROWS_SQL = _preview_sql("sales_order_detail", 5)

MISPRICED_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_order_detail WHERE Price > 0),
u AS (SELECT PackID, quantile_disc(Price, 0.5) AS usual FROM d GROUP BY 1)
SELECT OrderID, PackID, CustomerID, Quantity, Price, usual FROM d JOIN u USING (PackID)
WHERE Price > 2 * usual OR Price * 2 < usual
"""
