"""Streaming jobs over landing folders of extract files.

Each ``*_stream`` / ingest function starts one streaming query and returns
its handle.  ``available_now=True`` processes every file present at start
in one or more micro-batches and then stops, which is how a scheduled
incremental run works; ``False`` keeps the query running and picks up new
files every ``trigger_interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stocksight.functions import day_key, month_key, total
from stocksight.operators.aggregates import conditional_counts
from stocksight.plans import orders, stock
from stocksight.sources.tables import SCHEMAS
from stocksight.sources.stored import append_changes, exists, read_changes

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


STOCK_OUT_SCHEMA = _schema(("Month", T.StringType()), ("ItemID", T.LongType()),
                           ("ItemCode", T.StringType()), ("Description", T.StringType()),
                           ("Total_Sold", T.DecimalType(38, 9)))
COLLECTIONS_SCHEMA = _schema(("Month", T.StringType()), ("CustomerID", T.LongType()),
                             ("CustomerCode", T.StringType()),
                             ("Total_Collected", T.DecimalType(38, 9)))


ORDER_STATUS_SCHEMA = _schema(("OrderMonth", T.StringType()),
                              *((name, T.LongType()) for name in orders.STATUS_COLUMNS.values()))
DAILY_INTAKE_SCHEMA = _schema(("Day", T.DateType()), ("Orders", T.LongType()),
                              ("Gross_Amount", T.DecimalType(38, 9)))


def extract_stream(spark: SparkSession, folder: str, table: str,
                   pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder``.

    The declared schema is imposed (no inference on a stream).  ``pattern``
    selects the files, for example ``"sales_order.parquet"`` in a folder
    that holds several extracts.  Where that name is a folder, as Spark
    writes tables, all Parquet files in it are streamed.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(path):
        folder, pattern = f"{folder.rstrip('/')}/{pattern}", "*.parquet"
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB rather than executor heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBacked" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def _trigger(writer, available_now: bool, interval: str):
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=interval))


def _append(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool,
            interval: str, name: str) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(writer, available_now, interval).start(out_dir)


def _keep_changes(df: DataFrame, table_dir: str, checkpoint: str, available_now: bool,
                  interval: str, name: str, finish=None) -> StreamingQuery:
    """Add each batch's changed groups of a running aggregate to a table.

    ``stored.read_changes`` gives the table's current rows.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        append_changes(finish(batch) if finish else batch, table_dir, batch_id)
    writer = (df.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(writer, available_now, interval).start()


def incremental_order_ingest(spark: SparkSession, source: str, table_dir: str,
                             checkpoint: str, pattern: str = "*.parquet",
                             available_now: bool = True,
                             interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Copy newly landed order header rows into the order table, unchanged.

    Each input row is appended once: the file sink commits a batch's files
    together with the batch's source offsets, so a restart resumes after
    the last committed batch.
    """
    rows = extract_stream(spark, source, "sales_order", pattern, max_files_per_trigger)
    return _append(rows, table_dir, checkpoint, available_now, interval,
                   "incremental_order_ingest")


def order_header_upsert_stream(spark: SparkSession, source: str, table_dir: str,
                               checkpoint: str, pattern: str = "*.parquet",
                               available_now: bool = True,
                               interval: str = "1 minute",
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge streaming order header versions into a table keyed by OrderID.

    Each micro-batch adds its latest version of every order, so its cost does
    not grow with the table; :func:`current_order_headers` gives one row per
    order.  The later version wins whatever the arrival order, and a batch
    replayed after a failure changes nothing.  Rows with a NULL OrderID are not
    merged.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        orders.latest_versions(batch).write.mode("append").parquet(table_dir)

    updates = extract_stream(spark, source, "sales_order", pattern, max_files_per_trigger)
    writer = (updates.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint)
              .queryName("order_header_upsert_stream"))
    return _trigger(writer, available_now, interval).start()


def current_order_headers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row of every order that the upsert stream has merged."""
    schema = SCHEMAS["sales_order"]
    if not exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return orders.latest_versions(spark.read.schema(schema).parquet(table_dir))


def order_status_monthly_stream(spark: SparkSession, source: str, table_dir: str,
                                checkpoint: str, pattern: str = "*.parquet",
                                available_now: bool = True,
                                interval: str = "1 minute",
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running monthly order-status counts."""
    rows = extract_stream(spark, source, "sales_order", pattern, max_files_per_trigger)
    counts = (rows.filter(F.col("OrderDate").isNotNull())
              .groupBy(month_key("OrderDate").alias("OrderMonth"))
              .agg(*conditional_counts("OrderStatusID", orders.STATUS_COLUMNS, "OrderID")))
    return _keep_changes(counts, table_dir, checkpoint, available_now, interval,
                         "order_status_monthly_stream")


def stock_out_monthly_stream(spark: SparkSession, source: str, tables: dict,
                             table_dir: str, checkpoint: str,
                             pattern: str = "*.parquet", available_now: bool = True,
                             interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running monthly stock-out totals per item and category text.

    Movements stream in; transactions and packs are static tables joined
    to each micro-batch.  The running state is one total per (Month,
    ItemID); item codes and category texts are attached when each batch's
    result is stored.  A movement whose transaction is missing counts under
    a NULL month.
    """
    moves = (extract_stream(spark, source, "stock_history_arc", pattern,
                            max_files_per_trigger)
             .filter(F.col("QuantityChange") < 0)
             .select("TransactionID", "PackID", "QuantityChange"))
    dates = tables["stock_transaction"].select(
        "TransactionID", month_key("TransactionDate").alias("Month"))
    per_item = (moves.join(dates, "TransactionID", "left")
                .join(tables["pack"].select("PackID", "ItemID"), "PackID")
                .groupBy("Month", "ItemID")
                .agg(F.sum("QuantityChange").alias("QuantityChange")))

    def finish(batch: DataFrame) -> DataFrame:
        return stock.label_totals(batch, tables, "Month", "QuantityChange",
                                  "Total_Sold")
    return _keep_changes(per_item, table_dir, checkpoint, available_now, interval,
                         "stock_out_monthly_stream", finish)


def collections_monthly_stream(spark: SparkSession, source: str,
                               customer_master: DataFrame, table_dir: str,
                               checkpoint: str, pattern: str = "*.parquet",
                               available_now: bool = True,
                               interval: str = "1 minute",
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running payments collected per month and customer.

    State is kept per (Month, CustomerID); customer codes are attached, and
    unknown customers dropped, when each batch's result is stored.  A
    payment counts in its own month however late it arrives.
    """
    payments = extract_stream(spark, source, "customer_payment", pattern,
                              max_files_per_trigger)
    totals = (payments.filter(F.col("PaymentDate").isNotNull())
              .groupBy(month_key("PaymentDate").alias("Month"), "CustomerID")
              .agg(total("AppliedAmount").alias("Total_Collected")))
    codes = customer_master.select("CustomerID", "CustomerCode")

    def finish(batch: DataFrame) -> DataFrame:
        return batch.join(codes, "CustomerID").select(
            "Month", "CustomerID", "CustomerCode", "Total_Collected")
    return _keep_changes(totals, table_dir, checkpoint, available_now, interval,
                         "collections_monthly_stream", finish)


def daily_order_intake_stream(spark: SparkSession, source: str, table_dir: str,
                              checkpoint: str, pattern: str = "*.parquet",
                              available_now: bool = True,
                              interval: str = "1 minute",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running orders entered and gross value per calendar day of entry."""
    rows = extract_stream(spark, source, "sales_order", pattern, max_files_per_trigger)
    per_day = (rows.groupBy(day_key("CreatedDate").alias("Day"))
               .agg(F.count("OrderID").alias("Orders"),
                    total("GrossTotal").alias("Gross_Amount")))
    return _keep_changes(per_day, table_dir, checkpoint, available_now, interval,
                         "daily_order_intake_stream")


def order_lines_stream_dedup(spark: SparkSession, source: str, out_dir: str,
                             checkpoint: str, pattern: str = "*.parquet",
                             available_now: bool = True,
                             interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each distinct order line on once, however far apart repeats arrive.

    The set of lines already seen lives in the checkpointed state store
    (RocksDB, so it can grow beyond executor memory); NULLs compare equal.
    """
    _use_rocksdb(spark)
    lines = extract_stream(spark, source, "sales_order_detail", pattern,
                           max_files_per_trigger)
    return _append(lines.dropDuplicates(), out_dir, checkpoint, available_now,
                   interval, "order_lines_stream_dedup")


def late_order_alerts_stream(spark: SparkSession, source: str, out_dir: str,
                             checkpoint: str, days: int = 30,
                             pattern: str = "*.parquet", available_now: bool = True,
                             interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alert once per order entered more than ``days`` days after its date.

    An alert is keyed by (OrderID, OrderDate, CreatedDate); repeated input
    rows raise no second alert, also across restarts.
    """
    _use_rocksdb(spark)
    rows = extract_stream(spark, source, "sales_order", pattern, max_files_per_trigger)
    alerts = orders.late_entered_orders({"sales_order": rows}, days)
    return _append(alerts, out_dir, checkpoint, available_now, interval,
                   "late_order_alerts_stream")


SILENCE_SCHEMA = _schema(("CustomerID", T.LongType()), ("LastDay", T.DateType()), ("Silences", T.ArrayType(
    _schema(("LastOrderDay", T.DateType()), ("OrderDays", T.LongType()), ("AlertDay", T.DateType())))))
CUSTOMER_DAY_SCHEMA = _schema(("CustomerID", T.LongType()), ("Day", T.DateType()), ("OrderID", T.LongType()),
                              ("Payments", T.ArrayType(T.LongType())))


def customer_silence_alerts_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                                   pattern: str = "*.parquet", available_now: bool = True,
                                   interval: str = "1 minute",
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each customer's silences up to date as order rows stream in.

    A customer with five or more order days falls silent when more than three
    average gaps pass without an order.  The state is the set of a customer's
    order days, which the calendar bounds.  A batch stores all silences of the
    customers it touched, so a late row withdraws those it refutes;
    :func:`silence_alerts` gives the alerts that are due.
    """
    _use_rocksdb(spark)
    rows = extract_stream(spark, source, "sales_order", pattern, max_files_per_trigger)
    days = (rows.groupBy("CustomerID")
            .agg(F.array_sort(F.collect_set(day_key("CreatedDate"))).alias("days")))
    silences = F.expr("""
        filter(transform(days, (d, i) -> struct(
                   d AS LastOrderDay, bigint(i + 1) AS OrderDays,
                   date_add(d, int(3 * datediff(d, days[0]) div greatest(i, 1)) + 1) AS AlertDay,
                   get(days, i + 1) AS next)),
               s -> s.OrderDays >= 5 AND (s.next IS NULL OR s.next > s.AlertDay))""")

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("CustomerID", F.element_at("days", -1).alias("LastDay"), F.transform(
            silences, lambda s: F.struct(s.LastOrderDay, s.OrderDays, s.AlertDay)).alias("Silences"))
    return _keep_changes(days, table_dir, checkpoint, available_now, interval,
                         "customer_silence_alerts_stream", finish)


def silence_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per silence whose alert day the orders stored so far have reached."""
    customers_ = read_changes(spark, table_dir, ["CustomerID"], SILENCE_SCHEMA)
    today = customers_.agg(F.max("LastDay")).scalar()
    return customers_.select("CustomerID", F.inline("Silences")).filter(F.col("AlertDay") <= today)


def payment_order_match_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                               payments: str | None = None, pattern: str = "sales_order*.parquet",
                               payment_pattern: str = "customer_payment*.parquet",
                               available_now: bool = True, interval: str = "1 minute",
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bring orders and payments together by customer and day as both stream in.

    Orders land in ``source``, payments in ``payments`` (default: the same
    folder).  Either side may come first and however late, so there is no
    watermark; the state is one row per customer and day with its greatest
    OrderID and its payments.  :func:`payment_matches` matches them.
    """
    _use_rocksdb(spark)
    orders_ = extract_stream(spark, source, "sales_order", pattern, max_files_per_trigger).filter(
        "OrderID IS NOT NULL AND OrderDate IS NOT NULL").select(
        "CustomerID", day_key("OrderDate").alias("Day"), "OrderID", F.lit(None).cast("bigint").alias("PaymentID"))
    paid = extract_stream(spark, payments or source, "customer_payment", payment_pattern, max_files_per_trigger).filter(
        "PaymentDate IS NOT NULL").select(
        "CustomerID", day_key("PaymentDate").alias("Day"), F.lit(None).cast("bigint").alias("OrderID"), "PaymentID")
    days = orders_.union(paid).groupBy("CustomerID", "Day").agg(
        F.max("OrderID").alias("OrderID"), F.collect_set("PaymentID").alias("Payments"))
    return _keep_changes(days, table_dir, checkpoint, available_now, interval, "payment_order_match_stream")


def payment_matches(spark: SparkSession, table_dir: str, days: int = 30) -> DataFrame:
    """Every payment with its customer's latest order of up to ``days`` days before."""
    rows = read_changes(spark, table_dir, ["CustomerID", "Day"], CUSTOMER_DAY_SCHEMA)
    so_far = Window.partitionBy("CustomerID").orderBy("Day").rowsBetween(Window.unboundedPreceding, 0)
    order = F.last(F.when(F.col("OrderID").isNotNull(), F.struct("OrderID", F.col("Day").alias("OrderDay"))),
                   ignorenulls=True).over(so_far)
    waited = F.date_diff("PaymentDay", "OrderDay")
    return (rows.withColumn("o", order).filter("o IS NOT NULL")
            .select(F.explode("Payments").alias("PaymentID"), "CustomerID", "o.OrderID", "o.OrderDay",
                    F.col("Day").alias("PaymentDay"))
            .withColumn("DaysToPay", waited).filter(F.col("DaysToPay") <= days))


# Reference SQL (DuckDB) of each stream's final result over a whole table.
INCREMENTAL_ORDER_INGEST_SQL = "SELECT * FROM sales_order"
ORDER_LINES_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM sales_order_detail"
LATE_ORDER_ALERTS_STREAM_SQL = orders.LATE_ENTERED_ORDERS_SQL
DAILY_ORDER_INTAKE_STREAM_SQL = """
SELECT CAST(CreatedDate AS DATE) AS Day, COUNT(OrderID) AS Orders,
       CAST(SUM(GrossTotal) AS DECIMAL(38,9)) AS Gross_Amount
FROM sales_order GROUP BY 1
"""
CUSTOMER_SILENCE_ALERTS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT CustomerID AS c, CAST(CreatedDate AS DATE) AS day FROM sales_order),
n AS (SELECT c, day, ROW_NUMBER() OVER w AS n, MIN(day) OVER w AS first, LEAD(day) OVER w AS next FROM d
      WINDOW w AS (PARTITION BY c ORDER BY day)),
a AS (SELECT c, day, n, next, day + CAST(3 * (day - first) // (n - 1) + 1 AS INT) AS alert FROM n WHERE n >= 5)
SELECT c, day, n, alert FROM a WHERE (next IS NULL OR next > alert) AND alert <= (SELECT MAX(day) FROM d)
"""
PAYMENT_ORDER_MATCH_STREAM_SQL = """
SELECT p.PaymentID, p.CustomerID, o.OrderID, o.day, p.day, p.day - o.day
FROM (SELECT DISTINCT PaymentID, CustomerID, CAST(PaymentDate AS DATE) AS day FROM customer_payment
      WHERE PaymentDate IS NOT NULL) p
JOIN (SELECT CustomerID, CAST(OrderDate AS DATE) AS day, MAX(OrderID) AS OrderID FROM sales_order
      WHERE OrderID IS NOT NULL AND OrderDate IS NOT NULL GROUP BY 1, 2) o
  ON o.CustomerID = p.CustomerID AND o.day <= p.day AND o.day >= p.day - 30
QUALIFY ROW_NUMBER() OVER (PARTITION BY p.PaymentID ORDER BY o.day DESC) = 1
"""
