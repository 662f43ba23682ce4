"""Incremental versions of ingest and of the running reports.

Every job reads extract files as they land in a folder (Structured
Streaming's file source, under the table's declared schema), keeps its
progress and any running state in a checkpoint folder, and can be stopped
and restarted at any point without losing or repeating rows:

* append jobs write through the file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* state-keeping jobs (running totals, seen-row sets) keep their state in
  the checkpointed state store; running totals have no watermark, because
  late rows for old periods must still count, and their state is bounded
  by the number of periods and keys.  Each batch adds the groups it changed
  to a Parquet folder, from which ``stored.read_changes`` takes the newest;
* the order header merge adds each batch's latest versions in the same way.
  A batch replayed after a failure therefore changes nothing.
"""

from stocksight.streaming.jobs import (collections_monthly_stream,
                                       current_order_headers,
                                       customer_silence_alerts_stream,
                                       daily_order_intake_stream,
                                       extract_stream, incremental_order_ingest,
                                       late_order_alerts_stream,
                                       order_header_upsert_stream,
                                       order_lines_stream_dedup,
                                       order_status_monthly_stream,
                                       payment_matches,
                                       payment_order_match_stream,
                                       silence_alerts,
                                       stock_out_monthly_stream)

__all__ = [
    "collections_monthly_stream", "current_order_headers", "daily_order_intake_stream", "extract_stream",
    "incremental_order_ingest", "late_order_alerts_stream",
    "order_header_upsert_stream", "order_lines_stream_dedup",
    "customer_silence_alerts_stream", "order_status_monthly_stream", "payment_matches",
    "payment_order_match_stream", "silence_alerts", "stock_out_monthly_stream",
]
