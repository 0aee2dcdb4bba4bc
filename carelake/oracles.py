"""Reference SQL for DuckDB, by query name, stating what a query returns.

Each statement runs over the raw tables registered as views under their
own names.  The statements live beside the operators they describe.
"""

from __future__ import annotations

from carelake.operators import capacity, intake, state


def all_sql() -> dict[str, str]:
    return {
        "landing_scan": intake.LANDING_SCAN_SQL,
        "compressed_gate": intake.COMPRESSED_GATE_SQL,
        "upload_decode": intake.UPLOAD_DECODE_SQL,
        "notification_unwrap": intake.NOTIFICATION_UNWRAP_SQL,
        "file_records": intake.FILE_RECORDS_SQL,
        "message_dedup": intake.MESSAGE_DEDUP_SQL,
        "missing_landings": intake.MISSING_LANDINGS_SQL,
        "status_ledger": state.STATUS_LEDGER_SQL,
        "ledger_upsert": state.STATUS_LEDGER_SQL,
        "status_ledger_stream": state.STATUS_LEDGER_SQL,
        "ledger_status_counts": state.LEDGER_STATUS_COUNTS_SQL,
        "hash_release": state.HASH_RELEASE_SQL,
        "finalize_backlog": state.FINALIZE_BACKLOG_SQL,
        "failure_reason_counts": state.FAILURE_REASON_COUNTS_SQL,
        "stage_gate": state.STAGE_GATE_SQL,
        "feed_route": capacity.FEED_ROUTE_SQL,
        "snapshot_date": capacity.SNAPSHOT_DATE_SQL,
        "capacity_csv_ingest": capacity.CAPACITY_CSV_INGEST_SQL,
    }
