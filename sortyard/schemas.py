"""Explicit schemas for the tables in a data folder. Schema inference is never used."""

from __future__ import annotations

# The six append-only tables of a store. ``id`` increases in insertion order.
STORE_TABLES = {
    # A requested batch: an ingest window or a route map version, as JSON.
    "job_queue": "id bigint, job_type string, payload string, created_at timestamp",
    # A fetched update. ``updated_at`` is the event time and ``created_at`` the ingestion time.
    "ingest_raw": (
        "id bigint, job_ref bigint, serial_number string, logistics_point_id bigint, "
        "logistics_point_name string, updated_at timestamp, created_at timestamp"
    ),
    # An active parcel in the full snapshot taken after batch ``job_ref``.
    "ingest_acc": (
        "id bigint, job_ref bigint, serial_number string, numeration string, "
        "updated_at timestamp, created_at timestamp"
    ),
    # An entry of route map version ``job_ref``: a depot code and its sorter port.
    "sort_map": "id bigint, job_ref bigint, numeration string, port int, created_at timestamp",
    # The route log: a snapshot row joined to a map entry.
    "derived_cache": (
        "id bigint, acc_ref bigint, sortmap_ref bigint, serial_number string, port int, "
        "created_at timestamp"
    ),
    # A lookup that resolved to a port. ``created_at`` is the scan time.
    "scan_log": "id bigint, serial_number string, port int, created_at timestamp",
}

# Raw, unvalidated inputs.
INPUT_TABLES = {
    # One attempt to fetch a slice of a job's window from the upstream feed.
    "feed_responses": (
        "response_id bigint, fetch_id bigint, job_ref bigint, attempt int, "
        "started_at timestamp, elapsed_ms int, http_status int, body string"
    ),
    # A change record from the upstream source.
    "feed_records": (
        "record_id bigint, serial_number string, logistics_point_id bigint, "
        "logistics_point_name string, updated_text string"
    ),
    # A bulk insert of updates, stored as parallel arrays.
    "bulk_loads": (
        "load_id bigint, job_ref bigint, serial_numbers array<string>, point_ids array<bigint>, "
        "point_names array<string>, update_times array<timestamp>"
    ),
    # An API request for an ingest window, a backfill or a feed range.
    "api_requests": (
        "request_id bigint, endpoint string, date_from string, date_to string, "
        "backfill_days int, offset_days int, requested_at timestamp"
    ),
    # A scanner's request to look up the port for a barcode.
    "lookup_requests": "request_id bigint, barcode string, requested_at timestamp",
    # A notification that a job was dispatched or that the served routes were refreshed.
    "notifications": "notification_id bigint, channel string, received_at timestamp",
}

TABLES = {**STORE_TABLES, **INPUT_TABLES}

# Metadata a store retains for archived rows: the earliest timestamp and last id per table and job.
RECEIPTS = "archive_receipts"
RECEIPT_SCHEMA = (
    "table_name string, job_ref bigint, created_at timestamp, last_id bigint"
)

# Values of ``job_queue.job_type``.
INGEST_JOB = "ingest"
MAP_JOB = "sort_map"

# The notification channel for route refresh events.
REFRESH_CHANNEL = "load_cache"

# JSON field names in feed response bodies, ingest payloads and route map payloads.
FEED_FIELDS = ("serialNumber", "logisticsPointId", "logisticsPointName", "updatedAt")
WINDOW_FIELDS = ("dateFrom", "dateTo", "type")
MAP_FIELDS = ("numeration", "port")


def get_schema(table: str) -> str:
    """Return the DDL schema of ``table``, or raise ``ValueError`` if it is not registered."""
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(TABLES)}")
    return TABLES[table]
