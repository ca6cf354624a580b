"""Reference SQL (DuckDB dialect) for the reports whose result can be stated exactly.

Each reference is assembled from shared prefixes in ``sql/`` plus the report's
own file, reads the source tables as views named after them, and computes the
report from the flat JSON independently of the Spark code.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"

_APP = ("app_events",)
_LINES = ("line_objects",)
_MSG = ("message_envelopes",)
_HOURLY = ("message_envelopes", "terminal_hourly_cte")

PARTS = {
    "stage_log_text": _APP,
    "filter_dated_logs": _APP,
    "count_duplicate_logs": _APP,
    "filter_tracked_events": _APP,
    "extract_screen_fields": _APP,
    "session_start_hour": _APP,
    "dedup_first_received": _APP,
    "create_event_view": _APP,
    "session_stops_without_view": _APP,
    "union_event_branches": _APP,
    "message_by_event": _APP,
    "duration_by_event": _APP,
    "session_summary": _APP,
    "screen_transitions": _APP,
    "sessionize_by_inactivity": _APP,
    "ingest_lag_by_day": _APP,
    "duplicate_rate_by_day": _APP,
    "rows_per_minute": _APP,
    "skip_malformed_lines": _LINES,
    "json_path_value": _LINES,
    "cast_json_numbers": _LINES,
    "day_from_iso": _LINES,
    "iso_to_timestamp": _LINES,
    "epoch_millis_to_text": _LINES,
    "parse_time_lenient": _LINES,
    "event_time_mobile": _LINES,
    "format_time_columns": _LINES,
    "time_partition_keys": _LINES,
    "skip_empty_batch": _LINES,
    "late_lines_by_file_day": _LINES,
    "rejects_by_day": _LINES,
    "rows_per_file": (),
    "scan_day_partition": (),
    "reject_bad_messages": _MSG,
    "event_time_message": _MSG,
    "message_time_source_counts": _MSG,
    "atm_transactions_flat": _MSG,
    "parse_nested_message": _MSG,
    "stage_message_text": _MSG,
    "atm_terminal_hourly": _HOURLY,
    "atm_error_anomaly": _HOURLY,
}


def reference_sql(name: str) -> str:
    """The full reference statement of report ``name``."""
    files = [*PARTS[name], name]
    return "\n".join((SQL_DIR / f"{f}.sql").read_text() for f in files)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in PARTS}
