"""Defaults shared by the jobs: event names, app, clock, codecs and sizes."""

from __future__ import annotations

import datetime as _dt

# The five screen events that the structured table tracks, by _eventDisplayName.
SESSION_STOP = "clientSessionStop"
VIEW_STOP = "viewStop"
BUTTON_CLICK = "buttonClick"
PUSH_TAPPED = "pushNotificationTapped"
INAPP_CLOSE = "inappMessageClose"
TRACKED_EVENTS = (VIEW_STOP, SESSION_STOP, BUTTON_CLICK, PUSH_TAPPED, INAPP_CLOSE)

# App whose daily file drop the ingest job lands by default.
DEFAULT_APP = "app-mb01"

# Fixed fallback clock used when a record carries no usable event time and a
# reproducible run is wanted; jobs default to the current time instead.
FIXED_CLOCK = _dt.datetime(2030, 1, 1, 0, 0, 0)

# Parquet codecs accepted by the landing sinks; snappy is the default.
PARQUET_CODECS = ("snappy", "gzip", "zstd")
DEFAULT_CODEC = "snappy"

# Upper bound of rows per output file of the structured table.
MAX_ROWS_PER_FILE = 6_500_000

# Records per micro-batch of the message stream, and the timed flush interval.
BATCH_SIZE = 10_000
FLUSH_INTERVAL_SECONDS = 1020

# Most stores that a stream keeps its state in.  Every micro-batch writes a file to each,
# so batches of BATCH_SIZE records need few.
STATE_STORES = 4

# Names that the landing layout reserves for its own columns.
PARTITION_KEYS = ("date", "hour", "minute")
