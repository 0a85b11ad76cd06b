"""A landing folder holds one table per name: ``<folder>/<name>.parquet``.

Jobs take the folder as an argument; these helpers only build the paths.
"""

from __future__ import annotations

CATALOGUE = "sbdb_catalogue"
ORBIT_CLASSES = "orbit_class_codes"
FEED_PAGES = "feed_pages"
TOPIC_RECORDS = "approach_messages"
HOURLY_LANDINGS = "approach_landings"

# Landed bytes that one micro-batch takes; a backlog is worked off in several.
BATCH_BYTES = 16 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"
