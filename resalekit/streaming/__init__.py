"""Structured Streaming jobs: continuous load, incremental geocoding, live monthly summary.

Each job reads files as they land in a folder (the file source records which files
it has processed in the query's checkpoint) and applies a ``foreachBatch``
function that writes idempotently: every micro-batch writes only partitions named
after its batch id, with dynamic partition overwrite, so a batch replayed after a
restart replaces its own earlier output instead of adding to it. Together this
gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql.streaming import StreamingQuery

# Bytes of landed files that one micro-batch takes. A backlog of small files is then worked
# off in a few batches, not in one for each file.
BYTES_PER_BATCH = 512 << 20


def batch_limit(files_per_batch: int | None) -> dict[str, str]:
    """The file source's option for the size of a micro-batch: by bytes, unless files are counted."""
    if files_per_batch is None:
        return {"maxBytesPerTrigger": str(BYTES_PER_BATCH)}
    return {"maxFilesPerTrigger": str(files_per_batch)}


def stream_tag(checkpoint_dir: str) -> str:
    """A short stable name for one stream, derived from its checkpoint folder."""
    return hashlib.sha1(checkpoint_dir.encode("utf-8")).hexdigest()[:10]


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything landed so far, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
