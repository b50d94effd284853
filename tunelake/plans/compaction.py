"""Compact the small files produced by frequent appends into fewer, larger files."""

from __future__ import annotations

import math
from datetime import date
from itertools import batched
from typing import NamedTuple

from tunelake.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Limits the size of the staged copy and the work lost if a rewrite is interrupted.
_PARTITIONS_PER_REWRITE = 32


class CompactionResult(NamedTuple):
    partition: str
    files_before: int
    files_after: int


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, before: date | None = None
) -> list[CompactionResult]:
    """Rewrite each partition that has more files than its size requires, leaving the data unchanged.

    Dates on or after `before` are skipped so that streams can keep appending to them. Rerunning
    after an interruption completes the rewrite and skips partitions that are already compacted.
    """
    if not table.exists():
        return []
    table.prepare()
    eligible_partitions = [
        p
        for p in table.partitions()
        if before is None or table.layout.last_day(p) < before.isoformat()
    ]
    usage = {partition: table.usage(partition) for partition in eligible_partitions}
    target_file_counts = {
        partition: max(1, math.ceil(size / target_bytes))
        for partition, (_, size) in usage.items()
    }
    fragmented_partitions = [
        partition
        for partition, (file_count, _) in usage.items()
        if file_count > target_file_counts[partition]
    ]
    for partitions in batched(fragmented_partitions, _PARTITIONS_PER_REWRITE):
        table.rewrite(
            table.read_partitions(partitions),
            partitions,
            files={p: target_file_counts[p] for p in partitions},
        )
    return [
        CompactionResult(partition, file_count, table.usage(partition)[0])
        for partition, (file_count, _) in usage.items()
    ]
