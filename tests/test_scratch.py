import platform
import re
from pathlib import Path

import pytest

from rentmark.sources.scratch import checkpoint_to_parquet


def resident_bytes(pid, addresses):
    """Return the RSS, in bytes, of the memory mappings containing these addresses. This excludes the JVM heap."""
    mappings = re.findall(
        r"^(\w+)-(\w+) .*?^Rss: +(\d+) kB",
        Path(f"/proc/{pid}/smaps").read_text(),
        re.M | re.S,
    )
    regions = [
        (range(int(start, 16), int(end, 16)), int(rss_kb) * 1024)
        for start, end, rss_kb in mappings
    ]
    return sum(
        rss
        for address_range, rss in regions
        if any(address in address_range for address in addresses)
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="only this C library is asked to hand memory back",
)
def test_checkpoint_releases_freed_native_memory_to_os(spark):
    jvm_platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark.sparkContext._gateway.proc.pid
    allocate = jvm_platform.allocateMemory
    fill = jvm_platform.setMemory
    free = jvm_platform.freeMemory
    block_bytes = 100_000
    blocks = [allocate(block_bytes) for _ in range(2000)]
    for block in blocks:
        fill(block, 1, block_bytes)
    # Leave live blocks between the freed ones so that the allocator cannot trim the heap on its own.
    live_blocks = blocks[49::50]
    for block in set(blocks) - set(live_blocks):
        free(block)

    rss_before = resident_bytes(pid, blocks)
    checkpointed_df = checkpoint_to_parquet(spark.range(3))
    rss_after = resident_bytes(pid, blocks)
    for block in live_blocks:
        free(block)
    assert rss_before - rss_after > len(blocks) * block_bytes / 2
    assert sorted(checkpointed_df.collect()) == [(0,), (1,), (2,)]
