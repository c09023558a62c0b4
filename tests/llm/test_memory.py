import mmap
from pathlib import Path

from gridcast.llm.memory import with_memory_release


def get_resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_releases_fragmented_memory_after_processing_batches():
    def fragment_heap(batches):
        buffers = [bytes([1]) * 50_000 for _ in range(2000)]
        yield buffers[::100], get_resident_bytes()

    ((live_buffers, peak_rss),) = with_memory_release(fragment_heap)([])
    assert len(live_buffers) == 20 and get_resident_bytes() < peak_rss - 50_000_000
