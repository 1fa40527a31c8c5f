"""Buffers and priority queues of Arrow rows that spill to disk when a task exceeds its memory budget."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

MAX_KEY = 2**63 - 1


class SpillManager:
    """Track a task's memory budget and the spill files it creates in ``spill_dir``.

    Spill files are private to the task and are deleted when the ``with`` block exits. A retried task
    starts from scratch.
    """

    def __init__(
        self,
        spill_dir: str,
        memory_bytes: int,
        page_rows: int = 16_384,
        fan_in: int = 24,
    ) -> None:
        self.folder = spill_dir
        self.free_bytes = memory_bytes
        self.page_rows = page_rows
        self.fan_in = fan_in
        self.files_made = 0
        self._paths: set[str] = set()

    def __enter__(self) -> SpillManager:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for path in list(self._paths):
            self.remove(path)

    @cached_property
    def _store(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", self.folder))

    def create(self) -> tuple[str, pa.NativeFile]:
        filesystem, spill_dir = self._store
        path = f"{spill_dir}/{uuid.uuid4().hex}.arrow"
        stream = filesystem.open_output_stream(path)
        self._paths.add(path)
        self.files_made += 1
        return path, stream

    def open(self, path: str) -> pa.NativeFile:
        return self._store[0].open_input_file(path)

    def remove(self, path: str) -> None:
        self._paths.remove(path)
        self._store[0].delete_file(path)


class SpillBuffer:
    """A write-once, spillable buffer of row pages that can be read in either direction."""

    def __init__(
        self, spill_manager: SpillManager, pages: Iterable[pa.RecordBatch] = ()
    ) -> None:
        self.disk = spill_manager
        self.rows = 0
        self._held: list[pa.RecordBatch] = []
        self._held_bytes = 0
        self._path = self._stream = self._writer = None
        for page in pages:
            self.append(page)

    @property
    def in_memory(self) -> bool:
        return self._path is None

    def append(self, page: pa.RecordBatch) -> None:
        self.rows += len(page)
        if self.in_memory and (page_bytes := page.nbytes) <= self.disk.free_bytes:
            self._held.append(page)
            self._held_bytes += page_bytes
            self.disk.free_bytes -= page_bytes
            return
        if self.in_memory:
            self._path, self._stream = self.disk.create()
            self._writer = pa.ipc.new_file(self._stream, page.schema)
        for pending_page in [*self._held, page]:
            self._writer.write_batch(pending_page)
        self._release()

    def read(self, backwards: bool = False) -> Iterator[pa.RecordBatch]:
        step = -1 if backwards else 1
        if self.in_memory:
            yield from self._held[::step]
            return
        if not self._stream.closed:
            self._writer.close()
            self._stream.close()
        with self.disk.open(self._path) as stream:
            reader = pa.ipc.open_file(stream)
            yield from map(reader.get_batch, range(reader.num_record_batches)[::step])

    def drain(self, backwards: bool = False) -> Iterator[pa.RecordBatch]:
        """Yield all pages, then release the buffer's memory and delete any spill file."""
        yield from self.read(backwards)
        self._release()
        if not self.in_memory:
            self.disk.remove(self._path)

    def _release(self) -> None:
        self.disk.free_bytes += self._held_bytes
        self._held, self._held_bytes = [], 0


class PriorityQueue:
    """An external-memory priority queue that returns batches of rows ordered by their integer ``key``.

    Each push creates a spillable sorted run, of which only the head has to stay in memory. When the
    number of runs exceeds the spill manager's ``fan_in``, the shorter half of the runs is merged.
    ``wider`` is the row width relative to a typical row; the rows per page are divided by this factor.
    """

    def __init__(
        self,
        spill_manager: SpillManager,
        batches: Iterable[pa.RecordBatch] = (),
        wider: int = 1,
    ) -> None:
        self.disk = spill_manager
        self._page_rows = -(-spill_manager.page_rows // wider)
        self._runs: list[_SortedRun] = []
        for batch in batches:
            self.push(batch)

    def __bool__(self) -> bool:
        return bool(self._runs)

    @property
    def smallest_key(self) -> int:
        return min(run.first_key for run in self._runs)

    def push(self, rows: pa.RecordBatch) -> None:
        rows = _sort_by_key(rows)
        pages = (
            iter([rows])
            if len(rows) <= self._page_rows
            else SpillBuffer(self.disk, self._paged([rows])).drain()
        )
        self.push_sorted(pages, len(rows))

    def push_sorted(self, pages: Iterable[pa.RecordBatch], rows: int = MAX_KEY) -> None:
        """Add a presorted run. Its pages are read lazily as rows are popped."""
        run = _SortedRun(self._paged(pages), rows, self._page_rows)
        self._runs += [run] if run else []
        if len(self._runs) > self.disk.fan_in:
            self._runs.sort(key=lambda run: run.rows, reverse=True)
            merge_queue = PriorityQueue(self.disk)
            self._runs, merge_queue._runs = (
                self._runs[: len(self._runs) // 2],
                self._runs[len(self._runs) // 2 :],
            )
            merged = SpillBuffer(self.disk, self._paged(merge_queue.drain()))
            self.push_sorted(merged.drain(), merged.rows)

    def pop(self, max_key: int = MAX_KEY) -> pa.RecordBatch:
        """Pop a sorted, non-empty batch of the rows with the smallest keys, none greater than ``max_key``."""
        max_key = min(max_key, *(run.page_end_key for run in self._runs))
        batches = [
            run.take_through(max_key) for run in self._runs if run.first_key <= max_key
        ]
        self._runs = [run for run in self._runs if run]
        return (
            batches[0]
            if len(batches) == 1
            else _sort_by_key(pa.concat_batches(batches))
        )

    def drain(self, max_key: int = MAX_KEY) -> Iterator[pa.RecordBatch]:
        """Pop all rows with keys up to and including ``max_key``, yielding batches in key order."""
        while self and self.smallest_key <= max_key:
            yield self.pop(max_key)

    def _paged(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_rows = self._page_rows
        return (
            batch.slice(start, page_rows)
            for batch in batches
            for start in range(0, len(batch), page_rows)
        )


class _SortedRun:
    """A sorted run of rows with one to two pages buffered in memory."""

    def __init__(
        self, pages: Iterator[pa.RecordBatch], rows: int, page_rows: int
    ) -> None:
        self.rows = rows
        self._pages, self._page_rows = pages, page_rows
        self._show(next(pages, ()))

    def __bool__(self) -> bool:
        return len(self._front) > 0

    def take_through(self, max_key: int) -> pa.RecordBatch:
        count = int(self._keys.searchsorted(max_key, side="right"))
        batch = self._front.slice(0, count)
        self.rows -= count
        self._show(self._front.slice(count))
        return batch

    def _show(self, head: pa.RecordBatch) -> None:
        while (
            len(head) <= self._page_rows
            and (page := next(self._pages, None)) is not None
        ):
            head = pa.concat_batches([head, page])
        self._front = head
        if len(head):
            self._keys = head["key"].to_numpy()[: self._page_rows]
            self.first_key = int(self._keys[0])
            self.page_end_key = (
                int(self._keys[-1]) if len(head) > self._page_rows else MAX_KEY
            )


def _sort_by_key(rows: pa.RecordBatch) -> pa.RecordBatch:
    keys = rows["key"].to_numpy()
    return (
        rows
        if (keys[:-1] <= keys[1:]).all()
        else rows.take(np.argsort(keys, kind="stable"))
    )
