"""A lease-based lock that gives one writer exclusive access to a table.

A writer creates its own lock file and then lists the lock folder. If it finds another unexpired
file, it deletes its own and retries, so two writers can never both acquire the lock. This requires
no atomic operations and also works on object stores. The holder renews its lease with a heartbeat;
the lease of a killed process expires and its file is then ignored.
"""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from wardwatch.sources.folders import Folder

LEASE_SECONDS = 60.0


class TableBusyError(RuntimeError):
    """Timed out waiting for another writer to release the table lock."""


@contextmanager
def writer_lock(
    locks: Folder, wait_seconds: float, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Acquire the lock in the ``locks`` folder and hold it for the duration of the block."""
    deadline = time.monotonic() + wait_seconds
    while True:
        with locks.temporary_entry() as claim:
            locks.write_text(claim, "")
            lock_mtimes = locks.modification_times()
            now = lock_mtimes.pop(claim)
            if all(
                now - renewed_at > lease_seconds for renewed_at in lock_mtimes.values()
            ):
                with _lease_heartbeat(locks, claim, lease_seconds / 6):
                    yield
                return
        if time.monotonic() >= deadline:
            raise TableBusyError(f"Another writer holds {locks.path}")
        time.sleep(random.uniform(0.1, 1.0))


@contextmanager
def _lease_heartbeat(locks: Folder, claim: str, every_seconds: float) -> Iterator[None]:
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(every_seconds):
            locks.write_text(claim, "")

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
