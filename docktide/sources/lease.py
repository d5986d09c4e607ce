"""A lease-based lock that serializes concurrent jobs through a file in a shared directory."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import PurePosixPath

from docktide.sources.files import FileSystemClient

# Lease TTL. The holder renews several times per TTL, so an older lease is assumed to belong to a dead job.
LEASE_TIME = timedelta(minutes=1)

# Default timeout for acquiring a lease.
PATIENCE = timedelta(hours=1)


class LeaseTimeoutError(RuntimeError):
    """Raised when another job still holds the lease after the acquisition timeout."""


@contextmanager
def turn(
    files: FileSystemClient, folder: str, extra_patience: timedelta = timedelta(0)
) -> Iterator[None]:
    """Block until the lease in ``folder`` is acquired, and hold it for the duration of the ``with`` block."""
    deadline = time.monotonic() + (PATIENCE + extra_patience).total_seconds()
    backoff_seconds = 0.005
    while not (lease_path := _try_acquire_lease(files, folder)):
        if time.monotonic() > deadline:
            raise LeaseTimeoutError(f"Another job still holds {folder}.")
        time.sleep(backoff_seconds := min(1.5 * backoff_seconds, 1.0))

    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(LEASE_TIME.total_seconds() / 6):
            files.touch(lease_path)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        files.remove_own(lease_path)


def _try_acquire_lease(files: FileSystemClient, folder: str) -> str | None:
    """Try to create the next lease file. Return its path, or None if another job holds the lease.

    Expired leases are left in place, so all contenders race to create the same next sequence number.
    """
    leases = files.details(f"{folder}/*.lease")
    if any(
        time.time() - lease.modified_ms / 1000 < LEASE_TIME.total_seconds()
        for lease in leases
    ):
        return None
    path = f"{folder}/{max((int(PurePosixPath(lease.path).stem) + 1 for lease in leases), default=0)}.lease"
    return path if files.create_text(path, "") else None
