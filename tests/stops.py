"""Fault injection helpers for simulating job crashes."""

from cohortcast import storage


class SimulatedCrash(Exception):
    pass


def crash_during_next_commit(monkeypatch) -> None:
    """Make the next journal commit write half of its file, then raise ``SimulatedCrash``."""
    original_write_bytes = storage.write_bytes

    def write_partial_and_crash(spark, location, content, replace=True):
        if replace:
            return original_write_bytes(spark, location, content)
        monkeypatch.setattr(storage, "write_bytes", original_write_bytes)
        original_write_bytes(spark, location, content[: len(content) // 2])
        raise SimulatedCrash

    monkeypatch.setattr(storage, "write_bytes", write_partial_and_crash)
