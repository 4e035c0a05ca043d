"""Fault injection helpers that simulate a crash just before or after a commit."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest import mock

from bidloom.storage.filesystem import FileSystem


class Stopped(Exception):
    """Raised to simulate the job's process being killed."""


def stop_before_rename(target_ending: str = "") -> AbstractContextManager:
    """Simulate a crash after all data is written but before it is published."""
    original_rename = FileSystem.rename

    def fail_before_rename(fs, source, target):
        if target.endswith(target_ending):
            raise Stopped
        original_rename(fs, source, target)

    return mock.patch.object(FileSystem, "rename", fail_before_rename)


def stop_after_rename() -> AbstractContextManager:
    """Simulate a crash after a commit is published but before it returns to the caller."""
    original_rename = FileSystem.rename

    def fail_after_rename(fs, source, target):
        original_rename(fs, source, target)
        raise Stopped

    return mock.patch.object(FileSystem, "rename", fail_after_rename)
