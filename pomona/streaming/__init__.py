"""Structured Streaming jobs over arriving files and feature rows.

Each job reads a folder as a file stream, keeps its progress in a checkpoint
under the shared folder and publishes results as a :class:`SnapshotTable`
whose versions are committed per micro-batch. Commits record the batch id,
so a batch replayed after a restart does not apply twice.
"""
