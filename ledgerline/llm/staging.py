"""Intermediate tables kept in the cluster's shared folder.

A table that several later steps read is written once as Parquet below the
session's checkpoint folder, so a lost executor costs a re-read and not a
recomputation.  The files are removed when the Python process ends.
"""

from __future__ import annotations

from ledgerline.sources.workspace import keep as stage

__all__ = ["stage"]
