"""Readers and writers for ledger inputs and report outputs."""

from ledgerlens.sources.readers import (
    LedgerSources,
    read_offices,
    read_postings,
    read_rules,
    read_system_postings,
)
from ledgerlens.sources.writers import (
    read_period_store,
    read_report,
    work_folder,
    write_period_store,
    write_report,
)

__all__ = [
    "LedgerSources",
    "read_offices",
    "read_period_store",
    "read_postings",
    "read_report",
    "read_rules",
    "read_system_postings",
    "work_folder",
    "write_period_store",
    "write_report",
]
