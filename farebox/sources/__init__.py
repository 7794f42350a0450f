"""Readers for landed trip files, zone snapshots and the load log."""

from farebox.sources.landed import (
    conform_raw,
    landed_months,
    read_landed,
    read_month_folder,
    read_month_folders,
    scan_months,
    scan_new_months,
)
from farebox.sources.load_log import read_load_log
from farebox.sources.zones import read_zone_csv, read_zone_snapshots

__all__ = [
    "conform_raw", "landed_months", "read_landed", "read_month_folder", "read_month_folders", "scan_months",
    "scan_new_months",
    "read_load_log", "read_zone_csv", "read_zone_snapshots",
]
