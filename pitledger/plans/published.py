"""Keys and partition layouts of the tables that batch jobs update incrementally."""

from __future__ import annotations

from pitledger.sources.ranges import RangedTable

_MOVEMENT = ("movement_id",)
_DELIVERY = ("delivery_id",)

STAGING = RangedTable("movements", _MOVEMENT)
HELD = RangedTable("held", _MOVEMENT)
ARCHIVE = RangedTable("archive", _MOVEMENT, divided_by=("archive_month",))
# Do not change the bucket count: reads of already published files depend on it.
LEDGER = RangedTable("ledger", _MOVEMENT, divided_by=("movement_class",), buckets=4)

# Duplicates of a delivery are identical, so its id determines its landing date.
ACCEPTED = RangedTable(
    "accepted",
    _DELIVERY,
    "unix_date(landed_date)",
    spacing=4,
    divided_by=("landed_date",),
)
REJECTED = RangedTable("rejected", _DELIVERY)
