"""A synthetic mine dataset, small enough to compute every expected result by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

MORNING = datetime(2024, 1, 2, 8)


def movement(
    movement_id: int | None, source: str | None, dest: str | None, **overrides
) -> dict:
    """Build a required, active movement row for truck 1 and loader 3, with its own dump ID."""
    return {
        "movement_id": movement_id,
        "dump_id": movement_id,
        "recorded_at": MORNING,
        "source_site": "Cinder Crag",
        "source_name": source,
        "dest_name": dest,
        "haul_name": "TR1",
        "haul_ext_id": 501,
        "load_name": "EX1",
        "load_ext_id": 601,
        "is_active": 1,
        "tonnes": Decimal(100),
        "is_required": 1,
        **overrides,
    }


def make_delivery(delivery_id: int, delay_hours: float, row: dict) -> dict:
    return {
        **row,
        "delivery_id": delivery_id,
        "landed_at": MORNING + timedelta(hours=delay_hours),
    }


MOVEMENTS = [
    movement(1, "CC_A_1_HG01", "SP1", shot="99"),
    movement(2, "CC_A_1_XH01", "HOP1", shot="100"),
    movement(3, "CC_A_1_XL02", "SP1~N", shot="250"),
    movement(4, "CC_B_1_WS03", "DUMP1", shot="123456"),
    movement(5, "CC_B_1_WS03", "SP2", source_site="Cinder Crag East", shot="abc"),
    movement(6, "SP1", "SP1"),
    movement(7, "OLDSP", "SP1", load_name="EX2", load_ext_id=602),
    movement(8, "sp2 ", "HOP1", load_name=None, load_ext_id=None),
    movement(9, "AC2", "AC1", is_active=0),
    movement(10, "AC1", "AC2"),
    movement(11, "AC1", "OPF1", haul_ext_id=502),
    movement(12, "CC_A_1_HG01", "SP1", haul_ext_id=999, dump_id=None, shot="1.5"),
    movement(13, "NOPE~1", "~X", is_active=None, scenario_code=9, source_key="keep")
    | {"source_unit_id": 999, "is_valid_mining": 1},
    movement(14, "SP2~Z", "SP1", is_required=0, source_unit_id=999)
    | {"recorded_at": datetime(2024, 1, 2, 5, 59, 59)},
    movement(15, "CC_A_1_HG01", "SP1", dump_id=3),
]

_UNITS = [
    (1, "OP1", 1, None),
    (10, "PITA", 2, 1),
    (11, "PITB", 2, 1),
    (20, "BENCHA", 3, 10),
    (21, "BENCHB", 3, 11),
    (30, "CC_A_1_HG01", 4, 20),
    (31, "CC_A_1_LG02", 4, 20),
    (32, "CC_B_1_WS03", 4, 21),
    (40, "SP1", 6, 1),
    (41, "SP2", 7, 1),
    (42, "DUMP1", 5, 1),
    (50, "PLANT", 9, 1),
    (51, "HOP1", 20, 50),
    (52, "CRU1", 8, 50),
    (60, "AC1", 33, 1),
    (61, "AC2", 41, 1),
    (70, "OPF1", 12, 1),
]

SMALL_MINE = {
    "movements": MOVEMENTS,
    "raw_movements": [
        make_delivery(1, 1, MOVEMENTS[0]),
        make_delivery(2, 2, MOVEMENTS[11] | {"haul_ext_id": 501}),
        make_delivery(2, 2, MOVEMENTS[11] | {"haul_ext_id": 501}),
        make_delivery(3, 1, MOVEMENTS[11] | {"haul_ext_id": 777}),
        make_delivery(4, 30, movement(16, "SP2~New", "HOP1")),
        make_delivery(5, 1, movement(None, "SP1", "SP2")),
        make_delivery(6, 1, MOVEMENTS[5] | {"shot": "9" * 51}),
    ],
    "units": [(*unit, None) for unit in _UNITS],
    "aliases": [("OLDSP", "SP2"), ("SP1", "GONE"), ("HOP1", "CRU1")],
    "spotting_matrix": [
        ("CC", "XH", "HG", "WS"),
        ("CC", "XL", "LG", "LG"),
        ("CC", "LG", "LG", "SU"),
        ("CC", "WS", "WS", "HG"),
        ("ZZ", "HG", "LG", "WS"),
    ],
    "unit_attrs": [
        (30, "Designated Category", "HG"),
        (31, "Designated Category", "LG"),
        (32, "Designated Category", "WS"),
        (40, "Designated Category", "HG"),
        (41, "Designated Category", "LG"),
        (60, "Other", "HG"),
    ],
    "vocab": [
        (101, 1, "Source Category", "HG", "High grade"),
        (102, 1, "Source Category", "LG", "Low grade"),
        (103, 1, "Source Category", "WS", "Mine waste"),
        (201, 2, "Destination Category", "HG", "High grade"),
        (202, 2, "Destination Category", "LG", "Low grade"),
        (301, 3, "Loader", "EX1", None),
        (701, 7, "SMEX", "EX", None),
        (1401, 14, "Dig Zone", "Ore Zone", None),
        (1402, 14, "Dig Zone", "Overburden", None),
        (1501, 15, "OreWaste", "Ore", None),
        (1502, 15, "OreWaste", "Waste", None),
    ],
    "equipment": [
        (1, "TR1", 1, [(1, "501"), (2, "spare")], None),
        (2, "TR1", 1, [(1, "502")], []),
        (3, "EX1", 2, [(1, "0601")], [(1, "EX"), (2, "Diesel")]),
        (4, "EX2", 2, [(1, "602")], [(1, "unlisted"), (1, "EX")]),
    ],
    "shift_calendar": [
        (
            datetime(2024, 1, 1, 18),
            datetime(2024, 1, 2, 6),
            2,
            date(2024, 1, 1),
            "Night",
        ),
        (datetime(2024, 1, 2, 6), datetime(2024, 1, 2, 18), 1, date(2024, 1, 2), "Day"),
    ],
    "line_items": [(1, 19, 1, 1), (2, 19, 1, 1), (3, 19, 1, 0), (4, 19, 1, 1)],
    "item_measures": [
        (1, 10, 1, 35, 1),
        (2, 10, 1, 36, 99),
        (3, 10, 2, 35, 100),
        (4, 10, 2, 36, 199),
        (5, 10, 3, 35, 200),
        (6, 10, 3, 36, 299),
        (7, 11, 4, 35, 10000),
        (8, 11, 4, 36, 10010),
        (9, 10, 4, 36, 20000),
    ],
    "measure_attrs": [
        (1, 7, 901, "Ore Zone"),
        (3, 7, 902, "Overburden"),
        (5, 7, 901, "Ore Zone"),
        (7, 7, 902, "Overburden"),
    ],
}
