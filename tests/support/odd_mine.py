"""Synthetic, deliberately corrupt rows for edge-case tests.

Values are drawn from small pools so that ties, duplicates, cycles and boundary cases are common.
Nullable columns contain occasional nulls. IDs do not overlap with the sample tables.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

_BLOCKS = [
    f"CC_{pit}_1_{code}01"
    for pit in ("P", "ZH")
    for code in ("HG", "LG", "WS", "MW", "BL")
]
_PLACES = [f"Dépôt{number}" for number in range(16)] + [
    "",
    "a_b_c_",
    "仮置き場",
    "pad😀",
]
_CONVERTED = [
    "CC_P_1_ZH01",
    "cc_zh_1_Zh01",
    "CC_P_1_ZL01",
    "CC_P_1_ZW01",
    "a_b_c_É",
    "a_b_c_.*1",
]
_TYPES = [6, 6, 6, 7, 7, 20, 20, 8, 8, 33, 33, 41, 12, 28, 5]
_SHOTS = ["3", " 7 ", "0012", "+9", "-2", "1023", "1024", "102399"]
_SHOTS += ["12345x", "7.", "4e1", "7\n", ""]
_BOUNDS = ["-5", "0.5", "3", "7", "7.0001", "12", "1023", "1024", "99999999999999.9999"]
_EXTERNAL_IDS = ["1", " 2 ", "+3", "004", "-1", "2.0", "3\t", "9" * 25, ""]
_MACHINES = ["T1", "t1 ", "T2", "EX020", "ex020"]

# One hour before the spring DST transition in New York, which must not affect naive timestamps.
_START = datetime(2024, 3, 10, 1)
_PAUSES = [0, 0, 0.000001, 60, 60.000001, 299, 300, 2700, 2700.000001, 7200]
_TONNES = ["100", "100", "100", "100", "50", "99.5", "0", "-7", "999999.99"]
_UNIT_IDS = range(-64, 0)


class _EdgeCaseMine:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, values: Sequence):
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def spell(self, names: Sequence[str]) -> str | None:
        name = self.random.choice(names)
        variants = [
            name.upper(),
            f"{name}  ",
            f" {name}",
            f"{name}~n",
            f"{name} ~N~2",
            name[1:],
        ]
        return self.pick([name] * 12 + variants)

    def entries(self, **pools: Sequence) -> list | None:
        count = self.random.choice([0, 2, 3, 4])
        entries = [
            {name: self.pick(pools[name]) for name in pools} for _ in range(count)
        ]
        return self.pick([[self.pick([entry]) for entry in entries]])

    def feed(self) -> dict:
        recorded_at = _START + timedelta(seconds=sum(self.random.choices(_PAUSES, k=3)))
        return {
            "dump_id": self.pick([0] * 10 + list(range(-200, 0))),
            "recorded_at": self.pick([recorded_at] * 20 + [datetime(1969, 7, 1, 0, 7)]),
            "source_site": self.pick(
                ["Cinder Crag"] * 3 + ["CINDER CRAG ", "cinder crag 2", ""]
            ),
            "source_name": self.spell(
                _BLOCKS + _PLACES + _PLACES[:2] * 8 + _CONVERTED + ["x1"]
            ),
            "dest_name": self.spell(_PLACES + _PLACES[:2] * 8 + ["x0", "x2"]),
            "haul_name": self.pick(_MACHINES),
            "haul_ext_id": self.pick([1, 1, 1, 2, 3, -1]),
            "load_name": self.pick(_MACHINES),
            "load_ext_id": self.pick([1, 2, 4]),
            "is_active": self.pick([1] * 8 + [0, 2]),
            "shot": self.pick(_SHOTS),
            "tonnes": self.pick([*map(Decimal, _TONNES)]),
            "remark": self.pick([None, None, "", 'said "stop"\nthen left']),
        }

    def movement(self, movement_id: int) -> dict:
        return {
            "movement_id": movement_id,
            **self.feed(),
            "is_required": self.pick([1] * 8 + [0, 2]),
            "scenario_code": self.pick([None, 6, 9]),
            "source_key": self.pick([None, ""]),
            "source_unit_id": self.pick(_UNIT_IDS),
            "shift_id": self.pick([None, 7]),
            "shift_name": self.pick([None, "Night", "night"]),
            "spotted_name": self.pick(_BLOCKS + _CONVERTED),
            "is_valid_reclaim": 1,
        }

    def deliveries(self, movements: list[dict]) -> list[dict]:
        rows = []
        for number in range(400):
            base_movement = self.random.choice(movements[:60] + movements[:1] * 30)
            overrides = [
                {},
                {},
                self.feed(),
                {"shot": " " * 51},
                {"movement_id": self.pick([1, 2])},
            ]
            landed_at = _START + timedelta(hours=self.random.randrange(30))
            delivery_metadata = {"delivery_id": -number, "landed_at": landed_at}
            rows += [
                base_movement | self.random.choice(overrides) | delivery_metadata
            ] * self.random.choice([1, 1, 3])
        self.random.shuffle(rows)
        return rows

    def locations(self) -> dict[str, list]:
        pick = self.pick
        units = [(-1, "op", 1, None), (-2, "pit", 2, -1), (-3, "bench", 3, -2)]
        units.append((-4, None, None, -4))
        for name in (_BLOCKS + _PLACES) * 2:
            types, parent_ids = (
                ([4], [-3, -3, -4]) if name in _BLOCKS else (_TYPES, range(-70, -50))
            )
            units.append((-len(units) - 1, pick([name]), pick(types), pick(parent_ids)))
        creation_times = [datetime(2024, 1, 1), datetime(2024, 3, 1)]
        old_names = [f"x{number}" for number in range(12)]
        labels = ["HG", "lg ", "WS", "MW", "TS", "waste2", "??"]
        return {
            "units": [(*unit, pick(creation_times)) for unit in units],
            "aliases": [
                (
                    self.spell(old_names + _PLACES[9:]),
                    self.spell(old_names + _PLACES[5:11]),
                )
                for _ in range(40)
            ],
            "unit_attrs": [
                (pick(_UNIT_IDS), pick(["designated CATEGORY "]), pick(labels))
                for _ in range(120)
            ],
        }

    def machine(self, equip_id: int) -> tuple:
        comments = self.entries(comment_code=[1, 1, 2], comment_text=_EXTERNAL_IDS)
        attrs = self.entries(attr_code=[1, 2], label=["ex ", "WL", "?"])
        return equip_id, self.pick(_MACHINES), self.pick([1, 2]), comments, attrs

    def zone_plan(self) -> dict[str, list]:
        pick, bounds = self.pick, [*map(Decimal, _BOUNDS)]
        labels = ["ORE ZONE", "Cap Rock", "?", "?", "?"]
        return {
            "line_items": [
                (-n, pick([19]), pick([-1, -4]), pick([1, -1, 0])) for n in range(35)
            ],
            "item_measures": [
                (-n, pick([-2, -4]), pick(range(-36, 0)), pick([35, 36]), pick(bounds))
                for n in range(120)
            ],
            "measure_attrs": [
                (pick(range(-120, 0)), pick([7, 7, 3]), pick(range(40)), pick(labels))
                for _ in range(200)
            ],
        }


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate edge-case rows to append to each input table, keyed by table name."""
    mine = _EdgeCaseMine(seed)
    movements = [mine.movement(-number) for number in range(1500)]
    movements[1] |= {"movement_id": 2**63 - 1, "recorded_at": datetime(9999, 12, 30)}
    movements[2] |= {"movement_id": -(2**63), "recorded_at": datetime(1582, 10, 10)}
    movements[3] |= {
        "is_required": 1,
        "source_name": "see note: " + "ramp closed, " * 80,
    }
    return {
        "movements": movements,
        "raw_movements": mine.deliveries(movements),
        "equipment": [mine.machine(-number) for number in range(30)],
        **mine.locations(),
        **mine.zone_plan(),
        "spotting_matrix": [
            ("cc", "é", "$1\\", "HG"),
            ("CC", ".*", "", "waste2"),
            ("CC", " ", "x", "MW"),
        ],
        "vocab": [
            (-1, 1, "Source Category", "waste2", "Fine ore"),
            (-2, None, None, None, None),
        ],
        "shift_calendar": [
            (datetime(2024, 3, 9, 17), datetime(2024, 3, 10, 1, 5), None, None, None),
            (
                datetime(2024, 3, 9, 17, 30),
                datetime(2024, 3, 10, 2, 30),
                8,
                _START.date(),
                None,
            ),
            (
                datetime(2024, 3, 10, 3),
                datetime(2024, 3, 10, 2),
                9,
                _START.date(),
                "Reversed",
            ),
        ],
    }
