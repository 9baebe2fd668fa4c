"""Small input tables covering edge cases. All data, including the corrupt text, is synthetic.

The data is skewed: one manager, building, location, creation time and feed key each account for
about a third of the rows in their table.
"""

import json
import random
from datetime import datetime, timedelta

from leasecast.schema import LABELLED_LISTING_TYPES

_rng = random.Random(5)

# Falls in the daylight saving time gap (02:00 to 03:00) of the test session's time zone.
START_TIME = datetime(2024, 3, 10, 2, 30)

EDGE_CASE_VALUES = {
    "listing_id": [7, 7, -1, 0, 2**53 + 1],
    "manager_id": ["", " m1", "M1", "desk, (north)", "é", "line\nbreak"],
    "building_id": ["", "(lot 9,rear)", "B1", "only once"],
    "created": [
        "",
        "2024-02-30 25:61:61",
        "2024-03-10 02:30:00",
        "2024-01-15T08:00:00",
        "2024-01-15 08:00:00\n",
        "2024-1-5 8:00:00",
        "２０２４-01-15 08:00:00",
        "2023-12-31 00:00:00",
    ],
    "bathrooms": [0.0, 1.5, 25.0, -1.0, -4.0],
    "bedrooms": [0.0, 0.5, 99.0, -2.0],
    "price": [0.0, -5.0, 4.5e6, 2399.99],
    "latitude": [0.0, 40.55, 40.95, -73.9],
    "longitude": [0.0, -74.05, -73.75, 40.7],
    "display_address": [""],
    "street_address": ['"quoted" \\ street'],
    "features": [
        [],
        [None],
        ["", "-", None],
        ["Old-Build", "oldbuild", "old build", " lift", "LIFT"],
        ["CAFÉ", "roof–top", "😀", "～"],
        [f"extra {n}" for n in range(30)],
    ],
    "photos": [[], [None, "a", "a"]],
    "description": [
        "",
        "...",
        " \t\n\x0b\x0c\r",
        " a b.",
        "it's 2-bed, It is",
        "<br />Hi a_b$c",
        "café—bar no\N{NO-BREAK SPACE}break 😀",
        "very long " * 5000 + "end",
    ],
    "interest_level": ["HIGH", "Low", " low", "", "hgih"],
}


def _skewed_choice(hot_value, *other_values):
    return hot_value if _rng.random() < 1 / 3 else _rng.choice(other_values)


def make_listing(**overrides) -> dict:
    """Build a typical complete listing with the given field overrides."""
    random_location = (_rng.uniform(-74.04, -73.76), _rng.uniform(40.56, 40.94))
    longitude, latitude = _skewed_choice((-73.9, 40.7), random_location)
    random_time = START_TIME + timedelta(hours=_rng.randrange(-2000, 2000))
    return {
        "listing_id": _rng.randrange(10**7, 2 * 10**7),
        "manager_id": _skewed_choice("m1", *(f"m{n}" for n in range(2, 30))),
        "building_id": _skewed_choice("0", *(f"b{n}" for n in range(1, 40))),
        "created": _skewed_choice("2024-02-01 12:00:00", str(random_time)),
        "bathrooms": _rng.choice([1.0, 2.0, 3.0]),
        "bedrooms": 1.0,
        "price": _skewed_choice(3000.0, float(_rng.randrange(1000, 6000))),
        "latitude": latitude,
        "longitude": longitude,
        "display_address": "Elm Row",
        "street_address": "5 Elm Row",
        "features": _rng.choices(["Lift", "Gym", "Old-Build", "Roof-Top"], k=3),
        "photos": ["a.jpg"] * _rng.randrange(4),
        "description": " ".join(
            _rng.choices(["Sunny", "sunny", "flat,", "near", "park."], k=6)
        ),
        "interest_level": _rng.choice(["low", "low", "medium", "high"]),
        **overrides,
    }


def _listings(num_typical: int) -> list[dict]:
    rows = [
        make_listing(**{name: v})
        for name, values in EDGE_CASE_VALUES.items()
        for v in [*values, None]
    ]
    rows += [make_listing() for _ in range(num_typical)] + [
        dict.fromkeys(LABELLED_LISTING_TYPES)
    ]
    rows += [rows[-2]] * 3
    return [{"row_id": str(n), **row} for n, row in enumerate(rows)]


def _with_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: n, **row} for n, row in enumerate(rows, 1)]


MALFORMED_BODIES = [
    "",
    "null",
    "[]",
    '[{"0": 1}]',
    '{"0": 1, "1":',
    '{"0": 1} and more',
    '{"0": 1}{"1": 2}',
    '{"0": 1}, {"1": 2}',
    '{"0": 1}] tail',
    "{'0': 1}",
    '{"0": 01}',
    "<html>Upload timed out</html>",
]


def _make_column_files() -> list[dict]:
    files = []
    for dataset in ("train", "test"):
        rows = _listings(30)
        for name in LABELLED_LISTING_TYPES:
            if dataset == "train" or name != "interest_level":
                sampled_rows = [row for row in rows if _rng.random() > 0.02]
                for shard, indent in (
                    (sampled_rows[::2], None),
                    (sampled_rows[1::2], 1),
                ):
                    body = json.dumps(
                        {row["row_id"]: row[name] for row in shard}, indent=indent
                    )
                    files.append((dataset, name, body))
        files.append(files[-1])
        files += [(dataset, "price", body) for body in MALFORMED_BODIES]
        files += [
            (dataset, "price", "{}"),
            (
                dataset,
                "price",
                ' {"80": 1, "80": 2.5e3, "81": 1, "81": null, "82": "3", "": 1}\n',
            ),
            (dataset, "bedrooms", '{"83": true, "84": [1], "85": {"a": 1}, " 86": 1}'),
            (
                dataset,
                "listing_id",
                '{"86": 7.0, "87": 7.5, "88": 9223372036854775808, "89": 1e3}',
            ),
            (
                dataset,
                "building_id",
                r'{"90": 0, "91": "\u00e9\/\"", "9\u0032": "escaped"}',
            ),
            (
                dataset,
                "manager_id",
                r'{"93": {"a": 1, "a": 2}, "94": "3", "95": 3, "96": "a\" b"}',
            ),
            (
                dataset,
                "photos",
                '{"97": {"a": 1, "a": 2}, "98": ["a", null], "99": null}',
            ),
            (
                dataset,
                "features",
                '{"100": ["a", 1], "101": [["a"]], "102": "Gym", "103": [null]}',
            ),
            (dataset, "street_address", '{"nothing but an address": "5 Elm Row"}'),
        ]
    columns = ("dataset", "column_name", "body")
    return _with_sequential_ids(
        "file_id", [dict(zip(columns, file), arrived_at=START_TIME) for file in files]
    )


def _make_feed(rows: list[dict], id_column: str, time_column: str) -> list[dict]:
    """Build a feed of late, out-of-order and duplicate events over few keys and timestamps."""
    feed = []
    for row in _with_sequential_ids(id_column, rows):
        event_time = START_TIME + timedelta(
            days=_rng.randrange(-3, 9), hours=_rng.choice([0, 21.5])
        )
        row_id = _skewed_choice("100", str(_rng.randrange(130)))
        arrived_at = event_time + timedelta(days=_rng.choice([0, 0, 1, 400]))
        feed.append(
            {**row, "row_id": row_id, time_column: event_time, "arrived_at": arrived_at}
        )
    feed += _rng.sample(feed, 20) + [feed[-5]] * 60
    return _rng.sample(feed, len(feed))


INVALID_LINES = [
    "3.0 1:1",
    "0.5 1:1",
    "1:1 2:2",
    "1 0:1",
    "1 36:1",
    "1 2:1 1:1",
    "1 2:1 2:1",
    "1 1:NaN",
    "1 1:Infinity",
    "1 1:1e999",
    "1 1:-1e999",
    "1 1:1d",
    "1 1:0x1p3",
    "1 35:",
    "1 1:1:1",
    "1\t1:1",
    "1 1:1\n",
    "1,2",
    "1 99999999999999999999:1",
]
SKIPPED_LINES = ["", "   ", "# export resumed", "  #1 1:1"]


def _make_example_lines() -> list[dict]:
    def make_line() -> str:
        indexes = sorted(_rng.sample(range(1, 36), 20))
        pairs = (
            f"{i}:{_rng.choice([1.0, 1.0, 1.5, 2.0, 12.0, -1.0, 3e3])}" for i in indexes
        )
        return " ".join([_rng.choice(["0.0", "0.0", "1.0", "2.0"]), *pairs])

    edge_cases = [
        "2",
        "  1.00  1:.5   02:5. 35:+1.02E7 ",
        "-0 1:-0.0 6:1e-3",
        "+2e0 3:0",
    ]
    lines = (
        [make_line() for _ in range(60)]
        + [make_line()] * 40
        + edge_cases
        + INVALID_LINES
        + SKIPPED_LINES
    )
    rows = [
        {"dataset": name, "line_text": text}
        for text in lines
        for name in ("train", "test")
    ]
    return _with_sequential_ids("line_id", rows)


INVALID_LOOKUP_LINES = [
    "",
    "(m1",
    "(m1,)",
    "(m1,NaN)",
    "(m1,1e999)",
    " (m1,1)",
    "(m1, 1)",
    "(m1,1)\n",
]


def _make_lookup_lines() -> list[dict]:
    managers = ["m1", "m2", "m2", "m3", "", "desk, (north)", "gone"]
    lines = [("manager_score", f"({key},{_rng.random()})") for key in [*managers, "m4"]]
    lines += [
        ("manager_code", f"({key},{_rng.randrange(12)})") for key in [*managers, "m5"]
    ]
    lines += [("building_score", f"({key},5e-1)") for key in ("0", "", "(lot 9,rear)")]
    lines += [("building_score", "(b1,2)")]
    lines += [("manager_score", line) for line in INVALID_LOOKUP_LINES]
    lines += [
        ("manager_code", line) for line in ("(m1,1.0)", "(m1,1e0)", "(m1,2147483648)")
    ]
    return _with_sequential_ids(
        "line_id", [{"lookup_name": name, "line_text": text} for name, text in lines]
    )


def make_random_forest(trees: int, depth: int) -> list[dict]:
    """Build shuffled nodes of unbalanced or single-leaf trees with numeric and categorical splits."""
    nodes = []
    pending = [(tree_no, 1) for tree_no in range(trees)]
    while pending:
        tree_no, node_no = pending.pop(_rng.randrange(len(pending)))
        is_leaf = node_no >= 2 ** depth or _rng.random() < 0.15
        is_categorical = not is_leaf and _rng.random() < 0.4
        nodes.append(
            {
                "tree_no": tree_no,
                "node_no": node_no,
                "is_leaf": is_leaf,
                "slot": -1 if is_leaf else _rng.randrange(35),
                "threshold": _rng.choice([0.0, 0.75, 1.0, 2.0, 3000.0]),
                "categories": (
                    _rng.sample([0.0, 1.0, 2.0, 12.0], 2) if is_categorical else []
                ),
                "prediction": float(_rng.randrange(3)),
            }
        )
        if not is_leaf:
            pending += [(tree_no, 2 * node_no), (tree_no, 2 * node_no + 1)]
    return nodes


_TAGS = [
    "lift",
    "oldbuild",
    "",
    "café",
    "Gym",
    "it's",
    *(f"extra {n}" for n in range(14)),
]

# Centers 0 and 19 are identical, to exercise tie-breaking on distance.
_CENTERS = [
    (-74.02 + 0.06 * (n % 19 % 5), 40.6 + 0.1 * (n % 19 // 5)) for n in range(20)
]

SAVED_MODEL = {
    "saved_tags": [{"tag_no": n, "tag": tag} for n, tag in enumerate(_TAGS)][::-1],
    "saved_centers": [
        {"center_no": n, "longitude": x, "latitude": y}
        for n, (x, y) in enumerate(_CENTERS)
    ][::-1],
    "saved_forest": make_random_forest(trees=12, depth=5),
}

_INTEREST_LEVELS = ["low", "medium", "high", "HIGH", None]

TABLES = {
    "train_listings": _listings(120),
    "test_listings": _listings(40),
    "column_files": _make_column_files(),
    "listing_updates": _make_feed(_listings(40), "update_id", "updated_at"),
    "label_events": _make_feed(
        [{"interest_level": _rng.choice(_INTEREST_LEVELS)} for _ in range(160)],
        "event_id",
        "labelled_at",
    ),
    "example_lines": _make_example_lines(),
    "saved_lookups": _make_lookup_lines(),
    **SAVED_MODEL,
}
