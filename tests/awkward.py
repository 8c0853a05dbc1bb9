"""Small edge-case tables covering nulls, duplicates, hot keys, extreme IDs, ties and DST transitions.

All names, labels and deliberately malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import make_line_rows

HOT_KEY = 7
PERSON_IDS = [*range(-3, 40), -(2**63), 2**63 - 1]
NAMES = [
    "Ann",
    "Ann",
    "",
    " Bo ",
    'Cy "the" \\',
    "Di, Jr.",
    "two\nlines",
    "Éva",
    "\U0001f600",
    "～",
]
NATIONALITIES = ["United States", "united states", "United States ", "Peru", "PÉRU", ""]
HOBBIES = [
    "Chess",
    " chess ",
    "CHESS",
    "Golf",
    "",
    "  ",
    "\tGolf",
    "Crêpe",
    "\U0001f3b2",
    "～",
]
ACCESS_TYPES = ["view", "View", " view ", "comment", "", " "]
BASE_TIMESTAMPS = [
    datetime(2024, 2, 17),
    datetime(2024, 3, 10, 2),
    datetime(2023, 11, 5, 1),
    datetime(2023, 12, 31, 23, 30),
    datetime(1969, 12, 31, 23, 30),
]
OFFSETS = [
    timedelta(seconds=seconds) for seconds in (-1, 0, 0, 1800, 3600, 5401, 86400)
]

INTEGER_STRINGS = [
    "",
    " ",
    " 12 ",
    "+007",
    "-0",
    "1.0",
    "1e3",
    "\t5",
    "４２",
    "-",
    "2147483648",
]
INTEGER_STRINGS += [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0" * 30 + "9",
]
DATE_STRINGS = [
    "2024-04-01",
    " 2024-02-29 ",
    "2023-02-29",
    "2024-4-2",
    "20240402",
    "0000-01-01",
    "1500-03-01",
    "",
]
TIMESTAMP_STRINGS = [
    "2024-04-01 10:00:00",
    " 2024-03-10 02:30:00 ",
    "2024-04-02 23:59:59",
    "2024-04-01T10:00:00",
    "",
]
TIMESTAMP_STRINGS += [
    "2024-04-01 24:00:00",
    "2024-04-01 10:00:60",
    "2024-04-31 10:00:00",
    "2024-04-01 10:00:00.5",
]
DECIMAL_STRINGS = [
    "1.5",
    " -2.5 ",
    "+.5",
    "7.",
    "2E2",
    "1e-2",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1 2",
    "",
    ".",
]


def start_centroids() -> list[tuple]:
    rng = random.Random(1)
    centroid_sets = {
        "main": [(0, 0), (10, 0), (10, 0), (9, 40), (-30, -30), (9000, 9000)]
    }
    for name, size in [
        ("k40", 40),
        ("k1000", 200),
        ("trial_a", 2),
        ("trial_c", 4),
        ("trials", 1),
    ]:
        centroid_sets[name] = [
            (rng.randrange(-40, 60), rng.randrange(-40, 60)) for _ in range(size)
        ]
    centroid_sets["trial_b"] = centroid_sets["trial_a"]
    return [
        (name, i, *point)
        for name, points in centroid_sets.items()
        for i, point in enumerate(points)
    ][::-1]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(2)

    def random_person_id():
        return HOT_KEY if rng.random() < 1 / 3 else rng.choice(PERSON_IDS)

    def one_of(values):
        return lambda: rng.choice(values)

    def make_rows(count, *generators):
        rows = [
            tuple(
                None if rng.random() < 0.08 else generate() for generate in generators
            )
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 5) + [(None,) * len(generators)] * 2

    def with_edge_cases(generate, edge_cases):
        return lambda: rng.choice(edge_cases) if rng.random() < 0.2 else str(generate())

    def make_csv_lines(*generators):
        def make_line():
            num_fields = rng.choice(
                [0, 1, len(generators) - 1, len(generators) + 2]
                + [len(generators)] * 16
            )
            return ",".join(
                [*(generate() for generate in generators), "extra", ""][:num_fields]
            )

        paths = ["a/2.csv", "b/2.csv", "b/10.csv", "é=1.csv"]
        return make_line_rows(
            {
                **{path: [make_line() for _ in range(60)] for path in paths},
                "a/header.csv": ["header"],
            }
        )

    raw_coordinate = with_edge_cases(one_of(range(-40, 60)), DECIMAL_STRINGS)
    raw_id = with_edge_cases(random_person_id, INTEGER_STRINGS)
    line_formats = [
        "{},{}",
        "{},{}\t{},{}",
        "{}, {}\t, Old centroid: {}, {}",
        "{},{}\t{}",
        "{},{},{}",
        "",
        "{},{}\t",
    ]
    centroid_files = {
        f"run{i}.txt": [
            rng.choice(line_formats).format(*(raw_coordinate() for _ in range(4)))
            for _ in range(i)
        ]
        for i in range(20)
    }
    centroid_files["settled.txt"] = ["0,0\t18,24", "5, 5\t, Old centroid:5,5"]
    centroid_files["current/centroids.txt"] = [
        "x,y",
        "0,0\t1,1",
        "",
        "30,30,extra",
        " -20 , 20\tjunk",
        "\t4,4",
    ]
    dates = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 17),
        date(2024, 3, 10),
        date(1969, 1, 1),
    ]
    timestamps = [base + offset for base in BASE_TIMESTAMPS for offset in OFFSETS]
    grid_coordinate = one_of(range(-40, 60, 5))
    return {
        "profiles": make_rows(
            45,
            random_person_id,
            *map(one_of, (NAMES, NATIONALITIES, [1, 51, 0, -1], HOBBIES)),
        ),
        "friends": make_rows(
            160,
            one_of(range(120)),
            random_person_id,
            random_person_id,
            one_of(dates),
            one_of(ACCESS_TYPES),
        ),
        "access_logs": make_rows(
            500,
            one_of(range(300)),
            random_person_id,
            random_person_id,
            one_of(ACCESS_TYPES),
            one_of(timestamps),
        ),
        "points": make_rows(300, grid_coordinate, grid_coordinate)
        + [(5, 0)] * 150
        + [(200_000, -200_000), (-900, 0)],
        "profile_lines": make_csv_lines(
            raw_id, one_of(NAMES[:6]), one_of(NATIONALITIES), raw_id, one_of(HOBBIES)
        ),
        "friend_lines": make_csv_lines(
            raw_id, raw_id, raw_id, one_of(DATE_STRINGS), one_of(ACCESS_TYPES)
        ),
        "access_lines": make_csv_lines(
            with_edge_cases(one_of(range(250, 350)), INTEGER_STRINGS),
            raw_id,
            raw_id,
            one_of(ACCESS_TYPES),
            one_of(TIMESTAMP_STRINGS),
        ),
        "point_lines": make_csv_lines(raw_coordinate, raw_coordinate),
        "centroid_lines": make_line_rows(centroid_files)[::-1],
        "start_centroids": start_centroids(),
        "nationalities": [
            ("Peru", 51),
            (" peru", 51),
            ("UNITED STATES", None),
            ("United States", 1),
            (None, 0),
        ],
        "hobbies": [("chess",), (" Chess",), (None,), ("CRÊPE",)],
    }
