"""Small synthetic input tables covering as many edge cases as their schemas allow."""

import random
from datetime import date, datetime, timedelta

from tests.brute_force import clique, mixed_graph
from tests.helpers import LONG_MAX, LONG_MIN, append_to_table

# Covers New York's DST transition (02:00 to 03:00) on the second day and a week boundary on the third.
START_TIME = datetime(2025, 3, 8)
ITEMS = [
    LONG_MIN,
    -8190,
    -1,
    0,
    1,
    2,
    3,
    8192,
    16383,
    10**9,
    10**9 + 1,
    2**53,
    2**53 + 1,
    LONG_MAX,
]
# Intentionally malformed synthetic values.
INVALID_INTEGERS = [
    *("", " \t", "+", "--1", "1.0", "1e3", "1_0", "0x1", "1 2"),
    *(
        "\N{ARABIC-INDIC DIGIT FOUR}",
        "\xa01",
        "1\x85",
        "1\N{LINE SEPARATOR}",
        "1\x0b",
        "\N{BOM}1",
        "1\x00",
    ),
    *(str(LONG_MAX + 1), str(LONG_MIN - 1), "9" * 5000),
]
EDGE_CASE_NAMES = [
    *("plain", "Plain", "plain ", ""),
    *(
        "a/b=c%20+",
        "_hidden",
        "..",
        "007",
        "[x]*{y}",
        "d\xe4ta",
        "__HIVE_DEFAULT_PARTITION__",
    ),
]


def write_edge_case_tables(data_dir):
    """Write each table as a directory containing two files."""
    source = random.Random(7)
    generators = [
        _generate_social_graph,
        _generate_web_graph,
        _generate_edge_lines,
        _generate_stream_lines,
        _generate_stream_items,
        _generate_item_lookups,
        _generate_purchases,
    ]
    for name, rows in (
        table for generate in generators for table in generate(source).items()
    ):
        source.shuffle(rows)
        append_to_table(data_dir, name, rows[::2])
        append_to_table(data_dir, name, rows[1::2])


def _maybe_null(source, value):
    return None if source.random() < 0.05 else value


def _random_timestamp(source):
    return START_TIME + timedelta(minutes=source.randrange(3 * 24 * 60))


def _format_integer_randomly(source, number):
    return source.choice(["{}", " {}\t", "{:+}", "{:030}"]).format(number)


def _generate_social_graph(source):
    user_ids = [None, LONG_MIN, LONG_MAX, 1000, 5000, *range(-8, 40)]
    arrivals = [
        (
            *source.choices(user_ids, k=2),
            _maybe_null(source, _random_timestamp(source)),
            _random_timestamp(source),
        )
        for _ in range(400)
    ]
    return {
        "social_edges": mixed_graph(7),
        "edge_arrivals": [*arrivals, (1, 1, None, START_TIME + timedelta(days=9))],
        "circle_members": [
            (source.randrange(-1, 3), source.choice(user_ids)) for _ in range(200)
        ]
        + [(9, None)],
        "friend_suggestions": [
            (n, *source.choices(user_ids, k=2), source.choice([True, False, None]))
            for n in range(-20, 200)
        ],
    }


def _generate_web_graph(source):
    crawl_dates = [date(2025, 1, 6), date(2025, 2, 3), date(2025, 4, 7)]
    links = [
        (day, source.randrange(-3, 12), _maybe_null(source, source.randrange(-3, 12)))
        for day in crawl_dates * 70
    ]
    return {
        "web_links": [*links, (date(2025, 3, 3), 1, None), (date(2025, 3, 3), 2, 2)],
        "host_labels": [
            (host, source.choice([True, False, None])) for host in range(-5, 10)
        ],
    }


def _generate_edge_lines(source):
    vertices = [LONG_MIN, LONG_MAX, 1, 8192, 16383, *range(-5, 0)]
    lines_by_dataset = {
        name: [
            ",".join(_format_integer_randomly(source, vertex) for vertex in edge)
            for edge in source.choices(clique(vertices), k=60)
        ]
        for name in EDGE_CASE_NAMES
    }
    lines_by_dataset["damaged"] = [
        "1,2",
        "",
        "\t",
        "7",
        "1,2,3",
        *(f"{text},2" for text in INVALID_INTEGERS),
        "1,2\x85",
    ]
    lines_by_dataset["marked"] = ["\N{BOM}1,2"]
    lines_by_dataset["loops"] = ["5,5"]
    rows = [
        (name, EDGE_CASE_NAMES[n % 4], n + 1, line)
        for name, lines in lines_by_dataset.items()
        for n, line in enumerate(lines)
    ]
    return {"edge_lines": rows}


def _generate_stream_lines(source):
    texts = [
        _format_integer_randomly(source, source.choice(ITEMS + list(range(30))))
        for _ in range(400)
    ] + INVALID_INTEGERS
    lines = [
        (source.choice([1, 2]), source.choice([-2, 0, 1, 5, 6, 7, 2**40]), text)
        for text in texts
    ]
    lines += [(3, batch_no, "0") for batch_no in range(6)] + [
        (4, 2**41, "5"),
        (1, 2**41, "x"),
    ]
    return {"stream_lines": [(n, *line) for n, line in enumerate(lines)]}


def _generate_stream_items(source):
    def create_message(item, emitted_at, feed=None):
        delay = timedelta(minutes=source.choice([-5, 0, 1, 30, 3000]))
        nullable_fields = (
            _maybe_null(source, value)
            for value in (source.randrange(4), item, emitted_at)
        )
        return (
            source.randrange(300),
            feed or source.choice(EDGE_CASE_NAMES[:4]),
            *nullable_fields,
            emitted_at + delay,
        )

    rows = [
        create_message(
            source.choice(ITEMS + list(range(100, 200))), _random_timestamp(source)
        )
        for _ in range(900)
    ]
    rows += [
        create_message(42, START_TIME + timedelta(hours=26, minutes=n), "plain")
        for n in range(40)
    ]
    lateness_cutoff = START_TIME + timedelta(minutes=70)
    rows += [
        (1, "edge", 9, 5, START_TIME, lateness_cutoff),
        (2, "edge", 9, 5, START_TIME, lateness_cutoff + timedelta(microseconds=1)),
    ]
    rows += [
        (3, "silent", 8, None, START_TIME, START_TIME),
        (4, "old", 7, -7, datetime(1969, 12, 31, 23, 30), START_TIME),
    ]
    return {"stream_items": rows + rows[:50]}


def _generate_item_lookups(source):
    values = [None, 42, 150, 77777, *ITEMS]
    return {
        "item_probes": list(enumerate(values * 2)),
        "item_ranges": [(n, *source.choices(values, k=2)) for n in range(120)]
        + [(-1, LONG_MIN, LONG_MAX)],
    }


def _generate_purchases(source):
    return {
        "lineitem": [
            (source.randrange(40), _maybe_null(source, source.randrange(-5, 30)))
            for _ in range(200)
        ]
    }
