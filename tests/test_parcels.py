"""Tests for triangle enumeration when the adjacency lists exceed the broadcast limit."""

import datetime
import random

import pytest

from tests import brute_force
from tests.brute_force import clique
from tests.helpers import LONG_MAX, LONG_MIN, create_df, settings
from trisketch.operators.graph.triangles import list_triangles, orient_edges
from trisketch.session import BROADCAST_ROWS_KEY

NO_BROADCAST_CONF = {
    BROADCAST_ROWS_KEY: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
WIDE_IDS = [
    LONG_MIN,
    LONG_MIN + 1,
    LONG_MAX - 1,
    LONG_MAX,
    *range(2**53, 2**53 + 60),
    *range(-40, 40),
]
WIDE_ID_EDGES = random.Random(1).sample(clique(WIDE_IDS), 4500)


@pytest.mark.parametrize(
    ("key_type", "keys", "id_type"),
    [
        ("BIGINT", [2**53, 2**53 + 1, None], "BIGINT"),
        ("DATE", [datetime.date(1, 1, 1), datetime.date(2025, 3, 3), None], "INT"),
        ("STRING", ["", "é", None], "BIGINT"),
        ("ARRAY<INT>", [[], [1]], "BIGINT"),
        ("INT", [1, 2], "STRING"),
    ],
)
def test_keyed_triangles_match_broadcast_result_for_any_key_and_id_type(
    spark, key_type, keys, id_type
):
    rows = [
        (key, *edge)
        for n, key in enumerate(keys)
        for edge in random.Random(n).sample(clique(range(25)), 150)
    ]
    edges_df = create_df(spark, rows, f"block {key_type}, src BIGINT, dst BIGINT")
    edges_df = edges_df.withColumns(
        {col_name: edges_df[col_name].cast(id_type) for col_name in ("src", "dst")}
    )
    expected = sorted(
        map(
            repr,
            list_triangles(edges_df, ["block"])
            .selectExpr("to_json(struct(*))")
            .collect(),
        )
    )
    with settings(spark, {BROADCAST_ROWS_KEY: "50"}):
        actual = (
            list_triangles(edges_df, ["block"])
            .selectExpr("to_json(struct(*))")
            .collect()
        )
    assert expected and sorted(map(repr, actual)) == expected
