import random
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, create_df, collect_sorted
from tests.llm.corpus import assert_columns_preserved, add_conflicting_columns
from trisketch.llm.mixing import (
    mix_sources,
    plan_repetitions,
    assign_cyclic_weights,
    water_fill,
)

DOCS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def collect_targets(spark, sources, total):
    targets_df = water_fill(
        create_df(spark, sources, "name STRING, weight DOUBLE, capacity DOUBLE"), total
    )
    return {row.name: row.target for row in targets_df.collect()}


def test_water_fill_redistributes_excess_until_within_capacity(spark):
    sources = [("a", 6.0, 10.0), ("b", 2.0, 30.0), ("c", 1.0, 500.0), ("d", 1.0, 500.0)]
    sources += [("e", 0.0, 9.0), ("f", 1.0, 0.0)]
    assert collect_targets(spark, sources, 110) == pytest.approx(
        {"a": 10, "b": 30, "c": 35, "d": 35, "e": 0, "f": 0}
    )
    assert collect_targets(spark, sources, 9999) == pytest.approx(
        {"a": 10, "b": 30, "c": 500, "d": 500, "e": 0, "f": 0}
    )


def reference_targets(weights, capacities, total):
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        allocations = {
            name: (total - sum(capped.values()))
            * weight
            / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        over_capacity = {
            name: capacities[name]
            for name in allocations
            if allocations[name] > capacities[name]
        }
        if not over_capacity:
            return capped | allocations
        capped |= over_capacity


def test_targets_and_copies_match_brute_force(spark):
    rng = random.Random(2)
    weights = {f"source {n}": rng.uniform(0.1, 9) for n in range(25)}
    rows = [
        (n, rng.choices(list(weights), range(1, 26))[0], "w " * rng.randint(1, 50))
        for n in range(1500)
    ]
    docs_df = create_df(spark, rows, DOCS_SCHEMA)
    source_sizes = Counter()
    for _, source, text in rows:
        source_sizes[source] += len(text.split())
    targets = reference_targets(
        weights,
        {name: 2 * source_sizes[name] for name in weights},
        1.5 * source_sizes.total(),
    )
    sampling_keys = dict(
        docs_df.selectExpr(
            "doc_id", "shiftrightunsigned(xxhash64(0, doc_id), 11)"
        ).collect()
    )
    remaining_words = {
        name: targets[name] % size for name, size in source_sizes.items()
    }
    expected = []
    for doc_id, source, text in sorted(rows, key=lambda row: sampling_keys[row[0]]):
        copies = int(targets[source] // source_sizes[source]) + (
            len(text.split()) / 2 < remaining_words[source]
        )
        remaining_words[source] -= len(text.split())
        expected.append((doc_id, source_sizes[source], float(targets[source]), copies))
    plan_df = plan_repetitions(
        docs_df, create_df(spark, weights.items(), WEIGHTS_SCHEMA), epochs=1.5
    )
    assert_rows_equal(
        plan_df.select("doc_id", "source_size", "target", "copies"), expected
    )


def test_handles_empty_input(spark):
    docs_df = create_df(spark, [], DOCS_SCHEMA)
    assert (
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).collect() == []
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_df(
        spark,
        [(0, source, "") for source in (None, "é", "a", "Z", "a", "😀", "\uffee")],
        DOCS_SCHEMA,
    )
    weights = dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {"Z": 5, "a": 2, "é": 1, "\uffee": 5, "😀": 2, None: 1}


def test_each_source_is_within_half_a_document_of_target(spark, both_paths):
    rng = random.Random(1)
    sources = rng.choices(["hot", "tiny", "thin", None], [20, 1, 10, 8], k=600)
    doc_sizes = [rng.randint(0, 40) for _ in sources]
    docs_df = create_df(
        spark,
        [(i, source, "w\t" * doc_sizes[i]) for i, source in enumerate(sources)],
        DOCS_SCHEMA,
    )
    weights_df = create_df(
        spark, [("hot", 5.0), ("tiny", 5.0), ("thin", 1.0), (None, 2.0)], WEIGHTS_SCHEMA
    )
    plan_rows = plan_repetitions(docs_df, weights_df, epochs=1.2, seed=3).collect()
    sampled_words = Counter()
    for row in plan_rows:
        sampled_words[row.source, row.source_size, row.target] += (
            row.copies * doc_sizes[row.doc_id]
        )
        assert (
            0 <= row.copies <= 2 and abs(row.copies - row.target / row.source_size) < 1
        )
    assert sum(target for _, _, target in sampled_words) == pytest.approx(
        1.2 * sum(doc_sizes)
    )
    assert all(
        abs(word_count - target) <= 20
        for (_, _, target), word_count in sampled_words.items()
    )
    assert [source for source, size, target in sampled_words if target == 2 * size] == [
        "tiny"
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_df(spark, [(i, "a", "w") for i in range(60)], DOCS_SCHEMA)
    weights_df = create_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    baseline, repartitioned, reseeded = (
        collect_sorted(mix_sources(df, weights_df, epochs=0.5, seed=seed))
        for df, seed in ((docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2))
    )
    assert len(baseline) == 30 and baseline == repartitioned != reseeded


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, "a", "w " * 200_000),
        (3, "b", "z"),
        (4, "c", ""),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "draw", "size", "whole", "cutoff", "epoch"
    )
    mixed_df = mix_sources(
        docs_df,
        create_df(spark, [("a", 1.0), ("b", None), ("c", 1.0)], WEIGHTS_SCHEMA),
        epochs=5,
    )
    assert Counter(mixed_df.select("doc_id", "epoch").collect()) == Counter(
        (doc_id, epoch) for doc_id in (1, 1, None, 2) for epoch in (1, 2)
    )
    assert_columns_preserved(mixed_df, "draw", "size", "whole", "cutoff")
