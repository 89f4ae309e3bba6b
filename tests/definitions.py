"""Pure-Python reference implementations of the queries, independent of the SQL. ``read`` returns a table's rows."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from math import comb
from statistics import fmean, median

from tests import brute_force
from tests.helpers import LONG_MAX, LONG_MIN
from trisketch.plans.standard import BUCKET_PAIRS, COLOR_PAIRS, SIGN_PAIRS

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
REFERENCE_IMPLEMENTATIONS = {}


def definition(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


class ReferenceSketch:
    def __init__(self, freqs, width=512, depth=5):
        self.hashes = list(zip(BUCKET_PAIRS, SIGN_PAIRS))[:depth]
        self.width = width
        self.rows = [Counter() for _ in self.hashes]
        for item, freq in freqs.items():
            for row, bucket, sign in self.cells(item):
                row[bucket] += sign * freq

    def cells(self, item):
        for row, ((a, b), (c, d)) in zip(self.rows, self.hashes):
            yield row, (a * item + b) % 8191 % self.width, 2 * (
                (c * item + d) % 8191 % 2
            ) - 1

    def estimate(self, item):
        return median(sign * row[bucket] for row, bucket, sign in self.cells(item))

    def moment(self):
        return median(map(moment, self.rows))


def moment(freqs):
    return sum(freq**2 for freq in freqs.values())


def top(freqs, k):
    ranks = {
        item: 1 + sum(other > freq for other in freqs.values())
        for item, freq in freqs.items()
    }
    return {item: rank for item, rank in ranks.items() if rank <= k}


def top_k_relative_error(freqs, sketch, k):
    return fmean(
        abs(freqs[item] - sketch.estimate(item)) / freqs[item] for item in top(freqs, k)
    )


def histograms(keyed_items):
    counts = defaultdict(Counter)
    for key, item in keyed_items:
        counts[key][item] += 1
    return dict(counts)


def count_items(read):
    return Counter(item for [item] in read("stream_items", "item") if item is not None)


def read_hourly_items(read, *extra_columns):
    rows = (
        row
        for row in read("stream_items", "feed", "emitted_at", "item", *extra_columns)
        if None not in row
    )
    return [
        (feed, emitted_at.replace(minute=0, second=0, microsecond=0), *rest)
        for feed, emitted_at, *rest in rows
    ]


def compute_local_clustering(edges):
    triangle_counts = Counter(
        vertex for triangle in brute_force.triangles(edges) for vertex in triangle
    )
    degrees = {
        vertex: len(neighbors)
        for vertex, neighbors in brute_force.neighbors(edges).items()
    }
    return {
        v: (degree, triangle_counts[v], triangle_counts[v] / (comb(degree, 2) or 1))
        for v, degree in degrees.items()
    }


def iter_daily_graphs(read):
    arrivals = read("edge_arrivals", "src", "dst", "received_at")
    for day in sorted({received_at.date() for *_, received_at in arrivals}):
        yield day, brute_force.canonicalize_edges(
            read("social_edges") + [row[:2] for row in arrivals if row[2].date() <= day]
        )


@definition
def edge_list_profile(read):
    rows = read("social_edges")
    n_nulls = sum(None in row for row in rows)
    n_self_loops = sum(src == dst and src is not None for src, dst in rows)
    n_edges = len(brute_force.canonicalize_edges(rows))
    degrees = [len(n) for n in brute_force.neighbors(rows).values()]
    n_duplicates = len(rows) - n_nulls - n_self_loops - n_edges
    yield len(rows), n_nulls, n_self_loops, n_duplicates, n_edges, len(degrees), max(
        degrees
    ), median(degrees)


@definition
def edge_file_validation(read):
    def classify_error(line):
        fields = [field.strip(" \t") for field in line.split(",")]
        if len(fields) != 2:
            return "blank" if fields == [""] else "fields"
        if not all(re.fullmatch("[+-]?[0-9]+", field) for field in fields):
            return "text"
        return (
            None
            if all(len(f) < 99 and LONG_MIN <= int(f) <= LONG_MAX for f in fields)
            else "overflow"
        )

    for file_key, lines in histograms(
        (row[:2], (row[2], classify_error(row[3]))) for row in read("edge_lines")
    ).items():
        error_counts = Counter(error for _, error in lines)
        first_error_line = min(
            (line_no for line_no, error in lines if error), default=None
        )
        yield *file_key, len(lines), error_counts["blank"], error_counts[
            "fields"
        ], error_counts["text"], error_counts[
            "overflow"
        ], first_error_line, not first_error_line


@definition
def vertex_clustering(read):
    return [
        (vertex, *metrics)
        for vertex, metrics in compute_local_clustering(read("social_edges")).items()
    ]


@definition
def graph_transitivity(read):
    degrees, triangle_counts, coefficients = zip(
        *compute_local_clustering(read("social_edges")).values()
    )
    n_wedges = sum(comb(degree, 2) for degree in degrees)
    yield len(degrees), sum(degrees) // 2, sum(triangle_counts) // 3, n_wedges, sum(
        triangle_counts
    ) / n_wedges, fmean(coefficients)


@definition
def host_spam_features(read):
    links = read("web_links", "src", "dst")
    metrics = compute_local_clustering(links)
    for host, neighbors in brute_force.neighbors(links).items():
        in_neighbors = {v for v in neighbors if (v, host) in links}
        out_neighbors = {v for v in neighbors if (host, v) in links}
        yield host, len(in_neighbors), len(out_neighbors), len(
            in_neighbors & out_neighbors
        ), *metrics[host], fmean(metrics[v][2] for v in neighbors)


@definition
def crawl_triangle_changes(read):
    prev_day, prev_triangles = None, set()
    for day, links in sorted(
        histograms((row[0], row[1:]) for row in read("web_links")).items()
    ):
        triangles = brute_force.triangles(links)
        yield day, prev_day, len(triangles), len(triangles - prev_triangles), len(
            prev_triangles - triangles
        )
        prev_day, prev_triangles = day, triangles


@definition
def directed_triangle_census(read):
    motif_by_out_degrees = {
        (1, 1, 1): "cycle",
        (0, 1, 2): "transitive",
        (0, 2, 2): "fan_in",
    }
    motif_by_out_degrees |= {
        (1, 1, 2): "relay",
        (1, 2, 2): "two_mutual",
        (2, 2, 2): "all_mutual",
    }
    for day, links in histograms(
        (row[0], row[1:]) for row in read("web_links")
    ).items():
        census = Counter()
        for hosts in brute_force.triangles(links):
            motif = motif_by_out_degrees[
                tuple(
                    sorted(sum((a, b) in links for b in hosts if a != b) for a in hosts)
                )
            ]
            all_have_inlinks = all(
                any((a, b) in links for a in hosts if a != b) for b in hosts
            )
            census[
                "fan_out" if motif == "relay" and not all_have_inlinks else motif
            ] += 1
        for motif in (*motif_by_out_degrees.values(), "fan_out"):
            yield day, motif, census[motif], (
                census[motif] / census.total() if census else None
            )


@definition
def stream_triangle_count(read):
    prev_edges = brute_force.canonicalize_edges(read("social_edges"))
    for day, edges in iter_daily_graphs(read):
        n_triangles = len(brute_force.triangles(edges))
        yield day, len(edges - prev_edges), n_triangles - len(
            brute_force.triangles(prev_edges)
        ), n_triangles
        prev_edges = edges


@definition
def stream_triangle_estimate(read):
    for day, edges in iter_daily_graphs(read):
        samples = [
            [edge for edge in edges if len({(a * v + b) % 8191 % 8 for v in edge}) == 1]
            for a, b in COLOR_PAIRS
        ]
        estimates = sorted(
            64 * len(brute_force.triangles(sampled_edges)) for sampled_edges in samples
        )
        yield day, sum(map(len, samples)), *estimates[::2]


@definition
def sketch_rollup(read):
    def get_period_starts(hour):
        return {
            "hour": hour,
            "day": hour.replace(hour=0),
            "week": hour.replace(hour=0) - hour.weekday() * DAY,
        }.items()

    keyed_items = (
        ((feed, *period), item)
        for feed, hour, item in read_hourly_items(read)
        for period in get_period_starts(hour)
    )
    for key, freqs in histograms(keyed_items).items():
        yield *key, freqs.total(), ReferenceSketch(freqs).moment(), ReferenceSketch(
            freqs
        ).moment() / freqs.total() ** 2


@definition
def feed_join_size(read):
    def inner_product(left, right):
        return sum(value * right[key] for key, value in left.items())

    freqs_by_feed = histograms(
        row for row in read("stream_items", "feed", "item") if None not in row
    )
    for a, b in combinations(sorted(freqs_by_feed), 2):
        yield a, b, inner_product(freqs_by_feed[a], freqs_by_feed[b]), median(
            map(
                inner_product,
                ReferenceSketch(freqs_by_feed[a]).rows,
                ReferenceSketch(freqs_by_feed[b]).rows,
            )
        )


@definition
def daily_heavy_changers(read):
    freqs_by_day = histograms(
        (hour.date(), item) for _, hour, item in read_hourly_items(read)
    )
    for day in (day for day in freqs_by_day if day - DAY in freqs_by_day):
        changes = {
            item: freqs_by_day[day][item] - freqs_by_day[day - DAY][item]
            for item in freqs_by_day[day] | freqs_by_day[day - DAY]
        }
        for item, rank in top(
            {item: abs(change) for item, change in changes.items() if change}, 10
        ).items():
            yield day, item, rank, changes[item], ReferenceSketch(changes).estimate(
                item
            )


@definition
def sketch_size_sweep(read):
    freqs = count_items(read)
    for depth, width in (
        (depth, width) for depth in range(1, 6) for width in (64, 512, 4096)
    ):
        sketch = ReferenceSketch(freqs, width, depth)
        total_squared = freqs.total() ** 2
        yield depth, width, top_k_relative_error(freqs, sketch, 10), moment(
            freqs
        ) / total_squared, sketch.moment() / total_squared


@definition
def sketch_width_tuning(read):
    freqs = count_items(read)
    for width in (16 << doublings for doublings in range(10)):
        error = top_k_relative_error(freqs, ReferenceSketch(freqs, width), 20)
        yield width, error, error <= 0.03
        if error <= 0.03:
            break


@definition
def sketch_error_by_frequency(read):
    freqs = count_items(read)
    sketch = ReferenceSketch(freqs)
    for band, items in histograms(
        (1 << freq.bit_length() - 1, item) for item, freq in freqs.items()
    ).items():
        errors = [abs(freqs[item] - sketch.estimate(item)) for item in items]
        mean_relative_error = fmean(
            error / freqs[item] for error, item in zip(errors, items)
        )
        yield band, len(items), fmean(errors), max(errors), mean_relative_error, sum(
            sketch.estimate(item) < 0 for item in items
        )


@definition
def hash_alias_audit(read):
    freqs = count_items(read)
    for item in top(freqs, 100):
        aliases = sorted(
            other for other in freqs if other != item and (other - item) % 8191 == 0
        )
        yield item, freqs[item], len(aliases), sum(map(freqs.get, aliases)), max(
            aliases, key=freqs.get, default=None
        )


@definition
def stream_hourly_moments(read):
    rows = read_hourly_items(read, "received_at")
    keyed_items = (
        ((feed, hour), item if received_at <= hour + timedelta(minutes=70) else "late")
        for feed, hour, item, received_at in rows
    )
    for key, freqs in histograms(keyed_items).items():
        n_late = freqs.pop("late", 0)
        normalized_moments = (
            value / freqs.total() ** 2 if freqs else None
            for value in (moment(freqs), ReferenceSketch(freqs).moment())
        )
        yield *key, freqs.total(), n_late, len(freqs), *normalized_moments


@definition
def stream_sliding_top_items(read):
    freqs_by_window = histograms(
        (hour - n * HOUR, item)
        for _, hour, item in read_hourly_items(read)
        for n in range(6)
    )
    for window_start, freqs in freqs_by_window.items():
        yield from (
            (window_start, item, rank, freqs[item])
            for item, rank in top(freqs, 5).items()
        )


@definition
def stream_deduplicated_frequencies(read):
    deliveries_by_item = histograms(
        row for row in read("stream_items", "item", "message_id") if None not in row
    )
    return [
        (item, len(deliveries), deliveries.total())
        for item, deliveries in deliveries_by_item.items()
    ]


@definition
def community_roles_job(read):
    return brute_force.compute_community_roles(read("social_edges"))


@definition
def friend_groups(read):
    return brute_force.compute_friend_groups(read("social_edges"))


@definition
def heavy_item_ranges(read):
    freqs = count_items(read)
    residual_freqs = Counter(freqs)
    total_count = freqs.total()
    for width in (2**level for level in range(64)):
        for lo, items in histograms(
            (item // width * width, item) for item in freqs
        ).items():
            residual_count = sum(residual_freqs[item] for item in items)
            if 100 * residual_count >= total_count:
                yield lo, lo + width - 1, sum(
                    map(freqs.get, items)
                ), residual_count, residual_count / total_count
                residual_freqs.subtract({item: residual_freqs[item] for item in items})
