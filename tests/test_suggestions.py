"""Nearest labels against a comparison of all pairs; the labels are made up for these tests."""

import random

import pytest

from concordia.operators import suggestions
from concordia.plans.indicator_jobs import suggest_aliases, unresolved_label_census


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
    return row[-1]


def plain_nearest(labels, known):
    plain = {k: suggestions.without_accents(k) for k in known}
    out = []
    for label in labels:
        distances = {k: plain_distance(suggestions.without_accents(label), p) for k, p in plain.items()}
        out += [(label, k, d) for k, d in distances.items() if d == min(distances.values())]
    return sorted(out)


@pytest.mark.parametrize("block", [9, 20_000])
def test_nearest_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(suggestions, "BLOCK", block)
    rng = random.Random(6)
    known = ["CÔTE DIVOIRE", "COTE DIVOIRE", "", "日本", "UK", "K" * 60, *{"".join(rng.choices("ABÉ ", k=rng.randint(1, 9))) for _ in range(60)}]
    labels = ["CÔTÉ DIVOIRE", "日木", "X", "U", "K" * 58, "Q" * 300, "COTE DIVOIRES", *{"".join(rng.choices("ABCÉ ", k=rng.randint(1, 14))) for _ in range(120)}]
    frames = [spark.createDataFrame([(x,) for x in [*texts, texts[0]]], "label string") for texts in (labels, known)]
    assert sorted(tuple(r) for r in suggestions.nearest_labels(*frames).collect()) == plain_nearest(labels, known)
    assert suggestions.nearest_labels(frames[0], frames[1].limit(0)).count() == suggestions.nearest_labels(frames[0].limit(0), frames[1]).count() == 0


def test_every_unresolved_label_gets_the_nearest_entities(spark, data_dir):
    folder = f"{data_dir}/odd"
    from concordia.operators.entities import alias_dictionary

    known = {}
    for r in alias_dictionary(spark.read.parquet(f"{folder}/country_aliases.parquet")).collect():
        known.setdefault(r.label.upper(), []).append((r.position, r.canonical))
    census = {r.country_name: r.rows for r in unresolved_label_census(spark, folder).collect() if r.country_name}
    expected = {}
    for label, text, distance in plain_nearest(census, known):
        expected.setdefault(label, (census[label], distance, set()))[2].update(known[text])
    found = {r.country_name: (r.rows, r.distance, r.suggestions) for r in suggest_aliases(spark, folder).collect()}
    assert found == {label: (rows, distance, [c for _, c in sorted(entities)]) for label, (rows, distance, entities) in expected.items()}
    assert len(found) > 20
