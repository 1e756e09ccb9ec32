"""Alias dictionary, collisions and label resolution."""

from concordia.operators.entities import alias_collisions, alias_dictionary, resolve_column


def _resolve(spark, aliases, labels):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "i int, raw string")
    out = resolve_column(df, "raw", alias_dictionary(aliases)).orderBy("i")
    return [(r["country_name"], r["iso_alpha2"], r["iso_alpha3"], r["resolved"], r["changed"]) for r in out.collect()]


def test_aliases_and_codes_resolve(spark, golden_aliases):
    got = _resolve(spark, golden_aliases, ["USA", "usa", "U.S.A.", "United States of America", "US", "Brasil", "IN"])
    names = [g[0] for g in got]
    assert names == ["UNITED STATES"] * 5 + ["BRAZIL", "INDIA"]
    assert all(g[3] for g in got)


def test_miss_keeps_upper_label(spark, golden_aliases):
    assert _resolve(spark, golden_aliases, ["Atlantis", "United-States", "Türkiye"]) == [
        ("ATLANTIS", None, None, False, False),
        ("UNITEDSTATES", None, None, False, False),
        ("TÜRKIYE", None, None, False, False),
    ]


def test_missing_labels_become_empty_key(spark, golden_aliases):
    got = _resolve(spark, golden_aliases, [None, "n/a", "NA", ""])
    assert got == [("", None, None, False, False)] * 4


def test_changed_only_when_text_differs(spark, golden_aliases):
    got = _resolve(spark, golden_aliases, ["usa", "Germany", "GERMANY"])
    assert [g[4] for g in got] == [True, True, False]


def test_first_claim_wins_and_collisions(spark):
    aliases = spark.createDataFrame(
        [
            ("ALPHA", 0, "AL", "ALP", ["Shared Name", "al"]),
            ("BETA", 1, "", None, ["Shared Name", "ALP", "  alpha  "]),
            ("GAMMA", 2, "GA", "GAM", []),
        ],
        "canonical string, position bigint, iso_alpha2 string, iso_alpha3 string, aliases array<string>",
    )
    d = {r["label"]: (r["canonical"], r["iso_alpha2"], r["iso_alpha3"]) for r in alias_dictionary(aliases).collect()}
    assert d["shared name"] == ("ALPHA", "AL", "ALP")
    assert d["alp"] == ("ALPHA", "AL", "ALP")
    assert d["beta"] == ("BETA", None, None)
    assert d["gamma"] == ("GAMMA", "GA", "GAM")
    collisions = {r["label"]: (r["winner"], r["losers"]) for r in alias_collisions(aliases).collect()}
    assert collisions == {"shared name": ("ALPHA", ["BETA"]), "alp": ("ALPHA", ["BETA"]), "alpha": ("ALPHA", ["BETA"])}
    assert "al" not in collisions
