"""URL rules, vector search, source mixing and the pipeline on small rows made up for these tests."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from concordia.llm import source_mix, url_filter, vector_search


def test_url_rules(spark):
    rules = spark.createDataFrame([*url_filter.RULES, ("b.org", "/x", "allow"), ("b.org", "/x", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        "http://WWW.Example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/2#top": ("m.example.com", "/en/2", "example.com/en/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net/ES/": ("a.net", "/ES/", None, "allow"),
        "http://b.org/xyz": ("b.org", "/xyz", "b.org/x", "block"),
        "http://com": ("com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*cases, "http://a.net/es/", "http://" + "a." * 300 + "net/fr/" + "y" * 5000]
    pages = spark.createDataFrame([(k, url, "clash") for k, url in enumerate(urls)], "page_id bigint, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[k] for k in range(len(cases))] == list(cases.values())
    assert found[len(cases)] == cases["http://a.net/es/"] and found[len(cases) + 1][3] == "block"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize(("factor", "recall"), [(1.0, 1.0), (0.6, 0.9)])
def test_nearest_vectors(spark, monkeypatch, factor, recall):
    monkeypatch.setattr(vector_search, "LEAF", 32)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 8)) + 4 * rng.normal(size=(12, 8))[rng.integers(0, 12, 600)]
    x[500:560] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5, factor).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        scores = (x * x[q]).sum(axis=1).round(9)
        scores[q] = -np.inf
        hits += len(set(found[q]) & set(np.lexsort((np.arange(600), -scores))[:5].tolist()))
    assert len(found) == 30 and hits >= recall * 150
    assert vector_search.nearest(vectors.limit(0), vectors).count() == 0


def test_targets_and_rounding():
    assert source_mix.source_targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    assert source_mix.source_targets({"a": 0}) == {"a": 0.0}
    rng = np.random.default_rng(4)
    fractions = rng.random(1001)
    settled = source_mix.settle(fractions, rng.integers(0, 2**63, 1001, dtype=np.uint64))
    assert settled.sum() == pytest.approx(fractions.sum()) and ((settled > 0) & (settled < 1)).sum() <= 1


def test_mix_reaches_targets_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "GROUP", 40)
    monkeypatch.setattr(source_mix, "FAN_IN", 4)
    rows = [(k, "w " * (1 + k % 9), ["a", "a", "a", "b", None][k % 5], k) for k in range(3000)] + [(5000, None, "b", 0), (None, "x y", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies bigint")
    mix = [tuple(r) for r in source_mix.mix_sources(docs).collect()]
    assert len(mix) == len(rows) and sorted(mix, key=str) == sorted([tuple(r) for r in source_mix.mix_sources(docs).collect()], key=str)
    for source in ("a", "b", None):
        own = [r for r in mix if r[1] == source]
        assert sum(r[2] * r[5] for r in own) == pytest.approx(own[0][4], rel=0.02)
    assert max(r[5] for r in mix) <= 2
    whole = source_mix.mixed_documents(docs)
    assert whole.columns == docs.columns and whole.count() == sum(r[5] for r in mix)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pipeline_stages(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        rest = stage(spark, docs, folder)
        if k < 4:
            assert rest.columns == first.columns
            docs = corpus_pipeline.written(rest)
            assert docs.count() > 0.5 * first.count()
    assert rest.count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, first.limit(0), folder).count() == 0


def test_word_ids_equal_the_library():
    from tokenizers import Tokenizer

    from concordia.llm.byte_pairs import tokenizer_file
    from concordia.llm.token_files import WordTokens

    content = tokenizer_file("word_bpe_49k.json")
    library, words = Tokenizer.from_str(content), WordTokens(content)
    texts = ["", "Don't stop, a.b C;", "x<|startoftext|>y <|ENDOFTEXT|> <|endoftext|>", "<|endoftext|", "caf́e ́ a　b", "stop, again stop"]
    for _ in range(2):
        assert [x.tolist() for x in words.encode([t.encode() for t in texts])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


class Coder:
    """Stands in for a tokenizer and notes how much text it gets at once."""

    most = 0

    def encode(self, texts):
        self.most = max(self.most, sum(map(len, texts)))
        return [np.zeros(1, np.int32) for _ in texts]


def test_byte_pairs_take_a_few_megabytes_at_once():
    from concordia.llm.byte_pairs import encoded_pieces

    coder = Coder()
    assert sum(last - first for first, last, _ in encoded_pieces(coder, pa.array(["a" * 100_000] * 100))) == 100
    assert coder.most <= 4 << 20


def test_token_files_take_a_few_megabytes_at_once():
    from concordia.llm.token_files import encoded_rows

    coder = Coder()
    rows = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(["a" * 100_000] * 100)], ["doc_id", "text"])
    assert sum(len(x) for x in encoded_rows(coder, rows, 2)) == 100
    assert coder.most <= 2 << 20


def test_words_with_control_characters_equal_the_library():
    from tokenizers import Tokenizer

    from concordia.llm.byte_pairs import tokenizer_file
    from concordia.llm.token_files import WordTokens

    content = tokenizer_file("word_bpe_49k.json")
    library, words = Tokenizer.from_str(content), WordTokens(content)
    for texts in (["plain words"], ["a \x01 b\x01c \x01\x01 d", "plain again"], ["\x02 .\x01", "-- x"]):
        assert [x.tolist() for x in words.encode([t.encode() for t in texts])] == [library.encode(t, add_special_tokens=False).ids for t in texts]
