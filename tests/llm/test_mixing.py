"""Source mixing against brute force. All texts are made up for the tests."""

import random

import pytest

from thorax.llm import jobs, mixing

SCHEMA = "doc_id bigint, source string, text string, size string, target int"


def rows():
    rng = random.Random(4)
    sources = ["a"] * 60 + ["b"] * 8 + ["c"] * 3 + ["d", None, None, "é"]
    found = [(i, s, " ".join(f"w{k}" for k in range(rng.randrange(40))), "x", 1) for i, s in enumerate(sources)]
    return found + [(7, "a", found[7][2], "x", 1), (None, "a", "no id", "x", 1), (90, "b", None, "x", 1),
                    (91, "b", " \t\n", "x", 1), (92, "c", "w " * 5000, "x", 1), (93, "e", "", "x", 1)]


def brute_targets(sizes, weights, total, epochs):
    target, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s] and weights.get(s)}
    while open_:
        level = (total - sum(target.values())) / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * level > epochs * sizes[s]}
        target |= {s: epochs * sizes[s] for s in over} if over else {s: weights[s] * level for s in open_}
        open_ = open_ - over if over else set()
    return target


@pytest.mark.parametrize("share, epochs", [(1.5, 2.0), (0.3, 1.0), (2.5, 4.0), (9.0, 2.0)])
def test_targets_and_words_taken(spark, share, epochs):
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, "d": 3.0, "é": 1.0, "e": 2.0, None: 3.0}
    docs = spark.createDataFrame(rows(), SCHEMA)
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mix = mixing.mix_sources(docs, table, share, epochs)
    got = mix.collect()
    words = [len((t or "").split()) for _, _, t, _, _ in rows()]
    sizes = {s: sum(n for n, r in zip(words, rows()) if r[1] == s) for s in weights}
    want = brute_targets(sizes, weights, share * sum(words), epochs)
    assert len(got) == len(words) and sorted(r.size for r in got) == sorted(words)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert all(r.source_size == size and r.target == pytest.approx(want[source]) for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= 0.5
    assert all(0 <= r.taken <= epochs * r.size for r in got)
    again = mixing.mix_sources(docs.repartition(7), table, share, epochs).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    texts = mixing.mixed_texts(mix).collect()
    assert sum(len(r.text.split()) for r in texts) == sum(r.taken for r in got)


def test_sources_without_weight_and_empty_tables(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    some = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("c", None)], "source string, weight double")
    taken = {r.source for r in mixing.mix_sources(docs, some).where("taken > 0").collect()}
    assert taken == {"a"}
    assert mixing.mix_sources(docs.limit(0), some).count() == 0
    assert mixing.mix_sources(docs, some.limit(0)).where("taken > 0").count() == 0


def test_registered_mix(spark, data_dir):
    got = jobs.mixed_documents(spark, f"{data_dir}/odd").toPandas()
    assert got.taken.sum() == pytest.approx(1.5 * got["size"].sum(), abs=20)
    assert (got.taken <= 2 * got["size"]).all()
