"""Document operators against brute force over small tables. All texts are made
up for the tests."""

import random
import re
import zlib

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from thorax.llm import components, decontamination, packing, passages, quality, sharding, simhash

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id bigint, text string, id string, fingerprint string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    changed = base.split()
    changed[60] = "other"
    return [base, base, " ".join(changed), prose(2, 90) + ".\n" + prose(3, 60), "one word", "ÀB  c\t\n d", "", None, "   ",
            prose(4, 3000), base.upper(), prose(5, 40) + " " + " ".join(base.split()[20:90])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates(docs, texts, empty):
    prints = [brute_fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    root = brute_components(links, range(len(texts)))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicates(empty).count() == 0


def test_close_pairs_finds_all_within_distance(spark):
    rng = random.Random(7)
    prints = {rng.getrandbits(63) for _ in range(20)}
    prints |= {p ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for p in list(prints)}
    rows = list(enumerate(sorted(prints)))
    want = {(a, b) for a, p in rows for b, q in rows if a < b and (p ^ q).bit_count() <= 2}
    got = simhash.close_pairs(spark.createDataFrame(rows, "id bigint, fingerprint bigint"), 2).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, None)]
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_cut_points_are_minimax():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]

        def best(start, shards):
            if shards == 1:
                return sum(sizes[start:])
            return min(max(sum(sizes[start:end]), best(end, shards - 1)) for end in range(start, len(sizes) + 1))

        ends = sharding.cut_points(sizes, 3)
        starts = [0, *ends]
        assert ends[-1] == len(sizes) and len(ends) <= 3
        assert max(sum(sizes[a:b]) for a, b in zip(starts, ends)) == best(0, 3)


def test_shards_keep_equal_texts_together(spark, docs, texts, empty):
    many = docs.unionByName(spark.createDataFrame([(100 + i, prose(i, 30), "", "") for i in range(900)]
                                                  + [(5000 + i, "same text", "", "") for i in range(300)], SCHEMA))
    rows = sharding.shard_by_bytes(many).collect()
    assert len(rows) == len(texts) + 1200
    by_shard, by_text = {}, {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
        by_text.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())
    sizes = [sum(r.size for r in s) for s in by_shard.values()]
    assert len(sizes) == 8 and max(sizes) < 1.25 * min(sizes)
    assert {r.doc_id: r.size for r in rows}[5] == len(texts[5].encode()) + 1
    assert sharding.shard_by_bytes(empty).count() == 0


def test_passages_of_a_benchmark(spark, docs, texts, empty):
    items = [("exact", " ".join(texts[9].split()[500:530])), ("short", "One word!"), ("none", prose(99, 30)), ("blank", "?"),
             ("null", None), ("near", " ".join(texts[9].split()[700:705] + ["added"] + texts[9].split()[705:709]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_passages(docs, bench).collect()}
    assert len(got) == len(texts)
    assert got[9].items == ["exact"] and got[9].n_hit == 30 and got[9].n_words == 3000
    assert [(h.start, h.end) for h in got[9].hits] == [(500, 530)]
    assert got[4].items == ["short"] and got[4].n_hit == 2
    assert all(not r.n_hit for i, r in got.items() if i not in (4, 9))
    assert decontamination.find_passages(empty, bench).count() == 0
    assert decontamination.find_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_words_may_stand_off_their_place(spark):
    docs = spark.createDataFrame([(1, "a b c x d e f")], "doc_id bigint, text string")
    bench = spark.createDataFrame([("i", "a b c d e f")], "item_id string, text string")
    row = decontamination.find_passages(docs, bench, slop=2).first()
    assert row.n_hit == 0 and row.near_items == ["i"]


def test_repeated_passages(docs, texts, empty):
    found = passages.repeated_passages(docs)
    got = {(r.doc_id, r.source_id): r for r in found.collect()}
    assert {d for d, _ in got} == {1, 2, 10, 11}
    assert (got[1, 0].start, got[1, 0].end, got[1, 0].similarity) == (0, 120, 1.0)
    assert got[2, 0].end == 120 and 0.98 < got[2, 0].similarity < 1
    assert (got[11, 0].start, got[11, 0].end, got[11, 0].source_start) == (40, 110, 20)
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert set(left) == set(range(len(texts))) - {1, 2, 10}
    assert left[11] == prose(5, 40) and left[0] == texts[0] and left[7] is None
    assert passages.repeated_passages(empty).count() == 0


def pairs_found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return passages.repeated_passages(docs).collect()


def test_whole_copies_meet_behind_common_parts(spark):
    shared = prose(50, 60).split()
    partial = lambda seed: [prose(seed, 60) + " " + " ".join(shared[:43]), prose(seed + 1, 60) + " " + " ".join(shared[18:])]
    whole = lambda seed: prose(seed, 60) + " " + " ".join(shared) + " " + prose(seed + 1, 30)
    texts = partial(100) + [whole(110), whole(120)] + partial(130) + [whole(140)]
    assert {r.doc_id for r in pairs_found(spark, texts)} == {3, 6}


def test_every_copy_within_a_document_is_found(spark):
    shared = prose(51, 60)
    rows = pairs_found(spark, [shared, " ".join([prose(150, 70), shared, prose(151, 400), shared, prose(152, 70)])])
    assert sorted((r.start, r.end) for r in rows) == [(70, 130), (530, 590)]


def test_passages_with_evenly_spread_changes_are_found(spark):
    texts, want = [], set()
    for step in (5, 6, 8, 10):
        for n in (56, 80):
            for k in range(5):
                words = prose(1000 * step + 10 * n + k, n).split()
                changed = [f"new{i}" if i % step == step - 1 else w for i, w in enumerate(words)]
                texts += [" ".join(words), prose(7 * len(texts) + 9, 60) + " " + " ".join(changed)]
                want.add((len(texts) - 1, len(texts) - 2))
    assert {(r.doc_id, r.source_id) for r in pairs_found(spark, texts)} == want


def test_common_seeds_are_linked_in_place(spark, monkeypatch):
    monkeypatch.setattr(passages, "POSTINGS_AT_ONCE", 500)
    shared = prose(52, 60)
    rows = pairs_found(spark, [f"{prose(200 + i, 20)} {shared}" for i in range(100)])
    assert {r.doc_id for r in rows} == set(range(1, 100)) and len(rows) < 300


@pytest.mark.parametrize("changed", [0.05, 0.1, 0.15, 0.18])
def test_passages_with_scattered_changes_are_found(spark, changed):
    texts, rng = [], random.Random(int(100 * changed))
    for k in range(150):
        words = prose(90_000 + k, 80).split()
        copy = list(words)
        for i in rng.sample(range(80), round(80 * changed)):
            copy[i] = f"new{i}"
        texts += [f"{prose(3 * k, 50)} {' '.join(words)} {prose(3 * k + 1, 50)}",
                  f"{prose(70_000 + k, 60)} {' '.join(copy)} {prose(80_000 + k, 60)}"]
    rows = pairs_found(spark, texts)
    found = {r.doc_id for r in rows if r.source_id == r.doc_id - 1}
    assert len(found) >= 140 and all(r.doc_id % 2 for r in rows)
    assert all(55 <= r.start and r.end <= 145 and r.similarity >= 0.8 for r in rows)


def test_end_of_text_in_a_text_is_one_token():
    from tokenizers import Tokenizer
    import os
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.encoder_of(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ("a <|endoftext|> b", "<|endoftext|>", "a  <|endoftext|><|endoftext|>b c\n<|endoftext|>", "<|endoftext|"):
        assert encoder.encode(text) == packing.packed(tokenizer.encode(text, add_special_tokens=False).ids)


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in packing.pack(docs.coalesce(1)).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert all(r.doc_tokens == len(ids) and len(r.ids) == 4 * r.length for r in own)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert packing.pack(empty).count() == 0


def test_cuts_cost_as_little_as_brute_force():
    rng = random.Random(5)
    for _ in range(40):
        places = sorted(rng.sample(range(1, 40), 9))
        costs = [rng.randrange(4) for _ in places]
        limit = max(b - a for a, b in zip([0, *places], places)) + rng.randrange(6)
        total = {0: 0}
        for p, c in zip(places, costs):
            total[p] = min(t + limit - (p - q) + c for q, t in total.items() if p - q <= limit)
        cuts = packing.best_cuts(places, costs, limit)
        cost = sum(limit - (b - a) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == places[-1] and cost == total[places[-1]]


def test_quality_rules_separate_held_out_documents(spark, empty):
    rows = [(i, prose(i, 80) if i % 3 else " ".join(w + "###" for w in prose(i, 80).split()), "", "") for i in range(300)]
    docs = spark.createDataFrame(rows + [(300, None, "", ""), (301, "", "", "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(250, None)], "doc_id bigint, good int")
    model = quality.fit_rules(docs, labels, "good", trees=3, depth=2)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(200, 300))
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert quality.fit_rules(docs, labels.limit(0), "good").rules == []
    assert quality.score_quality(empty, model).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    from thorax.session import TEXT_BATCH_BYTES
    docs = spark.range(60).selectExpr("id AS doc_id", "repeat('word ', 100000) AS text").coalesce(1)
    assert simhash.fingerprints(docs).count() == 60

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    found = [r.bytes for r in docs.mapInArrow(sizes, "bytes bigint").collect()]
    assert sum(found) > 60 * 500_000 and max(found) < TEXT_BATCH_BYTES + 1_000_000


def test_packing_leaves_no_encoder_in_a_worker(docs):
    assert packing.pack(docs.coalesce(1)).count()

    def encoders(batches):
        import gc
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(o).__name__ == "Encoder" for o in gc.get_objects())]})

    assert {r.n for r in docs.mapInArrow(encoders, "n bigint").collect()} == {0}
