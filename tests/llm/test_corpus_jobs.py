"""Corpus jobs and the stages of the pipeline, checked row by row in plain Python.
All texts of the stage tests are made up."""

import hashlib
import os
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm.test_documents import prose
from thorax.llm import jobs, quality
from thorax.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contaminated_documents(spark, root):
    windows = {}
    for r in read_table(spark, root, "benchmark").collect():
        own = words(r.text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(r.item_id)
    lengths = {len(w) for w in windows}
    want = {}
    for r in read_table(spark, root, "documents").collect():
        own, hit, items = words(r.text), set(), set()
        for n in lengths:
            for at in range(len(own) - n + 1):
                found = windows.get(tuple(own[at:at + n]))
                if found:
                    items |= found
                    hit |= set(range(at, at + n))
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        want[r.doc_id] = (len(own), len(hit), len(items), digest, bool(hit))
    rows = jobs.contaminated_documents(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == want


def test_judged_urls(spark, root):
    want = {}
    for r in read_table(spark, root, "pages").select("page_id", "url").collect():
        host, path = "", ""
        if r.url and "://" in r.url:
            rest = r.url.split("://", 1)[1]
            host = re.split("[/?#]", rest)[0]
            path = re.split("[?#]", rest[len(host):])[0]
            host = host.lower()
        fits = [(rule, verdict) for rule, verdict in jobs.URL_RULES
                if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        want[r.page_id] = (host, path, *max(fits, key=lambda f: len(f[0]), default=(None, "allow")))
    rows = jobs.judged_urls(spark, root).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == want


def test_digests_of_pieces_shards_and_pages(spark, root):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in read_table(spark, root, "documents").collect()}
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for r in jobs.packed_documents(spark, root).collect():
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece))
        assert r.doc_tokens == len(ids[r.doc_id]) and len(piece) == r.length
    shards = jobs.byte_shards(spark, root).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in shards} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert all(r.law == "bytes" and r.grown_shard is None and 0 <= r.shard < 8 for r in shards)
    assert all(r.n_chars == len(r.text) for r in jobs.page_texts(spark, root).collect())


@pytest.fixture(scope="module")
def docs(spark):
    copy, passage = prose(500, 120), prose(501, 80)
    rows = [(1, copy), (2, copy), (2, copy), (None, prose(502, 90)), (None, None), (3, f"{prose(503, 60)} {passage}"),
            (4, f"{prose(504, 70)} {passage} {prose(505, 50)}"), (5, ""), (6, prose(506, 4000))]
    return spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in rows], "doc_id bigint, text string, fingerprint string, n_chars int")


def ids(df):
    return sorted((r.doc_id or 0 for r in df.collect()))


def test_one_of_each_group_stays(spark, docs):
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert ids(left) == [0, 0, 1, 3, 4, 5, 6] and left.columns == docs.columns
    assert corpus_pipeline.without_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_repeated_passages_are_cut(spark, docs):
    left = corpus_pipeline.without_repeated_passages(spark, docs.where("doc_id IS NULL OR doc_id <> 2"), "")
    rows = {r.doc_id: r for r in left.collect()}
    assert ids(left) == [0, 0, 1, 3, 4, 5, 6] and set(left.columns) == set(docs.columns)
    assert len(rows[4].text.split()) == 120 and rows[4].n_chars == len(rows[4].text)


def test_documents_with_benchmark_passages_go(spark, docs, tmp_path):
    item = " ".join(prose(506, 4000).split()[2000:2030])
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.without_benchmark_passages(spark, docs, str(tmp_path))
    assert ids(left) == [0, 0, 1, 2, 2, 3, 4, 5] and set(left.columns) == set(docs.columns)


def test_rejected_documents_go_and_labels_are_held_out(spark, root, monkeypatch):
    """A model fitted on few rows, as a full fit takes minutes."""
    texts = [(i, prose(i, 80) if i % 3 else " ".join(w + "###" for w in prose(i, 80).split())) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id bigint, good int")
    model = quality.fit_rules(docs, labels, "good", trees=3, depth=2)
    monkeypatch.setattr(jobs, "quality_model", lambda *_: model)
    left = corpus_pipeline.good_quality(spark, docs, root)
    assert ids(left) == [i for i in range(200) if i % 3] and left.columns == docs.columns
    for r in jobs.document_quality(spark, root).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7)
