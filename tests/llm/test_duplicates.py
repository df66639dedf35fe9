"""Exact and near duplicates of texts and vectors, against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from loomkit.llm import simhash
from loomkit.llm.embedding_dedup import near_duplicate_vectors
from loomkit.llm.exact_dedup import exact_duplicates_job, mark_duplicates
from loomkit.llm.groups import split_large_groups
from loomkit.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, digest string, id int"


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, keep):
    texts = ["Same", "sAME", None, "", "É", "é", "x" * 50_000, "x" * 50_000] + ["hot"] * 300
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(7)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    rows = mark_duplicates(docs, keep=keep).collect()
    assert len(rows) == len(texts)
    for r in rows:
        folded = (texts[r.doc_id] or "").encode().lower()
        stays = {"smallest": min, "largest": max}[keep](groups[folded])
        assert (r.keep_id, r.group_size, r.kept) == (stays, len(groups[folded]), r.doc_id == stays)
        assert bytes(r.digest) == hashlib.sha256(folded).digest()


def test_exact_duplicates_over_several_rounds(spark):
    rows = [(i, f"text {i % 130}" if i % 3 else "hot") for i in range(900)]
    shared, spark_setting = {}, spark.conf.get("spark.sql.shuffle.partitions")
    for i, text in rows:
        shared.setdefault(text, []).append(i)
    try:
        # More partitions than one round of merging takes in.
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        found = mark_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(40)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", spark_setting)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {i: (min(shared[t]), len(shared[t])) for i, t in rows}


def test_exact_duplicates_in_partitions_of_many_batches(spark):
    batch = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    texts, rows = 2 * batch + 7, 3 * batch
    documents = spark.range(0, rows, 1, 1).selectExpr("id AS doc_id", f"concat('text ', id % {texts}) AS text")
    found = mark_duplicates(documents, keep="largest").collect()
    latest = lambda i: i + texts if i + texts < rows else i
    shared = lambda i: 2 if i + texts < rows or i >= texts else 1
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        i: (latest(i), shared(i), latest(i) == i) for i in range(rows)
    }
    assert len(found) == rows


def test_exact_duplicates_of_a_large_table(spark, scratch):
    rows = 4 * 2 * int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    documents = spark.range(0, rows, 1, 1).selectExpr("id AS doc_id", "if(id % 2 = 0, 'Same', concat('text ', id)) AS text")
    documents.write.parquet(f"{scratch}/documents.parquet")
    found = exact_duplicates_job(spark, scratch)
    last, same = rows - 2, hashlib.sha256(b"same").hexdigest()
    assert found.where("doc_id % 2 = 0").distinct().groupBy("keep_id", "group_size", "text_sha256").count().collect() == [
        (last, rows // 2, same, rows // 2)
    ]
    assert found.where("doc_id % 2 = 1 AND kept AND keep_id = doc_id AND group_size = 1").count() == rows // 2


def test_exact_duplicates_of_nothing(spark):
    assert mark_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(400)) for _ in range(30)]
    texts = [*base, *(b + " end" for b in base), *(b.upper() for b in base[:5]), None, "", " \t", "one", "one two"]
    docs = spark.createDataFrame([(i + 5, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    prints = {i + 5: fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == components(prints, links)
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_close_pairs_find_all(radius):
    rng = np.random.default_rng(radius)
    values = np.repeat(rng.integers(0, 2**63, 40, dtype=np.uint64), 8)
    for _ in range(4):
        values ^= np.uint64(1) << rng.integers(0, 64, len(values), dtype=np.uint64)
    group = np.sort(rng.integers(0, 6, len(values)))
    found = {tuple(sorted(p)) for a, b in simhash.close_pairs(values, group, radius) for p in zip(a.tolist(), b.tolist())}
    pairs = ((i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if group[i] == group[j])
    assert found == {(i, j) for i, j in pairs if int(values[i] ^ values[j]).bit_count() <= radius}


def test_large_groups_keep_every_pair(spark):
    rows = spark.range(60).selectExpr("id", "id % 2 * id AS group")
    cells = split_large_groups(rows, "id", 10).collect()
    members = {}
    for r in cells:
        members.setdefault(r.group, []).append((r.id, r.side))
    met = [
        (a, b) for m in members.values() for a, s in m for b, t in m if a < b and (s is None or s != t)
    ]
    even = range(0, 60, 2)
    assert sorted(met) == [(a, b) for a in even for b in even if a < b]


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "src bigint, dst bigint"))
    assert dict(found.collect()) == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(150, 16))
    vectors = np.vstack([base, base + 0.2 * rng.normal(size=base.shape), np.repeat(base[:1], 40, axis=0)]).astype("f4")
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, links int"))
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    result = {r.vec_id: r for r in found.collect()}
    assert len(result) == len(rows)
    counted = np.array([result[i].n_links for i in range(len(vectors))])
    assert (counted <= close.sum(1)).all() and counted.sum() >= 0.9 * close.sum()
    for i in range(1000, 1000 + len(odd)):
        assert (result[i].n_links, result[i].component_id, result[i].kept) == (0, i, True)


def test_each_vector_length_keeps_its_links(spark):
    rng = np.random.default_rng(2)
    rows, close = [], {}
    for width, count in ((16, 700), (24, 400), (3, 20)):
        vectors = rng.normal(size=(count // 2, width))
        vectors = np.vstack([vectors, vectors + 0.1 * rng.normal(size=vectors.shape)]).astype("f4")
        unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1)[:, None]
        close |= {len(rows) + i: n - 1 for i, n in enumerate((unit @ unit.T >= 0.9).sum(1).tolist())}
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    links = {r.vec_id: r.n_links for r in found}
    assert all(links[i] <= n for i, n in close.items())
    for own in (range(700), range(700, 1100), range(1100, 1120)):
        assert sum(links[i] for i in own) >= 0.97 * sum(close[i] for i in own) > 0


def test_large_group_of_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=64) + 0.2 * rng.normal(size=(7000, 64))).astype("f4")
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found = near_duplicate_vectors(rows).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum() - len(unit)
    assert links > 0.9 * len(unit) ** 2
    assert 0.9 * links <= sum(r.n_links for r in found) <= 1.0001 * links
    assert {r.component_id for r in found} == {0}
