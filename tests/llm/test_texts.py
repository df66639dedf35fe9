"""Tokens, packing, shards, archives and classifiers."""

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomkit.llm import bpe as bpe_module
from loomkit.llm import language, quality, toxicity, training, warc
from loomkit.llm.bpe import token_round_trip, tokenizer_path
from loomkit.llm.packing import best_fill, pack_texts
from loomkit.llm.sharding import shard_by_size

SCHEMA = "doc_id bigint, text string, rank int, unit int"
TEXTS = [
    None, "", " ", "  a   b ", "a \n b\n\n  c\t d", "It's 12,345 <|endoftext|> naïve ½² 你好 😀!!", "\x1c a  b", "\0",
    "word " * 3000, "x" * 5000, "The same text.", "The same text.", "the end",
]


def documents(spark):
    return spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(TEXTS)], SCHEMA)


def reference_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_tokens_match_the_library(spark):
    rows = {r.doc_id: r for r in token_round_trip(documents(spark)).collect()}
    for i, ids in enumerate(reference_ids()):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].decoded == (TEXTS[i] or "")


def test_long_words_match_the_library():
    with open(tokenizer_path(), "rb") as file:
        definition = file.read()
    bpe, tokenizer = bpe_module.load_bpe(definition), Tokenizer.from_file(tokenizer_path())
    letters = np.random.default_rng(0).choice(list("ACGT"), 300_000)
    for text in ("x" * 300_000, "".join(letters), " " * 300_000 + "x", "\n \t" * 100_000):
        tracemalloc.start()
        ids = next(bpe.encode([text]))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert most < 100_000_000


def test_packing_of_two_million_blanks(spark):
    texts = [" " * 2_000_000 + "x", "short"]
    pieces = pack_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own[1:]] == [p.start + p.length for p in own[:-1]]
        assert sum(p.length for p in own) == len(ids)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)


def test_packing_places_every_id_once(spark):
    pieces = pack_texts(documents(spark)).orderBy("sequence_id", "offset").collect()
    ids, filled = [x + [0] for x in reference_ids()], {}
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0) and p.doc_tokens == len(ids[p.doc_id])
        filled[p.sequence_id] = p.offset + p.length
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
    assert max(filled.values()) <= 1024 and sum(filled.values()) == sum(map(len, ids))
    assert len(filled) <= -(-sum(map(len, ids)) // 1024) + 1
    assert pack_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_fill_is_closest():
    assert best_fill({5: 3, 7: 1}, 14) == {7: 1, 5: 1}
    assert best_fill({5: 3, 7: 1}, 15) == {5: 3}
    assert best_fill({9: 1}, 8) == {}


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "hot text" if i % 3 == 0 else f"text {i}" * (i % 7), 1, 1) for i in range(3000)]
    shards = {}
    for r in shard_by_size(spark.createDataFrame(rows, SCHEMA), 8).collect():
        assert r.size == len(rows[r.doc_id][1]) + 1 and r.text_crc32 == zlib.crc32(rows[r.doc_id][1].encode())
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert shard_by_size(spark.createDataFrame([], SCHEMA)).count() == 0


def test_empty_texts_are_ranked_in_blocks(spark):
    texts = [None if i % 2 else f"text {i} " * 20 for i in range(6000)]
    rows = shard_by_size(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 8).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 6000 and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len({r.shard for r in rows if texts[r.doc_id] is None}) == 1


@pytest.mark.parametrize("archive_bytes", [warc.ARCHIVE_BYTES, 700])
def test_archives_round_trip(spark, scratch, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    html = [None, "", "short", "short", "<p>é</p>" * 40, "<p>é</p>" * 40, *(f"<html>page {i} {i * i}</html>" * 9 for i in range(60))]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i} é", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    folder = os.path.join(scratch, "archives")
    warc.write_archives(pages.coalesce(1), folder)
    files = [name for name in os.listdir(folder) if name.startswith("part-")]
    assert len(files) == 1 if archive_bytes > 700 else len(files) > 5
    rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == len(html)
    for i, r in rows.items():
        assert r.refers_to == (4 if i == 5 else None) and r.record_type == ("revisit" if i == 5 else "response")
        assert r.payload_bytes == len((html[i] or "").encode())
        assert i == 5 or bytes(r.payload).decode() == (html[i] or "")


def test_archives_keep_repeated_rows_and_rows_without_id(spark, scratch):
    page = "<p>made up for this test</p>" * 9
    rows = [(1, page), (2, page), (2, page), (2, page + "other"), (None, page), (None, None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, html string").selectExpr("page_id", "null AS url", "html"), f"{scratch}/a")
    found = warc.read_archives(spark, f"{scratch}/a").collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in found) == [
        (0, 0, 0), (0, len(page), 0), (1, len(page), 0), (2, len(page), 1), (2, len(page), 1), (2, len(page) + 5, 0),
    ]


def test_damaged_records_are_refused():
    record = warc.write_record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc.read_record(record)["payload"] == b"payload"
    for damaged in (record[:-3], record.replace(b"payload\r\n", b"paxload\r\n"), b"WARC/0.1" + record[8:], b"junk"):
        with pytest.raises(ValueError):
            warc.read_record(damaged)


def test_classifiers_on_documents_held_out(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages_job(spark, tables).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    rows = quality.document_quality_job(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.98
    rows = toxicity.document_toxicity_job(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.toxic == r.predicted for r in rows]) > 0.93


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", 1, 1), (3, "12 !", 0, 0), (4, "word", None, 1)]])
def test_classifiers_without_training_rows(spark, scratch, rows):
    spark.createDataFrame([(i, t, None) for i, t, _, _ in rows], "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert {r.lang_pred for r in language.document_languages_job(spark, scratch).collect()} <= {"und"}
    for job in (quality.document_quality_job, toxicity.document_toxicity_job):
        found = job(spark, scratch).collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)


def test_classifiers_learn_from_long_documents(spark, scratch):
    # Word lists made up for this test, repeated to the length of a book.
    kinds = [("aa", "the quick brown fox jumps over it. ", 0), ("bb", "żółta gęś idzie ścieżką łąki. ", 1)]
    rows = [(i, (words + f"{i} ") * 1000 + "\n", lang, label) for i in range(60) for lang, words, label in [kinds[i % 2]]]
    documents = spark.createDataFrame([row[:3] for row in rows], "doc_id bigint, text string, lang string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, label, label) for i, _, _, label in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = language.document_languages_job(spark, scratch).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang, _ in rows}
    for job in (quality.document_quality_job, toxicity.document_toxicity_job):
        assert {r.doc_id: r.predicted for r in job(spark, scratch).collect()} == {i: label for i, _, _, label in rows}


def test_many_languages_share_the_sample(spark, monkeypatch):
    # Languages made up for this test: each has words of its own letters.
    monkeypatch.setattr(language, "LARGEST_SAMPLE", 200)
    rows = [(i, f"l{i % 20}", " ".join(chr(97 + i % 20) * (1 + (i + j) % 5) + "xyz" for j in range(30))) for i in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    assert len(language.sampled_counts(documents, "doc_id")) == 200
    found = language.identify_languages(documents).select("doc_id", "language.lang").collect()
    assert np.mean([r.lang == f"l{r.doc_id % 20}" for r in found]) > 0.98


def test_language_gradient_leads_to_the_least_loss():
    """Without penalties, the fitted weights are where the loss no longer falls."""
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(300, 4))
    labels = np.array([rng.choice(3, p=p) for p in language.softmax(rows @ rng.normal(size=(4, 3)))])
    weights, bias = language.fit_ftrl(rows, labels, 3, passes=300, batch=300, l1=0, l2=0)

    def loss(w, b):
        return -np.log(language.softmax(rows @ w + b)[np.arange(300), labels]).mean()

    least = loss(weights, bias)
    for i in range(4):
        for c in range(3):
            for step in (0.05, -0.05):
                moved = weights.copy()
                moved[i, c] += step
                assert loss(moved, bias) > least


def test_long_documents_fill_up_a_label(spark, monkeypatch):
    monkeypatch.setattr(training, "LONGER_TEXTS", 100)
    sizes = {0: [5, 6, 30, 40, 50, 60], 1: [300, 200], 2: [5] * 9 + [30]}
    rows = [(key, "x" * size, label) for key, (label, size) in enumerate((k, s) for k, own in sizes.items() for s in own)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    monkeypatch.setattr(training, "is_held_out", lambda key: F.lit(False))
    found = {}
    for r in training.labelled_texts(table.drop("label"), table.drop("text"), "doc_id", "label", 5, 10).collect():
        found.setdefault(r.label, []).append(len(r.text))
    assert {label: sorted(own) for label, own in found.items()} == {0: [5, 6, 30, 40], 1: [200], 2: [5] * 5}
