"""The corpus operators on small rows: results against brute force, and odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import decontaminate, exactdedup, linededup, nearjoin, packing, personaldata, quality, rangecoder, sharding, tokenstore, toxicity
from shopflow.llm.components import components
from shopflow.llm.tokens import default_vocabulary, word_tokenizer

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, text_key STRING, row STRING, kept STRING, bucket STRING"
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choice("abcdefghiklmnoprstu") for _ in range(DRAW.randint(2, 9))) for _ in range(3000)]


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def table(spark, texts, ids=None):
    """Documents with nulls elsewhere and columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, None, None, "x", "x", "x", "x") for i, t in zip(ids, texts, strict=True)], SCHEMA)


BASE = prose(200, 1)
#: Empty, null, tiny, repeated and very long texts, and rows without an id or with the same one.
ODD = [None, "", " \n ", "a", "a", BASE, BASE, BASE.replace(BASE.split()[90], "changed"), prose(30_000, 2), "é ß 漢字 \U0001f600 ?!", prose(60, 3), prose(60, 4)]
ODD_IDS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, None, 10]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD + [BASE], ODD_IDS + [5])


@pytest.fixture(scope="module")
def nothing(spark):
    return table(spark, [])


def test_components_follow_chains(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 102), (102, 101), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()))
    assert found == {k: 1 for k in range(2, 41)} | {101: 100, 102: 100}


def test_near_duplicates_against_brute_force(spark):
    texts = []
    for seed in range(12):
        own = prose(120, 100 + seed).split()
        texts += [" ".join(own)]
        for edits in range(1, 6):
            for k in range(edits):
                own[k * 20 + edits] = f"new{seed}x{edits}x{k}"
            texts.append(" ".join(own).upper() if edits % 2 else " ".join(own))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    links = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    found = {r.doc_id: r for r in nearjoin.near_duplicates(table(spark, texts)).collect()}
    assert [found[i].links for i in range(len(texts))] == links and sum(links) > 20


def test_near_duplicates_of_odd_rows(spark, odd, nothing):
    found = nearjoin.near_duplicates(odd).collect()
    assert len(found) == len(ODD) + 1
    assert {r.class_id for r in found if r.doc_id in (5, 6, 7)} == {5}
    kept = nearjoin.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.doc_id is not None) == [(False, i) for i in (0, 2, 3, 5, 8, 9, 10)]
    assert kept.where("doc_id IS NULL").count() == 1
    assert nearjoin.near_duplicates(nothing).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(nearjoin, "BUCKET", 4)
    own = prose(100, 9).split()
    texts = [" ".join([*own[:k], f"new{k}", *own[k + 1 :]]) for k in range(0, 100, 4)] + [prose(100, 50 + k) for k in range(5)]
    found = {r.doc_id: r for r in nearjoin.near_duplicates(table(spark, texts)).collect()}
    assert {found[k].class_id for k in range(25)} == {0} and all(found[k].links >= 24 for k in range(2, 24))
    assert [found[k].links for k in range(25, 30)] == [0] * 5


def test_links_of_a_large_class_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearjoin, "BLOCK_SETS", 8)
    own, draw, texts = prose(200, 70).split(), random.Random(5), []
    for k in range(60):
        words = list(own)
        for i in draw.sample(range(200), k % 7):
            words[i] = f"new{k}x{i}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    distinct = {t: s for t, s in zip(texts, sets, strict=True)}
    links = [sum(t != u and len(s & v) >= 0.8 * len(s | v) for u, v in distinct.items()) for t, s in zip(texts, sets, strict=True)]
    found = {r.doc_id: r for r in nearjoin.near_duplicates(table(spark, texts)).collect()}
    assert [found[k].links for k in range(60)] == links and max(links) > 30
    joined = {0}
    while more := {k for k in range(60) if k not in joined and any(len(sets[k] & sets[j]) >= 0.8 * len(sets[k] | sets[j]) for j in joined)}:
        joined |= more
    assert {k for k in range(60) if found[k].class_id == 0} == joined


def test_benchmark_items_are_found(spark, odd, nothing):
    items = [(k, prose(30, 500 + k)) for k in range(10)] + [(10, None), (11, "too short")]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    reworded = items[3][1].split()
    reworded[4] = reworded[17] = "other"
    texts = [f"{prose(300, 600)} {items[2][1].upper()}. {prose(41, 601)}", " ".join(reworded), *(prose(200, 700 + k) for k in range(20)), None, ""]
    docs = table(spark, texts)
    found = {r.doc_id: r.item_ids for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {0: [2], 1: [3]}
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts) - 2
    assert decontaminate.contaminated(nothing, benchmark).count() == 0
    assert decontaminate.contaminated(odd, benchmark.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(0, "Who wrote Hamlet?"), (1, "who wrote"), (2, "the capital of all of Peru"), (3, "?!")], "item_id BIGINT, text STRING")
    texts = ["", f"{prose(40, 1)} who wrote, hamlet", "Hamlet who", "wrote Hamlet", "the capital of Peru", "so THE capital of all of Peru.", None]
    found = {r.doc_id: r.item_ids for r in decontaminate.contaminated(table(spark, texts), benchmark).collect()}
    assert found == {1: [0, 1], 5: [2]}


def test_reworded_items_against_brute_force(spark):
    items = [(k, prose(8 + k % 40, 2000 + k)) for k in range(120)]
    texts, draw = [], random.Random(7)
    for k, text in items:
        words = text.split()
        changed = range(len(words) // 5) if k % 2 else draw.sample(range(len(words)), len(words) * (k % 5) // 16)
        for i in changed:
            words[i] = draw.choice(WORDS)
        texts.append(f"{prose(40 + k % 8, 3000 + k)} {' '.join(words)} {prose(50, 4000 + k)}")
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = {(r.doc_id, i) for r in decontaminate.contaminated(table(spark, texts), benchmark).collect() for i in r.item_ids}
    shingler = decontaminate.Shingler()
    words, bounds = shingler.words(texts)
    known = decontaminate.index_items(items, np.zeros((decontaminate.TERMS + 1, decontaminate.DIMENSIONS), np.float32))[0]
    held = {(k, item.item_id) for k in range(len(texts)) for item in known if item.held_by(words[bounds[k] : bounds[k + 1]].tolist())}
    assert len(held) > 90 and len(held & found) >= 0.98 * len(held)


def test_items_are_indexed_to_their_last_word():
    latent = np.ones((decontaminate.TERMS + 1, decontaminate.DIMENSIONS), np.float32)
    _, _, owner, first, _ = decontaminate.index_items([(0, prose(31, 1)), (1, prose(9, 2)), (2, prose(7, 3))], latent)
    assert list(zip(owner.tolist(), first.tolist(), strict=True)) == [(0, 0), (0, 8), (0, 15), (1, 0)]


def test_common_subsequence_against_the_table_method():
    draw = random.Random(3)
    for _ in range(200):
        a, b = ([draw.randint(1, 6) for _ in range(draw.randint(1, 20))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert decontaminate.Item(0, a, []).common(b) == best[-1, -1]


def test_personal_data_spans(spark, nothing):
    # All addresses and numbers are made up for the test.
    texts = ["Write to ann.lee@mail.example.com, or 10.0.0.1 and 300.1.1.1", "call +49 (30) 555-01234 now", "4111 1111 1111 1111", "4111 1111 1111 1112", None, "é@x.y a@b.c_d@e.f"]
    docs = table(spark, texts * 6, range(len(texts) * 6))
    found = {r.doc_id: r for r in personaldata.find_personal_data(docs, personaldata.train(docs)).collect()}
    assert [found[i].found for i in range(6)] == ["email:9:33,ip:38:46", "phone:5:23", "card:0:19", "", "", "email:6:11,email:11:17"]
    assert all(set(r.found.split(",")) <= set(r.spans.split(",")) or not r.found for r in found.values())
    assert personaldata.train(nothing) is None
    assert personaldata.find_personal_data(nothing, None).count() == 0


def test_exact_duplicates(odd, nothing):
    found = exactdedup.exact_duplicates(odd).collect()
    assert len(found) == len(ODD) + 1
    groups = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found}
    assert {(0, 1, 2, False), (1, 1, 2, True), (3, 4, 2, False), (5, 6, 3, False), (6, 6, 3, True), (7, 7, 1, True)} <= groups
    assert exactdedup.exact_duplicates(nothing).count() == 0


def test_shards_hold_every_row_once(spark, odd, nothing):
    rows = odd.union(table(spark, [prose(50, k) for k in range(400)], range(100, 500)))
    found = sharding.kd_shards(rows, 4).collect()
    assert len(found) == rows.count()
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert len({r.shard for r in found if r.doc_id in (5, 6)}) == 1
    assert sharding.kd_shards(nothing, 4).count() == 0


def test_packing_covers_every_token(odd, nothing):
    pieces = packing.pack_documents(odd.where("doc_id != 5"), default_vocabulary()).collect()
    tokenizer = word_tokenizer(default_vocabulary()).tokenizer
    for name, text in zip(ODD_IDS, ODD, strict=True):
        if name in (None, 5):
            continue
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == name)
        ids = np.frombuffer(b"".join(i for _, i in own), np.uint32).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False)) and sum(own[-1]) <= 4096
    assert packing.pack_documents(nothing, default_vocabulary()).count() == 0


def test_range_coder_round_trips():
    draw = np.random.default_rng(1)
    for size in (0, 1, 2047, 2048, 9000):
        for ids in (draw.integers(0, 1 << 18, size), np.zeros(size, int), draw.integers(0, 5, size)):
            data, sizes = rangecoder.encode(ids.astype(np.uint32))
            assert (rangecoder.decode(data, sizes, size) == ids).all()


def test_token_store_reads_back_what_was_written(spark, odd, scratch_dir):
    tokenstore.write_tokens(odd, f"{scratch_dir}/tokens", default_vocabulary())
    rows = sorted(tokenstore.read_tokens(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    assert len(rows) == len(ODD) + 1
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))
    ids = [r.doc_id for r in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_recurring_lines_leave_all_but_one_document(spark, odd, nothing):
    line = "Printed on page {} of the yearly report by the same press"
    texts = [f"{prose(20, k)}\n{line.format(k)}\n{prose(20, 90 + k)}" for k in range(6)]
    found = sorted(linededup.drop_recurring_lines(table(spark, texts)).collect())
    assert [r.dropped_lines for r in found] == [0, 1, 1, 1, 1, 1]
    assert found[1].text == texts[1].replace(line.format(1) + "\n", "")
    kept = linededup.drop_recurring_lines(odd)
    assert kept.columns == [*odd.columns, "dropped_lines"] and kept.count() == odd.count()
    assert linededup.drop_recurring_lines(nothing).count() == 0


@pytest.mark.parametrize("count", [20, 400])
def test_repeated_field_values_share_a_template_at_any_size(spark, count):
    line = "This page was last changed by user{} in the year of{} or before"
    docs = table(spark, [line.format(k % 5, k // 5 % 4) for k in range(count)])
    found = linededup.drop_recurring_lines(docs)
    assert [r.doc_id for r in found.where("dropped_lines = 0").collect()] == [0]


def test_lines_of_marks_alone_stay(spark):
    texts = [f"{prose(20, k)}\n}}\n-----\nHome" for k in range(5)]
    found = sorted(linededup.drop_recurring_lines(table(spark, texts)).collect())
    assert [r.text for r in found] == [texts[0], *(t.removesuffix("\nHome") for t in texts[1:])]


def test_short_lines_recur_by_all_their_words(spark):
    texts = [f"Home\n\n{prose(20, k)}\nAll rights reserved.\nPage {k} of 9" for k in range(4)]
    found = sorted(linededup.drop_recurring_lines(table(spark, texts)).collect())
    assert [r.text for r in found] == [texts[0], *(f"\n{prose(20, k)}\nPage {k} of 9" for k in range(1, 4))]


@pytest.mark.parametrize("job,label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_classifiers_on_held_out_documents(spark, job, label):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    found = job(spark, tables).where("held_out").join(labels, "doc_id").where("label IS NOT NULL")
    right, count = found.agg(F.sum((F.col("predicted") == F.col("label")).cast("int")), F.count(F.lit(1))).first()
    assert count > 50 and right / count >= 0.9


def test_classifiers_score_odd_rows(spark, odd):
    labelled = spark.createDataFrame([(k, prose(40, k) + " vile" * (k % 2), k % 2) for k in range(200)], "doc_id BIGINT, text STRING, label INT")
    for found in (quality.score_quality(odd, quality.train(labelled)), toxicity.score_toxicity(odd, toxicity.train(labelled))):
        scores = [r.score for r in found.collect()]
        assert len(scores) == len(ODD) + 1 and all(0 <= s <= 1 for s in scores)
    good = quality.accepted(odd, quality.train(labelled.limit(0)))
    assert good.columns == odd.columns


def test_nearest_examples_against_all_cosines():
    draw = np.random.default_rng(8)
    vectors = draw.random((700, 40)) * (draw.random((700, 40)) < 0.1)
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True)) + 1e-12
    index = toxicity.BlockMaxIndex(vectors, (draw.random(700) < 0.3).astype(float), np.array([str(k) for k in range(700)], object))
    places = {name: k for k, name in enumerate(index.ids)}
    for own in vectors[:100]:
        terms = np.flatnonzero(own)
        at, cosines = index.nearest(terms, own[terms])
        every = np.array([vectors[int(name)] @ own for name in places])
        best = np.sort(every[every > 0])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(cosines, best) and np.allclose(every[at], cosines)


@pytest.mark.parametrize("labels", [[], [1], [0, 0], [0, 1, 1, 0]])
def test_toxicity_with_too_few_examples_is_their_share(spark, odd, labels):
    rows = [(k, prose(20, k), label) for k, label in enumerate(labels)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, label INT"))
    scores = {r.score for r in toxicity.score_toxicity(odd, model).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_token_ids_of_random_strings():
    own = word_tokenizer(default_vocabulary())
    draw = random.Random(12)
    letters = ["İ", "ı", "ß", "é", "e\u0301", "Σ", "ς", "a", "Z", "'s", "7", "漢", "\U0001f600", " ", "\n", *".,;:!?*$%&#|'-_"]
    texts = ["MİLLETVEKİLLERİ, CUMHURİYETİ!"] + ["".join(draw.choice(letters) for _ in range(draw.randint(1, 12))) for _ in range(4000)]
    ids, lengths = own.encode(texts)
    found = np.split(ids, np.cumsum(lengths)[:-1])
    wrong = [t for t, got in zip(texts, found, strict=True) if got.tolist() != own.tokenizer.encode(t, add_special_tokens=False).ids]
    assert not wrong


def test_stored_ids_are_the_tokenizers(spark, odd, scratch_dir):
    tokenstore.write_tokens(odd.where("doc_id != 5"), f"{scratch_dir}/tokens", default_vocabulary())
    tokenizer = word_tokenizer(default_vocabulary()).tokenizer
    texts = dict(zip(ODD_IDS, ODD, strict=True))
    for row in tokenstore.read_tokens(spark, f"{scratch_dir}/tokens").where("doc_id IS NOT NULL").collect():
        want = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [tokenstore.END_ID]
        assert np.frombuffer(bytes(row.ids), np.uint32).tolist() == want


@pytest.mark.parametrize("count,segments", [(3, [3]), (13, [13]), (17, [10, 7]), (23, [10, 13])])
def test_a_short_last_segment_joins_the_one_before(spark, scratch_dir, monkeypatch, count, segments):
    monkeypatch.setattr(tokenstore, "SEGMENT_CHARS", 1000)
    monkeypatch.setattr(tokenstore, "chunks", lambda texts: [(k, k + 1) for k in range(len(texts))])
    tokenstore.write_tokens(table(spark, ["a" * 100] * count), f"{scratch_dir}/tokens", default_vocabulary())
    rows = spark.read.parquet(f"{scratch_dir}/tokens").orderBy("part", "segment").collect()
    assert [len(r.doc_ids) for r in rows] == segments
    assert tokenstore.read_tokens(spark, f"{scratch_dir}/tokens").count() == count


def test_a_damaged_block_leaves_the_others_whole():
    # The damaged bytes are made up for the test.
    ids = np.random.default_rng(2).integers(0, 49152, 9000).astype(np.uint32)
    data, sizes = rangecoder.encode(ids)
    found = rangecoder.decode(b"\xff" * 200 + data[200:], sizes, len(ids))
    assert (found[:2048] != ids[:2048]).any() and (found[2048:] == ids[2048:]).all()


def test_a_damaged_block_is_named(spark, odd, scratch_dir):
    tokenstore.write_tokens(odd, f"{scratch_dir}/tokens", default_vocabulary())
    segments = spark.read.parquet(f"{scratch_dir}/tokens")
    damaged = F.transform("checks", lambda check, n: F.when(n == 1, check + 1).otherwise(check))
    segments.withColumn("checks", damaged).write.parquet(f"{scratch_dir}/damaged")
    with pytest.raises(Exception, match=r"blocks \[1\] of segment"):
        tokenstore.read_tokens(spark, f"{scratch_dir}/damaged").collect()


@pytest.mark.parametrize("kind,text,want", [
    (2, "4111 1111 1111 1112", []), (2, "4111 1111 1111 1111 5500-0000-0000-0004", [(0, 19), (20, 39)]), (2, "12 4111111111111111", [(3, 19)]),
    (3, "0171 555 01234", [(0, 14)]), (3, "555 012", []), (1, "10.0.0.300", []), (1, "10.0.0.3", [(0, 8)]), (0, "ann@mail", [(0, 8)]), (0, "@mail", []),
])
def test_tagged_spans_keep_the_rules_of_their_kind(kind, text, want):
    # All numbers are made up for the test.
    assert [(a, b) for a, _, b in personaldata.checked(text, 0, kind, len(text))] == want
