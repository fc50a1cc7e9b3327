"""Corpus operators against brute-force versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from acctpulse.llm import (
    decontamination, ngram_model, packing, quality_classifier, quality_rules, sharding, simhash, suffix_dedup,
    token_counts, toxicity,
)
from acctpulse.llm.hash_arrays import NO_FILE, Arrays, save

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return "".join(w + RANDOM.choice(["  ", "\n", ". "] + [" "] * 12) for w in RANDOM.choices(WORDS, k=n))


SHARED = prose(30)
#: Made-up texts: nulls, blanks, a repeated row, a null id, copies, a shared passage, non-ASCII text, a long one.
ROWS = [
    (1, prose(80)), (2, None), (3, ""), (4, " \n\t "), (5, "one"), (6, SHARED), (7, prose(40) + SHARED + prose(40)),
    (8, prose(9) + SHARED), (8, prose(12)), (None, prose(50)), (None, None), (9, "é ü ß  x 's <|endoftext|> y" * 9),
    (10, "again and again " * 60), (11, prose(60_000)), (12, "#" * 300), (12, "#" * 300),
]
ROWS += [(13 + i, ROWS[0][1]) for i in range(3)] + [(20 + i, prose(70)) for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    # The clashing names are columns that the operators use themselves.
    rows = [(i, t, "host" if (i or 0) % 3 else None, 0, 0, 0) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row int, bucket int, score int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def counted(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("core_rows", [suffix_dedup.CORE_ROWS, 3, 0])
def test_repeated_passages(docs, empty, core_rows):
    n, first = suffix_dedup.LENGTH, {}
    texts = [(i, (t or "").encode()) for i, t in ROWS]
    for i, t in texts:
        for j in range(len(t) - n + 1 if i is not None else 0):
            first[t[j : j + n]] = min(i, first.get(t[j : j + n], i))
    want = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        for j in range(len(t) - n + 1 if i is not None else 0):
            if first[t[j : j + n]] < i:
                gone[j : j + n] = b"\1" * n
        spans = len([p for p in bytes(gone).split(b"\0") if p])
        want[i, len(t), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()] += 1
    assert counted(suffix_dedup.removal_report(docs, suffix_dedup.find_repeats(docs, core_rows=core_rows)).collect()) == want
    assert suffix_dedup.removal_report(empty, suffix_dedup.find_repeats(empty)).count() == 0


def test_surroundings_of_a_common_line_spread_over_tasks(spark):
    line = "Read our terms of use and the privacy notice before you write to us."
    texts = [(i, f"{prose(12)}{i} {line} {i}{prose(12)}") for i in range(400)]
    repeats = suffix_dedup.find_repeats(spark.createDataFrame(texts, "doc_id long, text string"), buckets=8, core_rows=50)
    arrays = Arrays(repeats.folder)
    assert max(len(arrays.get(f"rows-{b}", 4)[0]) for b in range(8)) < 100
    assert sum(len(arrays.get(f"windows-{b}", 2)[0]) > 0 for b in range(8)) > 4


def test_many_buckets_need_few_open_files(spark, docs, tmp_path):
    """A large table has thousands of buckets, but a process may often open 1,024 files only."""
    few, many = (suffix_dedup.find_repeats(docs, buckets=n) for n in (16, 600))
    want = counted(suffix_dedup.removal_report(docs, few).collect())
    assert counted(suffix_dedup.removal_report(docs, many).collect()) == want
    scores = lambda n: {r.doc_id: round(r.score, 9) for r in ngram_model.score_documents(docs, ngram_model.train(docs, buckets=n)).collect()}
    assert scores(16) == scores(600)
    for i in range(700):
        save(str(tmp_path), f"a-{i}", np.arange(i), np.arange(3.0))
    for most in (50_000 if NO_FILE else 500, 100):
        arrays, before = Arrays(str(tmp_path), most), len(os.listdir("/proc/self/fd"))
        for i in [*range(700), *range(700)]:
            a, b = arrays.get(f"a-{i}", 2)
            assert len(a) == i and b.tolist() == [0, 1, 2]
        assert len(os.listdir("/proc/self/fd")) < before + 510 and [len(x) for x in arrays.get("none", 3)] == [0, 0, 0]
        assert len(arrays.maps) <= most


def test_front_coded_runs_merge_in_order():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 3, (900, suffix_dedup.ROW)).astype(np.uint8) * (np.arange(suffix_dedup.ROW) > 70)
    runs = []
    for part in np.array_split(np.arange(900), 7):
        shared, rests, least = suffix_dedup.front_coded(rows[part].astype(np.uint8), part)
        runs.append((shared.tobytes(), rests, least.tolist()))
    merged = list(suffix_dedup.merge_runs(runs))
    assert [r for _, r, _ in merged] == sorted(r for _, r, _ in merged)
    assert {r for _, r, _ in merged} == {r.astype(np.uint8).tobytes() for r in rows}
    for (_, a, _), (same, b, _) in zip(merged, merged[1:]):
        assert same == len(os.path.commonprefix([a, b]))


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    encode = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    ids = {}
    for i, t in ROWS:
        ids.setdefault(i, []).append(np.array(encode.encode(t or "", add_special_tokens=False).ids + [1], np.uint32))
    assert sum(r.length for r in rows) == sum(len(x) for xs in ids.values() for x in xs)
    for r in rows:
        assert any(len(x) == r.doc_tokens and zlib.crc32(x[r.start : r.start + r.length]) == r.ids_crc32 for x in ids[r.doc_id])
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= packing.WINDOW
    assert sum(v < packing.WINDOW for v in places.values()) <= docs.rdd.getNumPartitions()
    assert packing.pack_documents(empty, path).count() == 0


def test_bm25_returns_the_document_with_the_same_rare_words():
    owner, words = np.repeat([0, 1, 2, 3], 4), np.array([1, 2, 8, 9, 1, 2, 5, 6, 1, 3, 8, 9, 1, 3, 5, 7], np.uint64)
    assert next(packing.Bm25(owner, words, 4).neighbours(0, np.array([False, True, True, True])))[0] == 2


def holds(text: str | None, item: str | None) -> bool:
    """Whether a text has 80% of an item's runs of five words (of all its words, if it has fewer), by plain search."""
    item, text = ((t or "").lower().split() for t in (item, text))
    k = min(5, len(item))
    runs = {" ".join(item[i : i + k]) for i in range(len(item) - k + 1)} if item else set()
    padded = f" {' '.join(text)} "
    return bool(item) and sum(f" {r} " in padded for r in runs) >= 0.8 * len(runs)


def test_leaks(spark, docs, empty):
    items = [(1, SHARED), (2, prose(30)), (3, None), (4, ""), (5, "one"), (6, " ".join(SHARED.split()[:26] + ["new"] * 4)), (None, SHARED), (1, SHARED)]
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as found", "'x' as doc_id")
    want = Counter((i, item) for i, t in ROWS for item, text in items if holds(t, text))
    assert counted(decontamination.find_leaks(docs, bench).select("doc_id", "item_id").collect()) == want
    assert {(7, 1), (8, 1), (7, 6), (5, 5)} <= set(want)
    clean = [i for i, t in ROWS if not any(holds(t, text) for _, text in items)]
    left = decontamination.drop_leaking(docs, bench)
    assert Counter(r.doc_id for r in left.collect()) == Counter(clean) and left.columns == docs.columns
    assert decontamination.find_leaks(empty, bench).count() == 0 and decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_inside_long_texts(spark):
    items = [(1, "Capital of France"), (2, "capital of"), (3, "France."), (4, "of France in spring now")]
    texts = [(1, f"{prose(5000)} the capital  of\nFRANCE in {prose(3000)}"), (2, "capital of France"), (3, "of France capital"), (4, "France")]
    found = decontamination.find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 2), (2, 1), (2, 2)}


def test_a_large_benchmark_takes_one_pass_over_the_documents(spark, docs):
    bench = spark.range(20_000).selectExpr("id as item_id", "concat('item ', id, repeat(concat(' word', id), 100)) as text")
    found = decontamination.find_leaks(docs, bench)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == 0


def components_of(values: np.ndarray, bits: int) -> list[int]:
    label = list(range(len(values)))
    for _ in values:
        for i, v in enumerate(values):
            near = np.flatnonzero(np.bitwise_count(values ^ v) <= bits)
            label[i] = min(label[j] for j in near)
    return label


@pytest.mark.parametrize("max_group", [1 << 20, 3])
def test_trie_join_finds_all_components(spark, max_group):
    rng = np.random.default_rng(1)
    values = [int(x) for x in rng.integers(0, 2**63, 12, dtype=np.uint64)]
    while len(values) < 160:
        v = values[rng.integers(0, len(values))]
        for b in rng.integers(0, 64, rng.integers(1, 5)):
            v ^= 1 << int(b)
        values.append(v)
    values = np.unique(np.array(values, np.uint64))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    label = list(range(len(values)))
    edges = [(place[r.a], place[r.b]) for r in simhash.links(table, 3, max_group).collect()]
    for _ in values:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components_of(values, 3)


def test_near_groups(docs, empty):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert {(1, 1), (13, 1), (14, 1), (15, 1), (2, 2), (3, 2), (4, 2), (None, 2)} <= groups
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {1, 2} <= {r.doc_id for r in kept.collect()}
    assert not {13, 14, 15, 3, 4} & {r.doc_id for r in kept.collect()}
    assert simhash.near_groups(empty).count() == 0


def test_fingerprints_equal_a_count_of_bits(spark):
    texts = [None, "", " \t\n", "One", "one two", "one two three", "One  TWO\x0bthree four", "a b " * 700, "é É x y z", prose(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in simhash.near_groups(docs).collect():
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fp % 2**64 == want


def test_one_row_of_each_group_stays(spark):
    a, b, c = prose(80), prose(80), prose(80)
    rows = [(1, a, 0), (1, b, 1), (2, a, 2), (2, c, 3), (3, c, 4), (None, c, 5), (4, None, 6), (None, "", 7), (1, b, 8), (1, b, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = sorted((r.doc_id, r.text) for r in simhash.keep_one_of_each(docs.selectExpr("*", "1 as root", "2 as copies")).collect())
    assert kept == sorted([(1, a), (1, b), (2, c), (4, None)])


def test_quality_measures(docs, empty):
    want = Counter()
    for i, t in ROWS:
        text = t or ""
        w, seen, repeated = text.encode().split(), set(), 0
        windows = Counter(tuple(w[j : j + 8]) for j in range(len(w) - 7))
        cover = {j + k for j in range(len(w) - 7) if windows[tuple(w[j : j + 8])] > 1 for k in range(8)}
        for line in text.encode().split(b"\n"):
            if line.split():
                repeated += line in seen
                seen.add(line)
        failed = len(w) < 20 or 100 * len(cover) > 30 * len(w)
        want[i, len(w), sum(len(x.decode()) for x in w), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(cover), failed] += 1
    got = quality_rules.judge(docs)
    assert counted(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()) == want
    assert got.where("kept and base_failed").count() == 0 and quality_rules.judge(empty).count() == 0


def test_a_bad_host_loses_its_good_documents(spark):
    rows = [(i, prose(40) if i % 10 == 0 or host != "bad" else "short", host) for i, host in enumerate(["bad", "fine", "good"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    hosts = {r.source for r in quality_rules.keep_good(table).select("source").distinct().collect()}
    assert hosts == {"fine", "good"}


def test_shards_are_even_and_move_little(docs, empty):
    placed = sharding.shard_documents(docs, 5).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == len(ROWS) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(empty, 5).count() == 0

    def homes(shards: int) -> dict[int, int]:
        owners = [s for _, s in sharding.ring(shards)]
        places = [p for p, _ in sharding.ring(shards)]
        keys = np.random.default_rng(2).integers(0, 1 << 32, 20_000)
        arc = np.searchsorted(places, keys) % len(places)
        plan = sharding.spill_plan(Counter(arc.tolist()), owners, shards)
        order, rank, found = np.argsort(arc, kind="stable"), Counter(), {}
        stretches = {}
        for a, lo, hi, shard, _ in plan:
            stretches.setdefault(a, []).append((lo, hi, shard))
        for i in order.tolist():
            a = int(arc[i])
            found[i] = next(s for lo, hi, s in stretches[a] if lo <= rank[a] < hi)
            rank[a] += 1
        return found

    before, after = homes(10), homes(11)
    assert sum(before[i] != after[i] for i in before) < 0.2 * len(before)  # a ninth is the least


def test_token_counts(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path)
    length = lambda t: len(encode.encode(t, add_special_tokens=False))
    want = Counter((i, len((t or "").encode()), length(t or "")) for i, t in ROWS)
    assert counted(token_counts.count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens").collect()) == want
    for text in ("a" * 3000, prose(400), " \n " * 500 + "x<|endoftext|>" * 200, "naïve   text's " * 90):
        assert token_counts.count_in_chunks(text, encode, chunk=100, overlap=4) == length(text)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_language_model_is_a_distribution(docs, empty):
    model = ngram_model.train(docs, buckets=3)
    ids = np.arange(model.n_words + 2, dtype=np.uint64)
    ids = ids[ids != model.n_words]
    for before in (0, 5, model.n_words // 2, model.n_words):
        assert ngram_model._probabilities((np.uint64(before) << np.uint64(32)) | ids, model).sum() == pytest.approx(1)
    seen = {r.doc_id: r.score / r.n_tokens for r in ngram_model.score_documents(docs, model).collect()}
    assert seen[1] > np.log10(1 / 400) and seen[2] <= 0
    assert ngram_model.score_documents(docs, ngram_model.train(empty)).count() == len(ROWS)


def test_word_counts_and_base_scores_by_hand(spark, docs):
    """Tokens, known tokens and single-word scores against plain counting over other training rows."""
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    learnt = [(1, "The cat saw the dog"), (2, "a Cat"), (2, "a Cat"), (None, None), (3, ""), (4, "é É \x0b x" * 50)]
    counts = Counter(w for _, t in learnt for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    model = ngram_model.train(spark.createDataFrame(learnt, "doc_id long, text string"), buckets=5)
    assert (model.n_tokens, model.n_words) == (n, v)
    texts = [(i, t) for i, t in enumerate([*(t for _, t in learnt), *(t for _, t in ROWS), "the the unseen CAT"])]
    for r in ngram_model.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), model).collect():
        own = tokens(texts[r.doc_id][1])
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in own))


def labelled(spark, column: str, bad):
    """Made-up documents with labels; ``bad`` spoils the text of every third."""
    texts = [(i, bad(prose(60)) if i % 3 == 0 else prose(60)) for i in range(600)] + [(None, None), (9999, "")]
    labels = spark.createDataFrame([(i, i % 3 == 0, i % 3 != 0) for i in range(600)], "doc_id long, toxic boolean, quality boolean")
    table = spark.createDataFrame(texts, "doc_id long, text string")
    return table, labels.selectExpr("doc_id", "cast(toxic as int) toxic", "cast(quality as int) quality")


def accuracy(scored, wanted) -> float:
    rows = [r for r in scored.where("held_out and doc_id < 600").collect()]
    return sum(r.predicted == wanted(r.doc_id) for r in rows) / len(rows)


def test_toxic_words_are_learnt(spark):
    table, labels = labelled(spark, "toxic", lambda t: t + RANDOM.choice(["vilest", "nastier"]) + " end")
    scored = toxicity.score_documents(table, toxicity.train(table, labels))
    assert accuracy(scored, lambda i: int(i % 3 == 0)) > 0.95 and scored.count() == 602
    assert toxicity.score_documents(table, toxicity.train(table, labels.limit(0))).where("predicted = 1").count() == 0


def test_poor_quality_is_learnt(spark):
    table, labels = labelled(spark, "quality", lambda t: t.replace(" ", " | ").upper())
    vectors = quality_classifier.word_vectors(table)
    scored = quality_classifier.score_documents(table, vectors, quality_classifier.train(table, labels, vectors))
    assert accuracy(scored, lambda i: int(i % 3 != 0)) > 0.95 and scored.count() == 602
    unknown = quality_classifier.train(table, labels.limit(0), vectors)
    assert quality_classifier.score_documents(table.limit(0), vectors, unknown).count() == 0


def test_packing_finds_the_best_matches():
    """Neighbours come in the order of BM25 scores worked out pair by pair."""
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 60, rng.integers(1, 40)).tolist() for _ in range(90)]
    owner = np.repeat(np.arange(90), [len(t) for t in texts])
    index = packing.Bm25(owner, np.array(sum(texts, []), np.uint64), 90)
    df, mean = Counter(w for t in texts for w in set(t)), len(owner) / 90
    idf = {w: np.log(1 + (90 - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    for seed in range(90):
        free = np.arange(90) % 7 != seed % 7
        score = {}
        for d in np.flatnonzero(free).tolist():
            norm = 1.2 * (0.25 + 0.75 * len(texts[d]) / mean)
            score[d] = sum(idf[w] * 2.2 * texts[d].count(w) / (texts[d].count(w) + norm) for w in set(texts[seed]) & set(texts[d]))
        found = np.concatenate([*index.neighbours(seed, free, 5), np.zeros(0, int)]).tolist()
        assert sorted(found) == [d for d, s in score.items() if s > 0]
        assert [score[d] for d in found] == pytest.approx(sorted((s for s in score.values() if s > 0), reverse=True))


def test_hosts_that_mostly_fail_lose_their_good_documents(spark):
    """One host fails nearly always, one hardly ever, and one has a single bad document, which proves little."""
    good, bad = (lambda: prose(60)), (lambda: "too short")
    rows = [("spam", bad() if i else good()) for i in range(40)] + [("news", good() if i else bad()) for i in range(40)]
    rows += [("new", bad())] + [(f"site{i}", good()) for i in range(40) for _ in range(3)] + [(None, good())]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    judged = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    kept = {i for i, r in judged.items() if r.kept}
    assert kept == {i for i, (h, t) in enumerate(rows) if t != "too short" and h != "spam"}
    rate = {h: judged[i].host_failure_rate for i, (h, _) in enumerate(rows)}
    assert 0.8 < rate["spam"] < 39 / 40 and 0 < rate["news"] < 0.1 and rate["news"] < rate["new"] < 0.9
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == kept
