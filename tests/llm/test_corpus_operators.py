"""Corpus operators against plain versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from valustream.llm import language, line_crf, line_rules, minhash_groups, mixing, ngram_model, packing, page_text, repeats, vector_links
from valustream.llm.components import connected_components

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    base, passage = _words(rng, 120).split(), _words(rng, 90)
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (5, 60, 100)]
    return [" ".join(base), *near, " ".join(base), None, "", " \n\t ", "one", "two words", "x" * 3000, "again and " * 300, passage + " " + _words(rng, 40),
            _words(rng, 30) + "\n" + passage, "Ünï cödé　wörds here <|endoftext|> ok.", _words(rng, 9000), *[_words(rng, 60) for _ in range(20)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """One row has no id and no source, and one row is repeated."""
    rows = [(i, t, "en", f"s{i % 4}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, "no id here", None, None, None)], COLUMNS).repartition(3)


def _tokens(text):
    return (text or "").encode().lower().split()


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (5, 5)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 9: 1, 20: 20, 21: 20, 5: 5}


def test_growing_tables_are_not_broadcast(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    vectors = spark.createDataFrame([(i, [1.0, i / 100], 1) for i in range(4)], "vec_id long, embedding array<double>, label int")
    for df in (connected_components(edges), vector_links.similar_vectors(vectors)):
        assert df.count() and "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates(docs, texts):
    sets = [set(zip(w, w[1:], w[2:], strict=False)) if len(w := _tokens(t)) > 2 else {tuple(w)} - {()} for t in texts]
    want = list(range(len(texts)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    want[i] = want[j] = min(want[i], want[j])
    rows = minhash_groups.near_duplicate_groups(docs, words=3, percent=85).collect()
    assert len(rows) == len(texts) + 2
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id]) for r in rows if r.doc_id is not None)
    left = minhash_groups.without_near_duplicates(docs, words=3, percent=85)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([None, *sorted(set(want))])


def test_pairs_just_at_the_threshold_are_found(spark):
    """Each pair shares 8 of 10 words."""
    rows = [(2 * i + k, " ".join([*(f"w{i}x{j}" for j in range(8)), f"own{i}x{k}"])) for i in range(4000) for k in (0, 1)]
    groups = minhash_groups.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=80)
    assert groups.where("kept").count() == 4000


def test_repeated_passages(docs, texts):
    raw, length, seen = [(t or "").encode() for t in texts], 400, Counter()
    raw.append(raw[20])
    for t in raw:
        seen.update(t[p : p + length] for p in range(len(t) - length + 1))
    want = {}
    for i, t in enumerate(raw[:-1]):
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = True
        want[i] = (len(t), int(gone.sum()), hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~gone])).hexdigest())
    rows = repeats.without_repeats(docs, length, keep_first=False).withColumn("h", F.sha2("kept", 256)).where("doc_id IS NOT NULL").collect()
    assert all((r.n_bytes, r.n_removed, r.h) == want[r.doc_id] for r in rows)
    first = {r.doc_id: r.n_removed for r in repeats.without_repeats(docs, length).collect()}
    assert first[12] == 0 and first[13] >= length


@pytest.mark.parametrize("keep_first", [True, False])
def test_a_passage_in_very_many_texts_is_found_by_digests(spark, monkeypatch, keep_first):
    rng = random.Random(11)
    passage = _words(rng, 110)
    rows = [(i, f"{_words(rng, 30)} {passage} {_words(rng, 30)}") for i in range(12)]
    rows += [rows[3], (None, passage + " and " + passage), (20, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    result = lambda: Counter((r.doc_id, bytes(r.kept), r.n_removed) for r in repeats.without_repeats(docs, keep_first=keep_first).collect())
    want, calls, equal_windows = result(), [], repeats._equal_windows
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 1000)
    monkeypatch.setattr(repeats, "_equal_windows", lambda own, *rest: calls.append(own.count()) or equal_windows(own, *rest))
    assert result() == want and calls[0] >= 12


def test_one_of_equal_rows_keeps_its_passage(spark):
    rng = random.Random(10)
    one, two, short = _words(rng, 150), _words(rng, 150), _words(rng, 20)
    rows = [(1, one), (1, one), (1, one), (2, one + " " + short), (None, two), (None, two), (3, short), (3, short)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in got) == Counter(
        [(1, one), (1, ""), (1, ""), (2, " " + short), (None, two), (None, ""), (3, short), (3, short)])


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        if i != 20:  # the repeated row
            assert sum((p for _, p in sorted(pieces[i])), []) == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    for own in sequences.values():
        total = sum(n for _, n in own)
        assert total <= 4096 and total & (total - 1) == 0
        assert sorted(o for o, _ in own) == [sum(n for o, n in own if o < at) for at in sorted(o for o, _ in own)]


def test_packing_retrieves_by_every_token_of_the_seed():
    rng = np.random.default_rng(6)
    docs = [rng.integers(0, 900, n).astype(np.uint16) for n in rng.integers(50, 600, 40)]
    mean, want = np.mean([len(d) for d in docs]), np.zeros(40)
    for token in set(docs[0].tolist()):
        holders = sum(token in d for d in docs)
        for k, d in enumerate(docs):
            n = (d == token).sum()
            want[k] += np.log1p((40 - holders + 0.5) / (holders + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(d) / mean))
    assert packing.Bm25Index(docs).scores(docs[0]) == pytest.approx(want)


def test_packing_forgets_used_documents_without_changing_scores():
    rng = np.random.default_rng(7)
    docs = [rng.integers(0, 900, n).astype(np.uint16) for n in rng.integers(50, 600, 40)]
    index, wanted = packing.Bm25Index(docs), np.arange(40) % 3 > 0
    before, size = index.scores(docs[0]), len(index.doc)
    index.keep(wanted)
    assert index.scores(docs[0]).tolist() == np.where(wanted, before, 0).tolist() and len(index.doc) < size


def test_plain_words_skip_the_normaliser(monkeypatch):
    """Runs of letters and marks get the ids that the tokenizer gives the whole text."""
    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = "Größe, naïve... señor! a_b-c [x]{y}~ \\ èèère.%%%"
    odd = "don't rock'n'roll 'll É ÷ e\u0301 ﬁ 1a2b <|endoftext|> a<b µ \x7f"  # made up to hold every exception
    want = [np.array([*words.tokenizer.encode(t, add_special_tokens=False).ids, 2], np.uint16).tobytes() for t in (plain, odd)]
    assert words.encode([plain, odd], 2) == want
    monkeypatch.setattr(words, "tokenizer", None)
    words.known.clear()
    assert words.encode([plain], 2) == want[:1]


def test_many_new_words_take_few_calls_of_the_tokenizer(monkeypatch):
    """Words with digits, marks and accents share calls, and each keeps its own ids."""
    words, calls = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    rng = np.random.default_rng(9)
    text = " ".join("".join(rng.choice(list("abcdehinorstéß019.,-"), n)) for n in rng.integers(1, 30, 3000)) + " " + "ab" * 2000
    want = np.array([*words.tokenizer.encode(text, add_special_tokens=False).ids, 2], np.uint16).tobytes()
    monkeypatch.setattr(words, "tokenizer", None)
    learn = words._word_ids
    monkeypatch.setattr(words, "_word_ids", lambda *args: calls.append(1) or learn(*args))
    assert words.encode([text], 2) == [want] and len(calls) == 1
    assert words.encode([None, "", " "], 2) == [b"\x02\x00"] * 3 and words.encode([], 2) == []


def test_the_nearest_documents_fill_the_space():
    rng = np.random.default_rng(10)
    for space in (1, 300, 5000, 10**6):
        scores, lengths = rng.integers(0, 50, 2000).astype(float), rng.integers(1, 20, 2000)
        near = np.argsort(-scores, kind="stable")
        want = near[: np.searchsorted(np.cumsum(lengths[near]), space) + 1]
        assert packing._nearest(scores, lengths, space).tolist() == want.tolist()


def test_a_word_is_learned_once_whatever_mark_follows():
    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "one, two. one. two, One two! one! isn't, isn't."
    assert words.encode([text], 2) == [np.array([*words.tokenizer.encode(text, add_special_tokens=False).ids, 2], np.uint16).tobytes()]
    assert set(words.known) == {b"one", b"two", b"isn't", b",", b".", b"!"}


def test_packing_brings_like_documents_together_from_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 100)
    rng = random.Random(8)
    topics = [_words(rng, 60).split() for _ in range(8)]
    rows = [(i, " ".join(rng.choices(topics[i % 8], k=40))) for i in range(800)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    met = defaultdict(Counter)
    for r in packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(40), path, room=512).where("start = 0").collect():
        met[r.sequence_id][r.doc_id % 8] += 1
    assert len({s >> 32 for s in met}) > 4
    assert sum(max(own.values()) for own in met.values()) > 0.8 * 800


def test_model_scores(docs, texts):
    role = F.when(F.col("doc_id") % 5 == 0, ngram_model.SCORED).when(F.col("doc_id") % 5 == 1, ngram_model.DELETED).otherwise(ngram_model.RETAINED)
    counts = Counter(w for i, t in [*enumerate(texts), (2, "no id here")] if i % 5 for w in [*_tokens(t), None])
    total, kinds = sum(counts.values()), len(counts)
    rows = ngram_model.score_texts(docs, role).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is not None:
            own = [*_tokens(texts[r.doc_id]), None]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
            assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own))
            assert r.score < 0


@pytest.mark.parametrize("kind", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 5])
def test_packed_counts_read_back(kind, size):
    x = np.arange(size).astype(kind) * kind(70_000)
    assert (ngram_model._unpacked(ngram_model._packed(x), kind) == x).all()
    assert len(ngram_model._received(ngram_model._sent(x.astype(np.uint64)))) == size


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.schedule(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in size)
    # Plain version: words of all sources in the order of virtual finish, until the budget is used up.
    queue = []
    for r in rows:
        queue += [((r.starts_at + c * r.source_size + k) / r.target, r.source is None, r.source or "", r.doc_id)
                  for c in range(2) for k in range(1, r.size + 1)]
    budget = round(sum(target.values()))
    assert Counter(x[3] for x in sorted(queue, key=lambda x: x[:3])[:budget]) == sum((Counter({r.doc_id: r.taken}) for r in rows), Counter())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(_tokens(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_the_mix_shuffles_texts_once_to_place_them(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "_end_of_mix", lambda *_: None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mixing.schedule(docs)._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    at = next(i for i, line in enumerate(plan) if "FileScan" in line and "text#" in line)
    depth, above = len(plan[at]) - len(plan[at].lstrip(" :+-")), []
    for line in reversed(plan[:at]):
        own = len(line) - len(line.lstrip(" :+-"))
        if own < depth:
            depth = own
            above.append(line)
    assert sum("Exchange" in line for line in above) == 1


def test_line_rules(docs, texts):
    for r in line_rules.line_quality(docs).where("doc_id IS NOT NULL").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        again = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_lines_that_a_host_repeats_are_removed(spark):
    rng = random.Random(5)
    notice = _words(rng, 40)
    rows = [(i, notice + "\n" + _words(rng, 20 if i < 5 else 200), "en", "host", 0) for i in range(40)]
    kept = {r.doc_id for r in line_rules.line_quality(spark.createDataFrame(rows, COLUMNS).repartition(2)).where("kept").collect()}
    assert kept == set(range(5, 40))


def test_copies_do_not_raise_the_share_a_shared_line_needs(spark):
    rng = random.Random(9)
    notice, copied = _words(rng, 60), _words(rng, 60)
    rows = [(i, _words(rng, 55) + ("\n" + notice if i < 25 else ""), "en", "host", 0) for i in range(1000)]
    rows += [(i, copied, "en", "host", 0) for i in range(1000, 4000)]
    kept = {r.doc_id for r in line_rules.line_quality(spark.createDataFrame(rows, COLUMNS)).where("kept").collect()}
    assert kept == set(range(25, 4000))


def test_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 12))
    x[30:45] = x[:15] + rng.normal(size=(15, 12)) * 0.15
    rows = [(i, v.tolist(), i % 2 if i < 30 else (i - 30) % 2) for i, v in enumerate(x)]
    odd = [(100, None, 0), (101, [0.0] * 12, 0), (102, [float("nan")] * 12, 0), (103, [], 0), (104, x[0].tolist(), None), (105, x[0].tolist(), 0), (106, [1.0, None], 0)]
    got = {r.vec_id: r for r in vector_links.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    ids, data, labels = [*range(60), 105], np.concatenate((x, x[:1])), [r[2] for r in rows] + [0]
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    for i, v in enumerate(ids):
        assert got[v].n_links == sum(labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93 for j in range(len(ids)) if j != i)
    assert all(got[v].n_links == 0 and got[v].kept for v in (100, 101, 102, 103, 104, 106))


def test_language_and_quality_on_held_out_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 %")], "doc_id long, text string")
    found = language.identify(docs.select("doc_id", "text").unionByName(odd), language.learn_profiles(docs.where("doc_id % 4 != 2"))).collect()
    truth = {r.doc_id: r.lang for r in docs.collect()}
    assert all(r.lang_pred == "und" for r in found if r.doc_id < 0)
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in found if r.doc_id % 4 == 2 and r.doc_id >= 0]) > 0.95
    scored = line_crf.score_quality(docs.select("doc_id", "text").unionByName(odd), line_crf.learn_field(docs, labels.where("doc_id % 3 != 0"))).collect()
    good = {r.doc_id: r.quality for r in labels.collect()}
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.3) == good[r.doc_id] for r in scored if r.doc_id in good and r.doc_id % 3 == 0]) > 0.9


def test_page_text(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html")
    html = ("<body><div class='cookie-notice'><p>We use cookies.</p></div><article><h1>A   storm</h1><p>Rain &amp; wind\nall night.<br>Then calm.</p>"
            "<div class='ad'>Buy shoes.</div></article><section class='comments'><p>Nice one.</p></section><footer>Legal</footer><p cl")
    made = spark.createDataFrame([(-1, html), (-2, None), (-3, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.main_text(made, page_text.learn_labeller(pages)).collect()}
    assert got == {-1: "A storm\nRain & wind all night. Then calm.", -2: "", -3: ""}


@pytest.mark.parametrize("start", ["<body>", "<p>", "", "<body class=a><noscript><p>Turn scripts on.</p></noscript>"])
def test_a_head_without_end_tag_hides_no_text(start):
    html = f"<html><head><meta charset=utf-8><title>Weather</title><noscript><img src=a></noscript><script>let a = 1</script>\n{start}Rain all night.<p>Then calm."
    assert [b.text for b in page_text.page_blocks(html)] == ["Rain all night.", "Then calm."]


def test_every_word_of_a_block_counts():
    one, other = (page_text.block_vectors([page_text.Block(("p",), "word " * 60 + last, 0)]) for last in ("storm", "cookies"))
    assert (one != other).any()


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [minhash_groups.near_duplicate_groups(none), repeats.without_repeats(none), packing.pack(none, path), ngram_model.score_texts(none, F.lit(ngram_model.RETAINED)),
               mixing.mix(none), line_rules.line_quality(none), language.identify(none, language.learn_profiles(none))]
    assert [r.count() for r in results] == [0] * len(results)
