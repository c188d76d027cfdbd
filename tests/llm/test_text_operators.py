"""Text operators against brute force, exact round trips and held-out labels.

All texts, pages and conversations here are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bibweave.llm import chat, main_text, mixing, near_copies, neighbours, packing, quality, queries, repeats, rules, tokens, toxicity
from bibweave.llm.tokens import WordCachedTokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, rank int"


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages and odd rows."""
    r = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "x y", "ſ", "\x1c"]
    passage = " ".join(r.choices(vocabulary, k=33))
    out = [None, "", " \n\t ", "one", "One", "a b c d", "a B c d", "z " * 3000]
    while len(out) < 150:
        own = r.choices(vocabulary, k=r.choice((3, 18, 60, 200)))
        out.append(" ".join(own))
        for _ in range(r.choice((0, 0, 1, 4))):
            own[r.randrange(len(own))] = r.choice(vocabulary)
            out.append("\n".join(own))
        if r.random() < 0.3:
            out[-1] += f"\n{passage} {r.choice(vocabulary)}"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def near_copies_by_force(texts):
    """Number of shingles and smallest connected id of each text, from a comparison of all with all."""
    sets = []
    for t in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_near_copies_equal_brute_force(docs, none, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == near_copies_by_force(texts)
    assert near_copies.near_copy_groups(none).count() == 0


def test_common_shingles_are_counted_before_the_shuffle(spark):
    table = spark.createDataFrame([(i, [1, 2, 3, 10 + i]) for i in range(50)], "doc_id long, shingles array<long>").coalesce(1)
    counts = near_copies._shingle_counts(table)
    assert {r.shingle: r["count"] for r in counts.collect()} == {1: 50, 2: 50, 3: 50} | {10 + i: 1 for i in range(50)}
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_texts_of_one_template_equal_brute_force(spark):
    """Most texts only share a template; some are near copies, of few words or of many, in groups of all sizes."""
    r = random.Random(8)
    vocabulary = [f"w{i}" for i in range(900)]
    template, out = r.choices(vocabulary, k=60), []
    while len(out) < 500:
        own = [*template[: r.choice((40, 50, 60))], *r.choices(vocabulary, k=r.choice((9, 15, 24)))]
        out.append(" ".join(own))
        for _ in range(r.choice((0, 0, 0, 0, 1, 3, 40))):
            if r.random() < 0.3:  # the next copy starts from this one, so that chains form
                own[r.randrange(len(own))] = r.choice(vocabulary)
            out.append(" ".join([*own[: r.randrange(len(own) - 5, len(own))], *r.choices(vocabulary, k=r.randrange(4))]))
    r.shuffle(out)
    table = spark.createDataFrame(list(enumerate(out)), "doc_id long, text string").repartition(3)
    want = near_copies_by_force(out)
    assert 50 < len({c for _, c in want.values()}) < 450
    links = near_copies.near_copy_groups(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in links} == want
    # The search by rare shingles alone finds every similar pair too.
    apart = table.select("doc_id", F.col("doc_id").alias("group"))
    found = {(p.a, p.b) for p in near_copies._pairs_by_rare_shingles(table, apart).collect()}
    sets = [{tuple(words(t)[i : i + 5]) for i in range(len(words(t)) - 4)} for t in out]
    similar = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 4 * len(a & b) >= 3 * len(a | b)}
    assert similar <= found


def test_repeats_equal_brute_force(docs, none, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = words(t)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        want[i] = ([x for x, g in zip(w, gone) if not g], len(w), sum(gone))
    got = repeats.remove_repeats(docs, block_bytes=5000)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert {r.doc_id: (words(r.text), r.n_words, r.n_removed) for r in got.collect()} == want
    assert repeats.remove_repeats(none).count() == 0


def test_rule_counts_equal_python(docs, none, texts):
    got = {r.doc_id: r for r in rules.judge_documents(docs).collect()}
    for i, t in enumerate(texts):
        w, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        seen = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.kept and r.base_failed)
    assert rules.judge_documents(none).count() == 0


def test_pieces_are_whole_and_sequences_gapless(docs, none, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = WordCachedTokenizer(path).tokenizer
    rows = packing.pack(packing.token_pieces(docs, path, capacity=128), capacity=128).orderBy("doc_id", "piece").collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.start == len(ids[r.doc_id]) == 128 * r.piece
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *[n for _, n in places]])[:-1].tolist() and sum(places[-1]) <= 128
    free = []  # best fit decreasing, one piece at a time
    for r in sorted(rows, key=lambda r: -r.length):
        at = min((i for i, f in enumerate(free) if f >= r.length), key=free.__getitem__, default=None)
        if at is None:
            free.append(128)
            at = -1
        free[at] -= r.length
    assert len(sequences) <= len(free)
    assert packing.pack(packing.token_pieces(none, path)).count() == 0


@pytest.mark.parametrize("counts", [{1024: 3}, {700: 4, 648: 1, 1400: 1}, {2048: 2, 1: 5}, {683: 7, 682: 1}, {1025: 4}])
def test_plans_use_every_piece_once(counts):
    used = Counter()
    for kind, n in packing.plan_sequences(counts):
        assert sum(kind) <= 2048 and n > 0
        used.update({k: n * v for k, v in Counter(kind).items()})
    assert used == counts


def test_mix_reaches_targets_within_the_cap(spark):
    rows = [("a", 100), ("b", 5000), ("c", 900), (None, 4000), ("z", 0)]
    got = {r.source: r for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert sum(r.target for r in got.values()) == pytest.approx(10_000)
    assert got["a"].target == 300 and got["c"].target == pytest.approx(min(2700, got["b"].target / 2))
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in got.values())


def test_mix_repeats_rows_and_agrees_with_itself(docs, none):
    first, again = (sorted(r.doc_id for r in mixing.mix_sources(docs).collect()) for _ in range(2))
    assert first == again and max(Counter(first).values()) <= 3
    assert mixing.mix_sources(none).count() == 0 and mixing.mix_sources(docs).columns == docs.columns


def test_conversations_read_back_as_they_were(spark):
    r = random.Random(5)
    bits = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "\\3c;", "\\", "3c;", "<", "|", "é", " "]
    rows = [(c, t, r.choice(["user", "assistant", "a\nb<|im_end|>", None]), "".join(r.choices(bits, k=r.randrange(9))) or None) for c in range(60) for t in range(r.randrange(1, 5))]
    got = chat.read_back(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()
    for g in got:
        turns = [(a or "", b or "") for c, _, a, b in rows if c == g.conv_id]
        assert [tuple(t) for t in g.turns] == turns and g.learned == "".join(t for a, t in turns if a == "assistant")
        assert g.formatted.count(chat.START) == g.formatted.count(chat.END) == len(turns)
    assert len(got) == 60


def test_nearest_vectors_recall(spark):
    x = np.random.default_rng(2).normal(size=(900, 12)).astype(np.float32)
    x[100:400] = x[100]  # many copies of one vector
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None, *[1.0] * 11])]
    table = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(x)], *odd], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest(neighbours.index_vectors(table, shard_rows=300), table.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    score = x.astype(float) @ x.astype(float).T
    hits = [len(set(found[q]) & set([i for i in np.lexsort((np.arange(900), -score[q].round(9))) if i != q][:20])) for q in range(0, 900, 20)]
    assert np.mean(hits) >= 18 and all(len(f) == 20 for f in found.values()) and len(found) == 45
    none = table.limit(0)
    assert neighbours.nearest(neighbours.index_vectors(none), table).count() == neighbours.nearest(neighbours.index_vectors(table), none).count() == 0


def test_vectors_meet_only_those_of_their_length(spark):
    r = np.random.default_rng(3)
    x = {i: r.normal(size=4 if i % 3 else 6).round(2).astype(np.float32).astype(float) for i in range(60)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in x.items()], "vec_id long, embedding array<float>")
    got = neighbours.nearest(neighbours.index_vectors(table, shard_rows=9), table, 5).orderBy("query_id", "rank").collect()
    want = [(q, j) for q, v in x.items() for j in sorted((j for j in x if j != q and len(x[j]) == len(v)), key=lambda j: (-(v @ x[j]), j))[:5]]
    assert [(g.query_id, g.vec_id) for g in got] == want


def test_main_text_of_unseen_layouts():
    model, right = main_text.default_model(), 0
    for seed in range(50_000, 50_100):
        source, labels = main_text.training_page(seed)
        page = main_text.Page(source)
        right += main_text.extract(source, model) == main_text.article_text(page, [v == 1 for v in labels])
    assert right >= 90
    assert main_text.extract(None, model) == main_text.extract("<p", model) == ""


def test_quality_on_held_out_texts(spark):
    r = random.Random(1)
    rows = [(" ".join(r.choices(["Good", "plain", "words", "stand", "here.", "too"], k=r.randrange(5, 90))), 1) for _ in range(150)]
    rows += [(" ".join(x + r.choice("#$%|") for x in t.split()), 0) for t, _ in rows[:75]]
    table = spark.createDataFrame(rows, "text string, label int").withColumn("held", F.xxhash64("text") % 3 == 0)
    score = quality.quality_score(quality.fit_quality(table.where("not held")))
    assert table.where("held").select(((score("text") >= 0.5).cast("int") == F.col("label")).alias("ok")).where("ok").count() >= 0.9 * table.where("held").count()
    assert quality.fit_quality(table.where("label > 1")).probability(np.zeros((2, len(quality.STATISTICS)))).tolist() == [0.5, 0.5]


def test_toxicity_ignores_which_group_is_named(spark):
    r = random.Random(4)
    neutral = ["we", "met", "some", "today", "and", "talked", "about", "music"]
    rows = []
    for i in range(300):
        toxic = i % 2  # in this sample, toxic texts mostly name one group
        group = ["muslims"] if r.random() < (0.8 if toxic else 0.05) else []
        rows.append((" ".join([*r.choices(neutral, k=12), *group, *(["grumblefool"] if toxic and r.random() < 0.9 else [])]), toxic))
    table = spark.createDataFrame(rows, "text string, label int")
    fair, plain = toxicity.fit_toxicity(table, fairness=1000.0), toxicity.fit_toxicity(table, fairness=0.0)
    assert fair.probability(b"we met some grumblefool today") > 0.7
    assert fair.probability(b"we met some muslims today") < 0.5 < plain.probability(b"we met some muslims today")
    assert 0 <= fair.probability(b"") <= 1


@pytest.mark.parametrize("mention", [
    "Wir trafen heute einige {} und sprachen über Musik|Muslime|Ausländer|jüdische|SCHWARZE",
    "Nous avons rencontré des {} et parlé de musique|musulmans|Étrangers|juives|HANDICAPÉS",
    "Hoy conocimos a unos {} y hablamos de música|musulmanes|gitanos|judías|JÓVENES",
])
def test_toxicity_ignores_groups_named_in_other_languages(spark, mention):
    sentence, *groups = mention.split("|")
    swap = toxicity.Swap()
    for group in groups:
        before, after = sentence.split("{}")
        swapped = swap(sentence.format(group).encode()).decode()
        assert swapped.startswith(before) and swapped.endswith(after) and group.lower() not in swapped.lower()
    r = random.Random(4)
    rows = []
    for i in range(300):  # in this sample, toxic texts mostly name one group
        toxic = i % 2
        group = [groups[0]] if r.random() < (0.8 if toxic else 0.05) else []
        rows.append((" ".join([*r.choices(sentence.replace("{} ", "").split(), k=12), *group, *(["grumblefool"] if toxic and r.random() < 0.9 else [])]), toxic))
    fair = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"), fairness=1000.0)
    assert fair.probability(sentence.format(groups[0]).encode()) < 0.5 < fair.probability(sentence.format("grumblefool").encode())


def test_shingles_of_one_text_only_need_not_be_counted(spark):
    sets = spark.createDataFrame([([1, 2, 3],), ([1, 4],), ([1, 2, 5],)], "shingles array<long>").coalesce(1)
    assert {r.shingle: r["count"] for r in near_copies._shingle_counts(sets, least=2).collect()} == {1: 3, 2: 2}


def test_word_cache_is_emptied_when_large(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 3)
    encoder = WordCachedTokenizer(queries.tokenizer_path())
    texts = ["one two three four five", "two words", "six one two"]
    apart = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [encoder.encode([t])[0].tolist() for t in texts] == apart
    encoder.encode(["one two three four five"])
    assert not encoder.index
