"""Each text operator against a brute-force reading of small, made-up documents."""

import collections
import glob
import hashlib
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tempora.llm import byte_bpe, fingerprints, importance, language, near_duplicates, packing, repeated_passages, repetition, secrets, set_join, toxicity
from tempora.session import workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up():
    """Invented texts: near and exact copies, shared passages, missing and blank texts, other scripts, one long text."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdefgé") for _ in range(r.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    passage, base = text(60), text(200).split()
    rows = [text(r.randint(1, 150)) for _ in range(30)]
    rows += [text(40) + "\n" + passage + "\t" + text(30) for _ in range(4)]
    for edits in (1, 2, 5, 8, 20, 40):
        copy = list(base)
        for _ in range(edits):
            copy[r.randrange(len(copy))] = text(1)
        rows.append(" ".join(copy))
    rows += [" ".join(base)] * 3 + ["", " \n", None, "one", "İstanbul ΑΣ ΟΔΟΣ x\x0by 漢字 😀😀 don't<|endoftext|>", text(20000)]
    rows += [(text(30) + " ") * 6]
    return [(3 * i, t, "xx", f"s{i % 3}", len(t or "")) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def linked_texts(rows, width, percent):
    """Each id's n-grams, and the smallest id that links lead to, by comparing all pairs."""
    sets, parent = {}, {}
    for i, t, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, rows, width, percent):
    got = by_id(near_duplicates.near_duplicates(docs, width, percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (n, first, first == i) for i, (n, first) in linked_texts(rows, width, percent).items()}


@pytest.mark.parametrize("width,percent", [(4, 85), (2, 60)])
def test_set_join(spark, docs, rows, width, percent, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 8)
    got = {i: tuple(r)[1:] for i, r in by_id(set_join.similar_sets(docs, width, percent)).items()}
    assert got == linked_texts(rows, width, percent)


def test_set_join_follows_chains(spark):
    # Made-up texts: each differs from the one before in a few words, so only neighbours are similar; scattered ids.
    r = random.Random(8)
    words, chain = [f"w{i}" for i in range(120)], []
    for i in range(60):
        words[2 * i % 120] = f"n{i}"
        chain.append((r.randrange(10**6), " ".join(words)))
    chain += [(10**6 + i, " ".join(f"x{i}y{j}" for j in range(50))) for i in range(5)]
    rows = [(i, t, "xx", "s", 0) for i, t in chain]
    got = {i: tuple(x)[1:] for i, x in by_id(set_join.similar_sets(spark.createDataFrame(rows, SCHEMA))).items()}
    assert got == linked_texts(rows, 4, 85) and len({x[1] for x in got.values()}) < 60


def test_set_join_deletes_its_large_tables(spark, docs):
    files = lambda: {f for job in ("indexed", "heads", "sets") for f in glob.glob(f"{workspace(spark).removeprefix('file:')}/tempora/{job}/*/*.parquet")}
    before = files()
    set_join.similar_sets(docs).collect()
    assert files() == before


def test_repeated_passages(docs, rows):
    first = {}
    for i, t, *_ in rows:
        w = WORD.findall(t or "")
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    got = {r.document.doc_id: r for r in repeated_passages.without_repeats(docs, subtree=500, block=1000).collect()}
    for i, t, *_ in rows:
        w = WORD.findall(t or "")
        out = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        assert WORD.findall(got[i].remaining or "") == [x for j, x in enumerate(w) if j not in out]
        assert (got[i].n_words, got[i].n_removed, got[i].remaining is None) == (len(w), len(out), t is None)


def test_passages_that_begin_alike_are_split(spark):
    # Made-up log lines: all begin with the same three words, every tenth repeats an earlier one.
    lines = [f"job has ended {i - 9 if i % 10 == 9 else i} of" for i in range(3000)]
    counts = np.bincount([int(k >> np.uint64(48)) for t in lines for k in repeated_passages.suffixes(t.encode(), 5)], minlength=1 << 15)
    tree = repeated_passages.subtrees(counts, 100)
    keys = np.concatenate([repeated_passages.suffixes(t.encode(), 5) for t in lines])
    held = np.bincount(repeated_passages.subtree_of(np.unique(keys), tree))
    assert held.sum() == 2700 and held.max() < 200
    df = spark.createDataFrame([(i, t, "xx", "s", 0) for i, t in enumerate(lines)], SCHEMA)
    got = repeated_passages.without_repeats(df, width=5, subtree=100, block=1000).collect()
    assert {x.document.doc_id for x in got if x.n_removed} == set(range(9, 3000, 10))


def test_packs_follow_the_amount_of_text():
    # Made-up suffixes without repeats, 50,000 to a block, in the order of their blocks and scattered.
    def packs(n, scattered):
        keys, owners = np.random.default_rng(1).integers(0, 2**63, n, np.uint64), np.arange(n, dtype=np.int32) // 50_000
        owners = np.random.default_rng(2).permutation(owners) if scattered else owners
        tree = repeated_passages.subtrees(np.bincount((keys >> np.uint64(48)).astype(int), minlength=1 << 15), 25_000)
        target, rows, moving = lambda keys, owners: repeated_passages.subtree_of(keys, tree), 0, [(keys[i : i + 1000], owners[i : i + 1000]) for i in range(0, n, 1000)]
        for step in repeated_passages.steps(int(tree[-1]), 8):
            sent = [tuple(r.values()) for batch in repeated_passages._gathered(moving, target, step) for r in batch.to_pylist()]
            moving = [(repeated_passages._numbers(k, np.uint64), repeated_passages._numbers(o, np.int32)) for _, k, o in sorted(sent)]
            rows += len(sent)
        return rows

    for scattered in (False, True):
        assert packs(5_000_000, scattered) < 8 * packs(1_000_000, scattered)


def test_blocks_hold_equally_much_text(spark):
    # Made-up texts; the long ones have neighbouring ids.
    df = spark.range(1000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', if(id between 400 and 450, 5000, 10))").alias("text"))
    rows = df.select(F.struct("doc_id", "text").alias("document"), F.col("doc_id").cast("double").alias("id"))
    sizes = repeated_passages.in_blocks(rows, repeated_passages.first_ids(df, 20_000)).groupBy("block").agg(F.sum(F.length("document.text")).alias("n")).collect()
    assert len(sizes) > 10 and max(r.n for r in sizes) <= 25_000


@pytest.mark.parametrize("fan", [2, 1024])
def test_packs_dealt_in_several_passes(docs, fan):
    cut = lambda **sizes: {r.document.doc_id: (r.remaining, r.n_removed) for r in repeated_passages.without_repeats(docs, **sizes).collect()}
    assert cut(subtree=2000, block=20_000, fan=fan) == cut()


def test_byte_bpe_equals_tiktoken(docs, rows):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    other = tiktoken.Encoding("other", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.ByteBpe(ranks)
    got = by_id(byte_bpe.encode_documents(docs, byte_bpe.default_ranks()))
    for i, t, *_ in rows:
        assert got[i].ids == other.encode_ordinary(t or "") and coder.decode(got[i].ids).decode() == (t or "")
    r = random.Random(1)
    for _ in range(3000):
        piece = "".join(chr(r.choice([r.randrange(32, 127), r.randrange(32, 0x3000), 0x558, 0x85, 0x1C])) for _ in range(r.randint(1, 30)))
        assert coder.encode(piece) == other.encode_ordinary(piece), repr(piece)


def test_packing(docs, rows):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    pieces = sorted(packing.pack(docs, packing.default_tokenizer()).collect(), key=lambda p: (p.sequence_id, p.offset))
    ids, at = collections.defaultdict(list), 0
    for p in pieces:
        assert (p.sequence_id * 2048 + p.offset, p.start) == (at, len(ids[p.doc_id]))
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        at += p.length
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}


def test_fingerprints_estimate_weighted_similarity(docs, rows):
    def weights(t):
        w = WORD.findall(t)
        return {k: 1 + np.log(n) for k, n in collections.Counter(zip(w, w[1:] + [None])).items()}

    ids, texts = [r[0] for r in rows][::-1], {r[0]: r[1] or "" for r in rows}
    got, errors = by_id(fingerprints.compared_with_next(docs)), []
    for n, i in enumerate(ids):
        t, following = texts[i], texts[ids[(n + 1) % len(ids)]]
        edited = t[: len(t) - len(t) // 3] + following[: len(t) // 3]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        a, b = weights(t), weights(edited)
        if len(a) > 50:
            both = set(a) | set(b)
            errors.append(got[i].near_edited - sum(min(a.get(k, 0), b.get(k, 0)) for k in both) / sum(max(a.get(k, 0), b.get(k, 0)) for k in both))
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.08
    assert len({got[i].fingerprint for i, t in texts.items() if t == texts[ids[9]]}) == 1


def test_secrets_and_their_owners(spark):
    # Made-up credentials: one in several owners' texts, one that a single owner has, one too short.
    example, own, bare = "abcdef123456", "Zx81LmNq77", "Qw3rTy8uIoP1aSdF6gHjKl9zXc"
    texts = [f"é😀 password = '{example}'", f"Secret:{example} AKIA{'A' * 16}", f"token={own} token=abc {'0f' * 12}", f"see {bare} now", None]
    texts += [f"token={example} {i}" for i in range(5, 8)]
    df = spark.createDataFrame([(i, t, "en", f"s{i}", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: [(s.kind, s.start, s.stop, s.live) for s in r.secrets] for r in secrets.scan(df).collect()}
    assert got == {
        0: [("assign", 3, 27, False)], 1: [("assign", 0, 19, False), ("access", 20, 40, True)],
        2: [("assign", 0, 16, True), ("hex", 27, 51, True)], 3: [("owned", 4, 30, True)], 4: [],
        **{i: [("assign", 0, 18, False)] for i in range(5, 8)},
    }
    clean = by_id(secrets.redacted(df))
    assert clean[0].text == texts[0] and clean[2].text == "[secret] token=abc [secret]" and clean[3].text == "see [secret] now"
    assert clean[4].text is None and clean[3].n_chars == len(clean[3].text)


def test_copies_and_few_owners_leave_a_secret_live(spark):
    # Made-up credentials: in one text that ten owners copied, in texts of two owners, in ten forks of one repository,
    # and in texts of ten owners.
    copied, two, forked, example = "Qw3rTy8uIoP1aSdF6gHjKl9zX1", "Qw3rTy8uIoP1aSdF6gHjKl9zX2", "Qw3rTy8uIoP1aSdF6gHjKl9zX3", "Qw3rTy8uIoP1aSdF6gHjKl9zX4"
    rows = [(f"see {copied} now", f"r{i}", f"o{i}") for i in range(10)]
    rows += [(f"{i} has {two} too", f"r{i}", f"o{i}") for i in range(2)]
    rows += [(f"fork {i} has {forked}", "r", f"o{i}") for i in range(10)]
    rows += [(f"sample {i} is {example}", f"r{i}", f"o{i}") for i in range(10)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, repository string, owner string")
    clean = by_id(secrets.redacted(df, "repository", "owner"))
    assert ["[secret]" in clean[i].text for i in range(32)] == [True] * 22 + [False] * 10


def test_many_and_overlapping_secrets(spark):
    # Made-up checksums and a made-up assignment whose value is one; columns with names that clash.
    sums = [hashlib.md5(str(i).encode()).hexdigest() for i in range(3000)]
    text = "é " + " ü ".join(sums) + f" token={sums[0]}-x end"
    df = spark.createDataFrame([(1, text, "en", "s", 0, 1, 2), (2, None, "en", "s", 0, 1, 2)], SCHEMA + ", _secrets int, _key int")
    df = df.withColumns({c: F.lit(1) for c in ("row", "rank", "match", "key", "cuts", "gaps", "chunks", "clean")})
    found = by_id(secrets.scan(df))[1].secrets
    assert [(s.start, s.stop) for s in found if s.kind == "hex"] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
    clean = by_id(secrets.redacted(df))
    assert clean[1].text == "é " + " ü ".join(["[secret]"] * 3000) + " [secret] end" and clean[2].text is None
    assert secrets.redacted(df).columns == df.columns


def test_texts_that_share_an_id_stay(spark):
    # Made-up texts: one id with two different texts, a repeated row, and a copy of the second text under a later id.
    words = lambda k: " ".join(f"{k}{i}" for i in range(30))
    df = spark.createDataFrame([(1, words("a")), (1, words("b")), (1, words("a")), (2, words("c")), (3, words("b"))], "doc_id long, text string")
    kept = near_duplicates.one_of_each(df).collect()
    assert len(kept) == 3 and {r.text for r in kept} == {words("a"), words("b"), words("c")}


def test_repetition_figures(docs, rows):
    got = by_id(repetition.judge(docs))
    for i, t, *_ in rows:
        w = WORD.findall(t or "")
        runs = lambda n: collections.Counter(tuple(w[j : j + n]) for j in range(len(w) - n + 1))
        cover = lambda n, c: len({k for j in range(len(w) - n + 1) if c[tuple(w[j : j + n])] > 1 for k in range(j, j + n)})
        assert (got[i].n_words, got[i].word_chars) == (len(w), sum(map(len, w)))
        assert (got[i].n_repeat_words, got[i].n_covered) == (cover(3, runs(3)), cover(10, runs(10)))
        longest = got[i].longest_repeat
        assert not longest or (max(runs(longest).values()) > 1 and max(runs(longest + 1).values()) == 1)


def test_long_repeats_fail_texts_that_pass_the_base_rules(spark):
    word = iter(f"w{i}" for i in range(100_000))
    text = lambda n: [next(word) for _ in range(n)]
    # Size of the text, of a passage that it holds twice, and whether it stays.
    cases = [(1300, 300, False), (400, 60, False), (5000, 120, False), (400, 15, True), (5000, 90, True), (400, 0, True)]
    rows = []
    for i, (size, passage, _) in enumerate(cases):
        again = text(passage)
        rows.append((i, " ".join(again + text(size - 2 * passage) + again), "xx", "s", 0))
    got = by_id(repetition.judge(spark.createDataFrame(rows, SCHEMA)))
    assert [(got[i].base_failed, got[i].kept) for i in range(len(cases))] == [(False, kept) for *_, kept in cases]


def test_language_toxicity_and_resampling(spark):
    # Invented languages told apart by their letters; invented insults; invented junk.
    r = random.Random(2)
    word = lambda letters: "".join(r.choice(letters) for _ in range(5))
    rows, labels = [], []
    for i in range(900):
        lang, letters = [("aa", "abcde"), ("bb", "defgh")][i % 2]
        words = [word(letters) for _ in range(40)]
        toxic, junk = i % 5 == 0, i % 7 == 0
        words[3:3] = ["blargh" + word(letters)] * toxic * r.randint(1, 6)
        words = [w + "%%" for w in words] if junk else words
        rows.append((i, " ".join(words), lang, "s", 0))
        labels.append((i, int(not junk), int(toxic)))
    rows += [(900, None, None, None, None), (901, "12 34", "aa", "s", 0)]
    df, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = by_id(language.identify(df, language.train(df.where("doc_id % 3 > 0"))))
    assert np.mean([got[i].lang_pred == rows[i][2] for i in range(0, 900, 3)]) > 0.99
    assert got[900].lang_pred == got[901].lang_pred == "und"
    got = by_id(toxicity.severity(df, toxicity.train(df, labels.where("doc_id % 3 > 0"))))
    assert np.mean([got[i].toxic == (i % 5 == 0) for i in range(0, 900, 3)]) > 0.98 and not got[900].toxic
    many, few = ([got[i].severity for i in range(0, 900, 5) if low <= rows[i][1].count("blargh") <= high] for low, high in ((5, 6), (1, 1)))
    assert np.mean(many) > np.mean(few) + 0.5
    drawn = by_id(importance.resample_like_good(df, labels))
    assert sum(d.selected for d in drawn.values()) == round(902 * sum(i % 7 > 0 for i in range(900)) / 900)
    assert np.mean([drawn[i].selected for i in range(900) if i % 7]) > 0.98


def test_few_labels_teach_many_insults(spark):
    # Invented words; each toxic document holds one of ten invented insults.
    r = random.Random(3)
    word = lambda letters, n: "".join(r.choice(letters) for _ in range(n))
    insults, rows = [word("klmnopqrst", 8) for _ in range(10)], []
    for i in range(800):
        words = [word("abcde", 5) for _ in range(40)]
        rows.append((i, " ".join(words + [insults[i // 8 % 10]] * (i % 8 == 0)), "aa", "s", 0))
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    got = by_id(toxicity.severity(df, toxicity.train(df, labels)))
    assert np.mean([got[i].toxic for i in range(400, 800, 8)]) > 0.9
    assert np.mean([got[i].toxic for i in range(400, 800) if i % 8]) < 0.05


def test_ties_at_the_cut(spark):
    df = spark.createDataFrame([(i, float(i // 10)) for i in range(100)], "doc_id long, draw double")
    assert sorted(r.doc_id for r in importance.top_k(df, 25).where("selected").collect()) == [70, 71, 72, 73, 74, *range(80, 100)]


def test_empty_and_repeated_rows(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.train(empty, labels)
    for df in (empty, spark.createDataFrame([(None, "a b", None, None, None), (1, "a b", None, None, None), (1, "a b", None, None, None)], SCHEMA)):
        n = df.count()
        results = [
            toxicity.severity(df, model), secrets.scan(df), byte_bpe.round_trip(df, byte_bpe.default_ranks()), near_duplicates.near_duplicates(df),
            packing.pack(df, packing.default_tokenizer()), fingerprints.compared_with_next(df), repetition.judge(df),
            importance.resample_like_good(df, labels), language.identify(df, language.train(df)), repeated_passages.without_repeats(df),
            set_join.similar_sets(df),
        ]
        assert [len(r.collect()) for r in results] == [n] * 11
    extra = docs.withColumns({"component": F.lit(1), "block": F.lit(2), "key": F.lit("k"), "id": F.lit(3)})
    for _, stage in corpus_pipeline.STAGES[1:4]:
        out = stage(spark, extra, "")
        assert out.columns == extra.columns and out.count() > 30


def test_texts_are_drawn_in_proportion_to_their_weights(spark):
    weights = {1: 0.0, 2: 1.0, 3: -1.0, 4: 2.0}
    rows = spark.createDataFrame(list(weights.items()), "doc_id long, log_weight double").crossJoin(spark.range(20_000).withColumnRenamed("id", "seed"))
    firsts = importance.with_draw(rows, F.col("seed")).groupBy("seed").agg(F.max_by("doc_id", "draw").alias("doc_id")).groupBy("doc_id").count()
    total = sum(np.exp(w) for w in weights.values())
    assert all(abs(r["count"] / 20_000 - np.exp(weights[r.doc_id]) / total) < 0.015 for r in firsts.collect())


def test_seeds_draw_different_texts_and_prefer_good_ones(spark):
    # Made-up texts: good ones say "alpha" more often than "omega".
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(["alpha", "omega"], 60, p=[0.7, 0.3] if i % 2 else [0.3, 0.7]))) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000)], "doc_id long, quality int")
    one, two = ({r.doc_id for r in importance.resample_like_good(df, labels, seed=s).where("selected").collect()} for s in (1, 2))
    assert len(one) == len(two) == 500 and len(one - two) > 50
    assert all(sum(i % 2 for i in drawn) > 280 for drawn in (one, two))
