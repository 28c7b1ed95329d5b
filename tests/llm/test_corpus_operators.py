"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import contamination, mixture, near_duplicates, personal_data, quality, secret_scan, token_counts
from linkrank.llm import merkle, shards, token_files
from linkrank.llm.setsketch import SetSketch, merge, similarity
from linkrank.llm.shingles import shingle_set

# "size", "shard" and "key" clash with names that operators use for their own columns.
SCHEMA = "doc_id long, text string, source string, lang string, size string, shard string, key string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("ban", "dor", "fel", "gis", "n", "")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, source=lambda i: f"s{i % 3}" if i % 7 else None):
    return spark.createDataFrame([(i, t, source(i), "en", "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    edited = [t.replace(" ", " extra ", 1) for t in base[:20]]
    long = prose(rng, 20_000)
    return [*base, *edited, *[base[40]] * 30, None, "", " \n\t ", "one", "Ünï 𝄞 文", long, long + " end", "9" * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts).repartition(5).cache()


def test_every_operator_accepts_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    for df in (mixture.mix(empty), mixture.mixed(empty), shards.shard_plan(empty), shards.with_shard(empty),
               near_duplicates.near_duplicates(empty), personal_data.find_personal_data(empty),
               secret_scan.find_secrets(empty), contamination.find_passages(empty, bench),
               quality.rate_documents(empty, labels), merkle.with_fingerprint(empty, "text", "f")):
        assert df.count() == 0


def components(texts, percent=85):
    sets = [shingle_set(t) for t in texts]
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(sets)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if len(sets[i]) and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
    return [top(i) for i in range(len(texts))]


@pytest.mark.parametrize("limits", [{}, {"large_bucket": 2, "block_shingles": 300}])
def test_near_duplicates_match_all_pairs(docs, texts, limits):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, **limits).collect()}
    want = components(texts)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].kept for i in range(len(texts))] == [want[i] == i for i in range(len(texts))]


def test_one_document_of_each_group_stays_with_repeated_missing_and_shared_ids(spark):
    from corpus_pipeline import keep_one_of_each_group

    rng = random.Random(11)
    a, b, c, d, e = (prose(rng, 100) for _ in range(5))
    rows = [(1, a), (1, a), (2, a + " end"), (None, a),         # delivered twice, with a near copy
            (None, b), (None, b), (None, b + " end"),           # no ids at all
            (None, c), (7, c + " end"),                         # an id in part of the group
            (9, d), (9, d + " end"), (9, e), (10, e + " end"),  # one id for different texts
            (None, None), (None, None), (12, "")]
    docs = spark.createDataFrame([(i, t, "s", "en", "x", "y", "z") for i, t in rows], SCHEMA)
    left = keep_one_of_each_group(spark, docs.repartition(4), "").collect()
    texts = [r.text for r in left]
    assert [sum((t or "").startswith(x) for t in texts) for x in (a, b, c, d, e)] == [1] * 5
    assert {(1, a), (7, c + " end")} <= {(r.doc_id, r.text) for r in left}
    assert texts.count(None) == texts.count("") == 1 and len(left) == 7


def test_sketches_merge_and_estimate_similarity():
    rng, sketcher = np.random.default_rng(1), SetSketch(2048)
    members = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = members[:2000], members[1000:]
    x, y = sketcher.sketch(a), sketcher.sketch(b)
    assert (merge(x, y) == sketcher.sketch(members)).all()
    found = similarity(np.array([(x > y).sum()]), np.array([(x < y).sum()]), np.array([(x == y).sum()]),
                       np.array([2000.0]), np.array([2000.0]))
    assert found[0] == pytest.approx(1 / 3, abs=0.05)


def test_fingerprints_equal_exactly_for_equal_texts_and_locate_edits(spark):
    texts = ["a b.\nc d.\n\ne f.", "a b.\nc d.\n\ne f.", "a b.\nc d.\n\n\ne f.", "a b.\nc X.\n\ne f.", "", None]
    df = merkle.with_fingerprint(table(spark, texts), "text", "print")
    prints = [r["print"] for r in df.orderBy("doc_id").collect()]
    assert prints[0] == prints[1] and prints[4] == prints[5] and len(set(prints)) == 4
    pair = spark.createDataFrame([(texts[0], texts[3])], "a string, b string")
    pair = merkle.with_tree(merkle.with_tree(pair, "a", "old"), "b", "new")
    assert [tuple(x) for x in pair.select(merkle.changed_paragraphs("old", "new")).first()[0]] == [(0, 1)]


def test_long_texts_without_full_stops_keep_the_fingerprints_of_unchanged_parts(spark):
    rng = random.Random(12)
    drawn = lambda letters, n: "".join(rng.choices(letters, k=n))
    long = [prose(rng, 900), "buy now " * 60, drawn("天地玄黄宇宙洪荒日月盈昃" + "。，", 4000), drawn("0123456789abcdef", 4000),
            ";".join(drawn("0123456789", 5) for _ in range(600)), "a" * 401]
    halved = [(t, t[:len(t) - len(t) // 2] + prose(rng, 900)[:len(t) // 2]) for t in long]
    shifted = [(t, "New. " + t) for t in long if t[:3] not in ("buy", "aaa")]
    df = spark.createDataFrame(halved + shifted, "a string, b string")
    df = merkle.with_fingerprint(merkle.with_fingerprint(df, "a", "x"), "b", "y")
    found = [r[0] for r in df.select(merkle.likeness(F.col("x"), F.col("y"))).collect()]
    assert all(x > 0.2 for x in found[:len(long)]) and all(x > 0.5 for x in found[len(long):]), str(found)


def test_shards_are_contiguous_gapless_and_even(docs, texts):
    rows = shards.shard_plan(docs, 4).orderBy("doc_id").collect()
    assert [r.size for r in rows] == [len((t or "").encode()) + 16 for t in texts]
    assert [r.text_crc32 for r in rows] == [zlib.crc32((t or "").encode()) for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        mine = [r for r in rows if r.shard == shard]
        assert [r.slot for r in mine] == list(range(len(mine)))
    assert {r.doc_id: r.shard for r in shards.with_shard(docs, 4).collect()} == {r.doc_id: r.shard for r in rows}


def test_mixture_meets_targets(docs, texts):
    rows = mixture.mix(docs).collect()
    again = {r.doc_id: r.taken for r in mixture.mix(docs.repartition(3)).collect()}
    assert {r.doc_id: r.taken for r in rows} == again
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) for r in rows}
    assert all(r.size == sizes[r.doc_id] and 0 <= r.taken <= 2 * r.size for r in rows)
    names = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
    have = {s: sum(r.size for r in rows if r.source == s) for s in names}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(have.values()), set(names)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * have[s]}
        for s in full or open_:
            target[s] = 2 * have[s] if full else share[s]
        left -= sum(2 * have[s] for s in full)
        open_ = open_ - full if full else set()
    for s in names:
        mine = [r for r in rows if r.source == s]
        assert mine[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in mine) - target[s]) <= 1


def test_personal_data_matches_the_plain_patterns(spark):
    texts = ["mail x.y@a.com_d@e.f or +1 (017) 555-7713, 10.0.0.256 and 10.0.0.1!", "𝄞 4111 1111 1111 1111 🙂 a@b@c.d",
             "4111111111111112", None, "", "1" * 50_000, "a" * 50_000, "1.2.3.4.5.6.7.8"]
    rows = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    got = [sorted((s.kind, s.start, s.end) for s in r.base) for r in rows]
    python = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
              "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+"}

    def holds(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "phone": 9 <= len(digits) <= 15, "card": 12 <= len(digits) <= 19 and luhn,
                "ip": kind == "ip" and all(int(p) <= 255 for p in value.split("."))}[kind]
    for text, spans in zip(texts, got):
        if text and len(set(text)) > 1:  # Python's own search takes minutes on one long run
            assert spans == sorted((k, m.start(), m.end()) for k, p in python.items()
                                   for m in re.finditer(p, text) if holds(k, m[0]))
        else:
            assert spans == []


def test_votes_separate_reliable_labelers():
    from pyspark.sql import Row
    row = lambda n, **v: Row(kind="card", n=n, **{name: v.get(name) for name in personal_data.VOTES})
    chance = personal_data.estimate_reliabilities([row(90, format=1, gazetteer=1, cue=1), row(80, format=0, gazetteer=0, other=0),
                                                   row(5, format=0, gazetteer=1)])
    assert chance[("card", 1, 1, 1, None, None)] > 0.95 > 0.05 > chance[("card", 0, 0, None, 0, None)]


def test_secrets_in_known_formats_and_random_tokens(spark):
    rng = random.Random(5)
    random_token = lambda: "".join(rng.choice(secret_scan.LETTERS[:62]) for _ in range(24))
    samples = spark.createDataFrame([(random_token(), True) for _ in range(200)]
                                    + [(rng.choice(WORDS) + "_" + "".join(rng.choices(WORDS, k=6)), False) for _ in range(400)],
                                    "token string, secret boolean")
    held = [random_token() for _ in range(30)]
    texts = ["Token: 'abc' api_key=\"abcdef\" 🙂 AKIA" + "Q" * 16, "f" * 24 + " " + "f" * 23, None, "", *held,
             *("".join(rng.choices(WORDS, k=7)) + "karuban" * 2 for _ in range(30))]
    rows = secret_scan.find_secrets(table(spark, texts), samples).orderBy("doc_id").collect()
    assert [(s.kind, s.start, s.end) for s in rows[0].base] == [("assign", 13, 28), ("access", 32, 52)]
    assert [(s.kind, s.start, s.end) for s in rows[1].base] == [("hex", 0, 24)]
    assert rows[2].base == rows[3].base == []
    assert sum(bool(r.extra) for r in rows[4:34]) >= 28 and sum(bool(r.extra) for r in rows[34:]) <= 1


@pytest.mark.parametrize("part_chars", [10**6, 400])
def test_benchmark_passages_match_a_window_scan(spark, part_chars):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (5, 12, 13, 14, 30, 40)] + ["same " * 20, None, "..."]
    texts = [prose(rng, 30) + " " + " ".join(items[i].split()[a:a + n]).upper() + "; " + prose(rng, 9)
             for i in range(7) for a, n in ((0, 40), (3, 13), (2, 12))] + [None, "", "same " * 15, items[4] + " " + items[5]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = contamination.find_passages(table(spark, texts), bench, part_chars=part_chars).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words, hit, names = contamination.words_of(text), set(), set()
        for name, item in enumerate(items):
            theirs = contamination.words_of(item)
            size = min(13, len(theirs))
            windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for at in range(len(words)):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    names.add(str(name))
        assert (row.n_words, row.n_hit, list(row["items"])) == (len(words), len(hit), sorted(names))


def test_original_spans_point_at_the_words():
    assert contamination.original_spans("Ah, the 文x end!", [(1, 3)]) == [(4, 10)]


def test_texts_that_spell_out_an_added_token_are_encoded_like_any_other():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>\n\n y", "plain  text"]
    plain = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in token_files.PieceEncoder(path).encode(texts)] == plain


def test_pieces_with_any_white_space_are_encoded_like_whole_texts():
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", "\n", "a\n\nb", "  x\n y", "don't 's\x1c b\x1f\x1c", "a\xa0b\u3000 c", "1\n2 3\r\n", "\ta \t", "'\n's _a_1"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_give_back_the_ids_of_whole_texts(docs, texts, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, at = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, str(scratch / "tokens"), path, length=128)
    for text, row in zip(texts, token_files.read_token_files(files).orderBy("doc_id").collect()):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_token_counts_match_a_full_search():
    scores = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "ab": -2.2, "b": -3.0, "▁ab": -4.1, "ba": -2.0, "aba": -4.0}

    def best(word):
        if not word:
            return 0.0, 0
        found = [(score + rest[0], rest[1] - 1) for piece, score in scores.items() if word.startswith(piece)
                 for rest in [best(word[len(piece):])]]
        size = len(word[0].encode())
        rest = best(word[1:])
        return max([*found, (rest[0] + size * token_counts.BYTE_SCORE, rest[1] - size)])
    words = ["a", "ab", "aba", "abab", "abba", "bé", "b", "", "aab"]
    assert token_counts.count_tokens(words, scores) == {w: -best("▁" + w)[1] for w in words}


def test_quality_on_labels_that_training_never_saw(spark, tables: Path):
    docs = spark.read.parquet(str(tables / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(tables / "sf0.1" / "labels.parquet")).select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    rated = quality.rate_documents(docs, labels.where("doc_id % 4 > 0")).select("doc_id", "kept")
    held = labels.where("doc_id % 4 = 0").join(rated, "doc_id").groupBy("good", "kept").count().collect()
    n = {(r.good, r.kept): r["count"] for r in held}
    assert n[True, True] >= 0.97 * (n[True, True] + n.get((True, False), 0))
    assert n[False, False] >= 0.75 * (n[False, False] + n.get((False, True), 0))


def test_letters_are_counted_alike_in_texts_of_any_length():
    short, long = (set(quality.features("ab ²²²²²²²² " * n).tolist()) for n in (1500, 2500))
    assert len(short ^ long) <= 4  # size and variety may differ, the share of letters may not


def test_every_text_teaches_ordinary_words(spark):
    docs = table(spark, [f"plainword{i % 7} and token=abcdef{i}" if i % 10 == 0 else f"word_{i:05}" for i in range(25_000)])
    tokens = secret_scan.labelled_tokens(docs, secret_scan.spans_of_formats(docs))
    assert {r.secret: r["count"] for r in tokens.groupBy("secret").count().collect()} == {True: 2500, False: 22_500}


def test_a_site_is_judged_by_its_other_documents(spark, monkeypatch):
    odds = {"a": [3.0, 3.0, 2.0, -1.0], "b": [-2.0, -3.0, -2.5], None: [0.5]}
    rows = [(10 * i + j, j, host, f"p{j % 2}", x) for i, (host, xs) in enumerate(odds.items()) for j, x in enumerate(xs)]
    scored = spark.createDataFrame(rows, "doc_id long, text_key long, host string, path string, log_odds double")
    monkeypatch.setattr(quality, "train", lambda *_: None)
    monkeypatch.setattr(quality, "evidence", lambda *_: scored)
    got = {r.doc_id: r for r in quality.rate_documents(None, None).collect()}
    p = {r[0]: 1 / (1 + np.exp(-r[4])) for r in rows}
    share = sum(p.values()) / len(p)
    groups = [[p[r[0]] for r in rows if r[2] == host] for host in odds]
    between = max(0.0, sum(sum(g)**2 / len(g) for g in groups) / len(p) - share**2 - share * (1 - share) * len(groups) / len(p))
    strength = min(1e6, max(1.0, share * (1 - share) / max(between, 1e-9) - 1))
    assert len(got) == len(rows)
    for doc_id, _, host, path, x in rows:
        others = [p[r[0]] for r in rows if r[2] == host and r[0] != doc_id]
        near = [p[r[0]] for r in rows if r[2] == host and r[3] == path and r[0] != doc_id]
        host_rate = (sum(others) + strength * share) / (len(others) + strength)
        path_rate = (sum(near) + strength * host_rate) / (len(near) + strength)
        assert (got[doc_id].host_rate, got[doc_id].path_rate) == pytest.approx((host_rate, path_rate))
        want = x + np.log(path_rate / (1 - path_rate)) - np.log(share / (1 - share))
        assert got[doc_id].good == pytest.approx(1 / (1 + np.exp(-want)))
