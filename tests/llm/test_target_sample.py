"""Importance resampling against a plain version.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import pytest

from medalstar.llm import batches, target_sample


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def features_of(text, max_run):
    words = words_of(text)
    return [" ".join(words[i : i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, min_words, max_run, seed=2024):
    def count(texts):
        found = {}
        for text in texts:
            for feature in features_of(text, max_run):
                bucket = zlib.crc32(feature.encode()) % 10_000
                found[bucket] = found.get(bucket, 0) + 1
        return found, sum(found.values())

    (everywhere, s_all), (aimed, t_all) = count(t for _, t in docs), count(target)
    rows = []
    for doc_id, text in docs:
        found = [zlib.crc32(f.encode()) % 10_000 for f in features_of(text, max_run)]
        gains = [math.floor(1000 * math.log((aimed.get(b, 0) + 1) * (s_all + 10_000) / ((everywhere.get(b, 0) + 1) * (t_all + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, len(words_of(text)) >= min_words))
    fit = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = fit[: percent * len(fit) // 100]
    ranks = {}
    for place, row in enumerate(drawn, start=1):
        ranks.setdefault(row, []).append(place)
    return sorted([(*r[:4], ranks[r].pop(0) if ranks.get(r) else None) for r in rows], key=repr)


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(3)
    common, rare = ["the", "And", "of", "it's", "naïve", "42"], ["Proof", "lemma", "THEOREM", "ß", "东西"]
    docs = [(k, " ".join(pick.choice(common + rare * (k % 3)) for _ in range(pick.randrange(5, 60)))) for k in range(400)]
    docs += [(500, None), (501, ""), (502, "--- !!"), (503, "word " * 300), (None, "of it " * 20), (None, "lemma " * 30)]
    docs += [(7, docs[7][1])] * 30
    return docs, ["lemma proof theorem " * 5, "Proof, of the lemma!", None, ""]


@pytest.mark.parametrize(("percent", "min_words", "max_run"), [(10, 20, 1), (60, 3, 2), (100, 0, 3), (0, 20, 1)])
def test_draw_equals_a_plain_version(spark, corpus, percent, min_words, max_run):
    docs, target = corpus
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(6)
    aimed = spark.createDataFrame([(t,) for t in target], "text string")
    rows = target_sample.draw_like_target(frame, aimed, percent, min_words, max_run).collect()
    assert sorted(map(tuple, rows), key=repr) == plain(docs, target, percent, min_words, max_run)


def test_long_texts_are_read_in_blocks(monkeypatch, spark):
    text = " ".join(random.Random(1).choice(["alpha", "Beta", "gämma", "x"]) for _ in range(3000))
    whole = target_sample.bucket_counts(spark.createDataFrame([(text,)], "text string"), 3)
    buckets = target_sample.Remembered(target_sample._bucket)
    monkeypatch.setattr(batches, "WORD_BLOCK", 37)
    parts = list(target_sample.feature_buckets(text.encode(), 3, buckets))
    assert len(parts) > 100 and sum(n for n, _ in parts) == 3000
    counted = [0] * target_sample.BUCKETS
    for _, found in parts:
        for bucket in found.tolist():
            counted[bucket] += 1
    assert counted == whole.tolist()


def test_cutoff_widens_a_bracket_that_misses(spark):
    scored = spark.range(5000).selectExpr("id * 7919 % 50 AS score", "id AS doc_id").repartition(4)
    want = sorted(((r["score"], r["doc_id"]) for r in scored.collect()), key=lambda r: (-r[0], r[1]))
    for n in (1, 101, 2503, 5000):
        assert target_sample.cutoff(scored, n, accuracy=3) == want[n - 1]


def test_empty_tables(spark):
    docs, aimed = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "text string")
    assert target_sample.draw_like_target(docs, aimed).count() == 0
