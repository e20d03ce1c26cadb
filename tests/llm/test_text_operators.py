"""Each text operator against a plain version of itself, on small rows with odd ones among them.

All texts, pages and labels here are made up for the tests.
"""

import base64
import gzip
import hashlib
import itertools
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from medalstar.llm import batches, leaks, lines, packing, quality, simhash, substrings, url_filter, warc, wordpiece
from medalstar.llm.gray_index import close_pairs, gray_rank
from medalstar.llm.html_text import page_texts, render
from medalstar.llm.vocabulary import tokenizer_path

DOCS = "doc_id bigint, text string, lang string, source string, line string"
WORDS = [a + b for a in ("ba", "Ko", "lu", "mé", "ni") for b in ("ra", "st", "ve", "x,", "zo", "ß")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice((" ", " ", " ", "\n", "\t ")) for _ in range(n))


def edited(text: str, n: int, seed: int = 0) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(n):
        words[pick.randrange(len(words))] = "new"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 400)
    found = [None, "", " \n ", "one", "two words", base, base, edited(base, 1), edited(base, 2), base[500:1200], prose(2, 60) * 3, prose(3, 5000)]
    return dict(enumerate([*found, *(prose(k, 50 + k) for k in range(10, 40)), prose(5, 30) + base[300:900] + prose(6, 30)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", None)[i % 2], f"s{i % 4}" if i % 5 else None, "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_close_pairs_are_all_pairs_within_the_limit():
    codes = np.unique(np.random.default_rng(1).integers(0, 2**10, 400)).astype(np.uint64)
    tree = (codes % np.uint64(3)).astype(int)
    order = np.lexsort((gray_rank(codes), tree))
    codes, tree = codes[order], tree[order]
    found = {pair for a, b in close_pairs(codes, tree, 2) for pair in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for i, j in itertools.combinations(range(len(codes)), 2) if tree[i] == tree[j] and (int(codes[i]) ^ int(codes[j])).bit_count() <= 2}


def test_near_duplicate_groups(docs, texts):
    def plain(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    want = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in want}
    for _ in want:
        for i, j in itertools.combinations(want, 2):
            if (want[i] ^ want[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {i: (want[i], group[i]) for i in want}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_one_row_stays_of_each_group(spark):
    a, b, c = (prose(k, 80) for k in (1, 2, 3))
    rows = [(1, a), (1, a), (2, a), (1, b), (0, b), (None, c), (None, c), (None, a)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (0, b), (None, c)], key=str)


def test_repeats_are_cut_as_by_hand(spark, docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                covered[at : at + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(covered), b" ".join(w for w, c in zip(words, covered) if not c).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in substrings.remove_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 1000
    twice = spark.createDataFrame([(7, prose(1, 80)), (7, prose(1, 80)), (None, prose(2, 80)), (8, prose(2, 80))], "doc_id bigint, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in substrings.remove_repeats(twice.repartition(4)).collect()) == [(0, 0), (7, 0), (7, 0), (8, 80)]


def test_quality_counts(docs, texts):
    rows = {r["doc_id"]: r for r in quality.measure(docs).collect()}
    for i, text in texts.items():
        text = text or ""
        words, found = text.encode().split(), [x for x in text.split("\n") if x.encode().split()]
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {p for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for p in range(k, k + 8)}
        want = (len(words), sum(len(w.decode()) for w in words), len(found) - len(set(found)), len(again))
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == want


def test_cutoffs_keep_false_rejections_in_bounds(spark):
    pick = random.Random(4)
    rows = [(i, prose(i, 40) + "#" * (pick.random() < 0.5) * (i % 3 == 0) * 60, "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int("#" not in text), None) for i, text, _ in rows] + [(None, 1, None), (1, None, None)], "doc_id bigint, quality int, toxic int")
    judged = {r["doc_id"]: r["kept"] for r in quality.assess(docs, labels, risk=0.02).collect()}
    assert all(judged[i] == ("#" not in text) for i, text, _ in rows)
    few = quality.assess(docs.limit(50), labels)  # too few labels prove nothing, so nothing is rejected
    assert few.where("kept = base_failed").count() == 0


def test_cutoffs_need_few_labels(spark):
    # 4 strata at the default risk and level: 437 good labels prove a cutoff, 436 do not.
    rows = [(1000 * k + i, prose(i, 30).replace("\n", " ") + "#" * 90 * (i >= n), f"l{k}") for k, n in enumerate((437, 436, 1, 1)) for i in range(n + 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int("#" not in text)) for i, text, _ in rows], "doc_id bigint, quality int")
    judged = {r["doc_id"]: r["kept"] for r in quality.assess(docs, labels).collect()}
    assert judged == {i: lang != "l0" or "#" not in text for i, text, lang in rows}


def test_binomial_bound(spark):
    from math import comb

    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(k, 50) for k in range(0, 50, 7)], "k bigint, n bigint")
    for r in rows.select("k", quality.binomial_cdf(F.col("k"), F.col("n"), 0.1).alias("p")).collect():
        assert r["p"] == pytest.approx(sum(comb(50, i) * 0.1**i * 0.9 ** (50 - i) for i in range(r["k"] + 1)))


def test_workers_forget_what_earlier_jobs_remembered():
    sizes = batches.Remembered(len)
    assert sizes["word"] == 4 and len(sizes) == 1
    batches.forget_all()
    assert not sizes and sizes["other"] == 5


def test_lines_on_many_sites_go(spark):
    notice = "All rights kept."
    rows = [(i, f"{prose(i, 30)}\n {notice}\n{prose(100 + i, 30)}", f"s{i}", 1, "x") for i in range(12)]
    rows += [(50, notice, "s1", 1, "x"), (51, None, "s2", 1, "x"), (52, prose(52, 9) + "\nrare", None, 1, "x"), (53, "rare", "s3", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, removed_lines int, _rest string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"], r["_rest"]) for r in lines.remove_shared_lines(docs).collect()}
    for i, text, _, _, other in rows:
        want = (text.replace(f"\n {notice}", ""), 1) if i < 12 else ("", 1) if i == 50 else (text, 0)
        assert got[i] == (*want, other)
    assert lines.shared_lines(docs, min_sites=13).count() == 0


def test_menus_go_from_short_pages_and_copied_articles_stay(spark):
    menu = "Home\nAll our offers at a glance\nTerms of use"
    pages = [(i, f"{menu}\n{prose(i, 5)}", f"s{i}") for i in range(50)]
    pages += [(60, f"{menu}\n{prose(60, 90)}", "s1"), *[(61, f"{menu}\n{prose(61, 12)}", "s2")] * 9]
    article = [f"{k} {prose(k, 30)}".replace("\n", " ") for k in range(12)]
    copies = [(100 + i, "\n".join([*article[:i], f"edited {i}", *article[i + 1 :]]), f"s{i}") for i in range(12)]
    copies += [(200 + i, edited("\n".join(article), 20, i), f"s{i}") for i in range(40)]
    docs = spark.createDataFrame(pages + copies, "doc_id bigint, text string, source string")
    got = sorted((r["doc_id"], r["text"], r["removed_lines"]) for r in lines.remove_shared_lines(docs).collect())
    assert got == [(i, text.removeprefix(f"{menu}\n"), 3) for i, text, _ in pages] + [(i, text, 0) for i, text, _ in copies]


def test_shared_lines_match_a_plain_count(spark):
    pick = random.Random(4)
    notices = [f"notice {k}" for k in range(12)]
    rows = []
    for i in range(300):
        own = [prose(1000 + 9 * i + k, 12).replace("\n", " ") for k in range(3)]
        found = [n for k, n in enumerate(notices) if pick.random() < 0.01 * (k + 1)]
        text = own + found
        pick.shuffle(text)
        rows.append((i, "\n".join(text), f"s{pick.randrange(25)}"))
    sites = {n: len({s for _, text, s in rows if n in text.split("\n")}) for n in notices}
    gone = {n for n in notices if sites[n] >= 10}
    assert 0 < len(gone) < len(notices)
    got = {r["doc_id"]: r["text"] for r in lines.remove_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert got == {i: "\n".join(line for line in text.split("\n") if line not in gone) for i, text, _ in rows}


@pytest.mark.parametrize("block_chars", [leaks.BLOCK_CHARS, 1500])
def test_edited_benchmark_items_are_found(spark, monkeypatch, block_chars):
    monkeypatch.setattr(leaks, "BLOCK_CHARS", block_chars)
    items = {i: prose(200 + i, 30) for i in range(20)}
    pick = random.Random(9)

    def typos(text):
        chars = list(leaks.normalize(text))
        for _ in range(leaks.edit_budget(len(chars))):
            chars[pick.randrange(len(chars))] = pick.choice(("", "q", "qq"))[:1]
        return "".join(chars)

    rows = [(i, f"{prose(i, 100)} {typos(t)} {prose(i + 50, 100)}") for i, t in items.items()] + [(90, None), (91, ""), (92, prose(92, 300)), (93, items[3][:60])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*items.items(), (98, None), (99, "tiny")], "item_id bigint, text string")
    found = leaks.benchmark_leaks(docs.repartition(3), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in items}
    assert sorted(r["doc_id"] for r in leaks.drop_leaking(docs, benchmark).collect()) == [90, 91, 92, 93]


def test_url_rules_and_spread_of_distrust(spark):
    rules = [("block", "net", "/"), ("allow", "good.net", "/en/"), ("block", "shop.com", "/de/")]
    bad = '<a href="http://evil.net/x">x</a>'
    rows = [
        (1, "http://WWW.Good.net/en/a?b", None, "www.good.net", "/en/a", "good.net/en/", "allow"),
        (2, "http://evil.net/en/#c", "", "evil.net", "/en/", "net/", "block"),
        (3, "https://shop.com/de/x", "", "shop.com", "/de/x", "shop.com/de/", "block"),
        (4, "https://shop.com/fr/x", "", "shop.com", "/fr/x", None, "allow"),
        (5, "http://friend.org/", bad, "friend.org", "/", None, "block"),
        (6, "http://evil.net", "", "evil.net", "", None, "block"),
        (7, None, None, "", "", None, "allow"),
        (8, "no address", bad, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id bigint, url string, html string")
    got = url_filter.judge_pages(pages, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got)) == [(r[0], *r[3:]) for r in rows]


def test_rendered_pages(spark):
    html = (
        "<title>no</title><body>Hi <b>there</b>,you<p>One<p>Two &amp; x<br>y<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>x<td>long"
        "<tr><th>yyy</th><td>z</table><div hidden>no</div><pre>a\n  b</pre><i style='display:none'>no</i>end<!-- no -->"
    )
    text = "Hi there,you\n\nOne\n\nTwo & x\ny\n\n- a\n- b\n  1. c\n\nx   | long\nyyy | z\n\na\n  b\n\nend"
    assert render(html) == text
    rows = spark.createDataFrame([(1, html), (2, None), (3, "<" * 50), (4, "<b>" * 5000 + "deep"), (5, "</p></td>a<td>b")], "page_id bigint, html string")
    assert {r["page_id"]: r["text"] for r in page_texts(rows).collect()} == {1: text, 2: "", 3: "<" * 50, 4: "deep", 5: "ab"}


@pytest.mark.parametrize("rest", ["<p>Hello", "Hello", "<meta name=a>\n<b>Hello</b>", "<noscript><img></noscript><div>Hello", "</head>Hello", "<body>Hello"])
def test_a_head_without_end_hides_no_text(rest):
    assert render(f"<html><head>\n<title>x</title>{rest}") == "Hello"


def test_piece_counts_are_those_of_greedy_splitting(spark):
    entries = ["a", "b", "ab", "abc", "bcd", "cde", "abcde"]
    counter = wordpiece.PieceCounter(entries)

    def greedy(word):
        count = 0
        while word:
            size = max((len(e) for e in entries if word.startswith(e)), default=0)
            if not size:
                return 0
            count, word = count + 1, word[size:]
        return count

    for word in ("".join(w) for n in range(8) for w in itertools.product("abcde", repeat=n)):
        assert counter.count(word) == greedy(word)
    docs = spark.createDataFrame([(1, "The theatre"), (2, None), (3, "")], "doc_id bigint, text string")
    rows = wordpiece.token_counts(docs, tokenizer_path("word_bpe_49k.json")).collect()
    assert sorted(tuple(r)[:2] for r in rows) == [(1, 2), (2, 0), (3, 0)] and all(r["n_unknown"] == 0 for r in rows)


def test_packed_pieces_hold_every_id_once(docs, texts):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    pieces = packing.pack_documents(docs, path).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert (own["start"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() == len(ids[i])
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[i][p.start : p.start + p.length].tobytes()) and p.doc_tokens == len(ids[i])
    assert set(pieces["doc_id"]) == set(ids)
    for _, row in pieces.sort_values("offset").groupby("sequence_id"):
        assert (row["offset"] == row["length"].cumsum() - row["length"]).all() and row["length"].sum() == row["window"].iloc[0]


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 20
    rows = [(3, "http://a/", page), (1, "http://b/", page), (2, None, "short"), (4, "x\ny", "short"), (5, "http://c/", None), (None, "http://d/", "WARC/1.1\r\n" * 30)]
    path = os.path.join(tempfile.mkdtemp(), "archives")
    warc.write_warc(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = {r["record_id"]: r for r in warc.read_warc(spark, path).collect()}
    assert len(found) == 6 and all(r["problem"] is None for r in found.values())
    for i, _, html in rows:
        row, data = found[f"<urn:page:{'' if i is None else i}>"], (html or "").encode()
        again = i == 3
        assert row["record_type"] == ("revisit" if again else "response") and row["refers_to"] == ("<urn:page:1>" if again else None)
        assert row["payload"] == (None if again else data) and row["payload_bytes"] == len(data)
        assert row["payload_digest"] == "sha256:" + hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_after_damage_are_recovered(pack):
    records = [pack(b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 40\r\n\r\n%s\r\n\r\n" % (i, b"%d" % i * 40)) for i in range(5)]
    cut = [*records[:1], records[1][: len(records[1]) // 2], *records[2:4], records[4][: len(records[4]) // 2]]
    rows = list(warc.read_records(b"".join(cut)))
    assert [r.get("record_id") for r in rows] == ["<0>", None, "<2>", "<3>", None]
    assert [(r["start"], r["length"]) for r in rows] == list(zip(itertools.accumulate([0, *map(len, cut[:-1])]), map(len, cut)))


def test_a_member_that_lacks_only_its_end_gives_its_record():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <1>\r\nContent-Length: 4\r\n\r\ntext\r\n\r\n"
    rows = list(warc.read_records(gzip.compress(record)[:-5]))
    assert [(r.get("payload"), r["problem"]) for r in rows] == [(b"text", None), (None, "member without end")]


def archive(payloads, told):
    """An archive made up for the test, each payload with a digest told for it."""
    head = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nWARC-Payload-Digest: %s\r\nContent-Length: %d\r\n\r\n"
    return [(head % (i, told(p), len(p))).encode() + p + b"\r\n\r\n" for i, p in enumerate(payloads)]


@pytest.mark.parametrize("told", [
    lambda p: f"sha1:{hashlib.sha1(p).hexdigest()}",
    lambda p: f"sha1:{base64.b32encode(hashlib.sha1(p).digest()).decode()}",
    lambda p: f"sha256:{hashlib.sha256(p).hexdigest()}",
])
def test_payloads_are_held_against_their_digests(told):
    data = b"".join(archive([b"first", b"second", b"third"], told)).replace(b"second", b"secund")
    assert [(r.get("record_id"), r["problem"]) for r in warc.read_records(data)] == [("<0>", None), (None, "wrong digest"), ("<2>", None)]


def test_records_before_damage_in_one_member_are_kept():
    pick = random.Random(2)
    payloads = [bytes(pick.randrange(256) for _ in range(500)) for _ in range(300)]
    data = bytearray(gzip.compress(b"".join(archive(payloads, lambda p: f"sha1:{hashlib.sha1(p).hexdigest()}"))))
    half = len(data) // 2
    data[half : half + 40] = b"\xff" * 40
    rows = list(warc.read_records(bytes(data) + gzip.compress(archive([b"later"], lambda p: "none")[0])))
    assert [r["payload"] for r in rows if not r["problem"]][:-1] == payloads[: len(rows) - 2] and len(rows) > 120
    assert rows[-2]["problem"] == "damaged member" and rows[-1]["payload"] == b"later"


def test_large_pages_have_archives_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 40_000)
    path = os.path.join(tempfile.mkdtemp(), "archives")
    rows = [(i, "http://a/", f"{i}" * (30_000 if i % 5 == 0 else 5)) for i in range(1, 21)]
    warc.write_warc(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1), path)
    found = warc.read_warc(spark, path).collect()
    assert sorted(r["payload"].decode() for r in found) == sorted(html for _, _, html in rows)
    assert len({r["path"] for r in found}) == 5


def test_empty_tables(spark, docs):
    none, path = docs.where("false"), tokenizer_path("word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    archives = os.path.join(tempfile.mkdtemp(), "archives")
    warc.write_warc(pages, archives)
    for result in (
        simhash.near_duplicate_groups(none), quality.assess(none, labels), lines.remove_shared_lines(none), substrings.remove_repeats(none),
        leaks.benchmark_leaks(none, benchmark), leaks.benchmark_leaks(docs, benchmark), url_filter.judge_pages(pages, []), page_texts(pages),
        wordpiece.token_counts(none, path), packing.pack_documents(none, path), warc.read_warc(spark, archives),
    ):
        assert result.count() == 0
