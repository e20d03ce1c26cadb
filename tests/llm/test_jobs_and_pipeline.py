"""The jobs over stored tables, and the whole pipeline, on small tables with odd rows.

All texts and pages are made up for the tests.
"""

import hashlib
import random
import tempfile

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from medalstar.llm import jobs
from medalstar.llm.vocabulary import tokenizer_path


def prose(seed, lines, length=14):
    pick = random.Random(seed)
    return "\n".join(" ".join(pick.choice(["river", "stone", "Walk", "seven", "glass", "door", "élan", "moon"]) + str(pick.randrange(60)) for _ in range(length)) for _ in range(lines))


LEAK = prose(500, 3)
MENU = "Home | About | Contact us today"


@pytest.fixture(scope="module")
def folder(spark):
    found = [(i, prose(i, 6), "en", f"site{i % 15}") for i in range(60)]
    found += [(60 + i, f"{MENU}\n{prose(100 + i, 8)}", "en", f"site{i}") for i in range(12)]
    found += [(80 + i, found[3][1], None, "copies") for i in range(3)]
    found += [(90, f"{prose(90, 3)}\n{LEAK}\n{prose(91, 3)}", "de", None), (91, None, None, None), (92, "", "en", "s"), (93, "too short", "en", "s")]
    path = tempfile.mkdtemp()
    rows = [(i, text, lang, source, None if text is None else len(text)) for i, text, lang, source in found]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (93, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(1, "http://a.org/", "<p>Hello" * 30), (2, "http://b.net/x", "<p>Hello" * 30), (3, None, None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path, {row[0]: row for row in rows}


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, folder):
    path, rows = folder
    pieces = corpus_pipeline.run(spark, path).collect()
    kept = {piece["doc_id"] for piece in pieces}
    assert kept == set(range(72))
    encode = Tokenizer.from_file(tokenizer_path(jobs.VOCABULARY)).encode
    for doc_id in kept:
        text = rows[doc_id][1].removeprefix(f"{MENU}\n")
        size = len(encode(text, add_special_tokens=False).ids) + 1
        assert sum(piece["length"] for piece in pieces if piece["doc_id"] == doc_id) == size


def test_stages_hand_on_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder[0]).schema.names == docs.schema.names, name


def test_jobs_judge_every_row(spark, folder):
    path, rows = folder
    tables = {"page_verdicts": 3, "page_texts": 3, "archived_pages": 3}
    tables |= dict.fromkeys(
        ["document_groups", "document_quality", "documents_without_shared_lines", "documents_without_repeats", "document_token_counts",
         "documents_like_benchmark", "similar_documents"], len(rows)
    )
    for name, size in tables.items():
        assert getattr(jobs, name)(spark, path).count() == size, name
    assert [(r["doc_id"], r["item_id"]) for r in jobs.benchmark_leaks(spark, path).collect()] == [(90, 1)]


def test_digests_of_what_is_left_and_of_archived_pages(spark, folder):
    path, rows = folder
    cut = {r["doc_id"]: r for r in jobs.documents_without_repeats(spark, path).collect()}
    assert cut[3]["kept_sha256"] == hashlib.sha256(" ".join(rows[3][1].split()).encode()).hexdigest()
    assert cut[80]["n_removed"] == cut[80]["n_words"] and cut[80]["kept_sha256"] == hashlib.sha256(b"").hexdigest()
    pages = {r["page_id"]: r for r in jobs.archived_pages(spark, path).collect()}
    payload = ("<p>Hello" * 30).encode()
    assert [(pages[i]["record_type"], pages[i]["refers_to"], pages[i]["payload_bytes"]) for i in (1, 2, 3)] == [("response", None, 240), ("revisit", 1, 240), ("response", None, 0)]
    assert pages[1]["payload_digest"] == pages[2]["payload_digest"] == hashlib.sha256(payload).hexdigest()
