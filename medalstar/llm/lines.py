"""Removing lines that many sites share: menus, notices, licence lines.

How many sites a line stands on is estimated by a HyperLogLog sketch per line, which Spark
merges on the way, so a line found everywhere costs no more than any other.  Only lines
whose estimate lies near the limit are counted exactly.

An article that many sites copy is no notice, though its lines stand on many sites too.  So
near copies of one text count as one text, on one site.

Everything is built-in column functions: texts are never handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalstar.operators.star import small_side
from medalstar.session import checkpoint_root

MIN_SITES = 10
# Texts are near copies if they have this share of their word pairs in common, as estimated
# from so many of the pairs.
COPY_SHARE = 0.6
PAIRS = 128
SKETCH_LOG_SIZE = 12
# Six standard errors of a sketch of 2 ** SKETCH_LOG_SIZE registers.
MARGIN = 6 * 1.04 / 2 ** (SKETCH_LOG_SIZE / 2)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _hashed_lines(docs: DataFrame, *columns: str) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    sized = F.transform(lines, lambda line, at: F.struct(_line_hash(line).alias("line"), F.length(line).alias("size"), at.alias("at")))
    return docs.select(*columns, F.explode(sized).alias("_")).select(*columns, "_.*")


def _on_many_sites(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` values of ``lines (line, site)`` with at least ``min_sites`` different sites."""
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE))).alias("sites"))
    likely = spread.where(F.col("sites") >= int(min_sites * (1 - MARGIN))).checkpoint()
    certain = F.col("sites") > min_sites * (1 + MARGIN) + 1
    close = lines.join(small_side(likely.where(~certain).select("line")), "line", "left_semi")
    counted = close.groupBy("line").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    return likely.where(certain).select("line").unionAll(counted.select("line"))


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes ``(line)`` of the lines that stand on at least ``min_sites`` different sites.

    Lines are compared without their outer spaces.  Rows without a site do not count.
    """
    lines = _hashed_lines(docs.where(F.col(site).isNotNull()), site)
    return _on_many_sites(lines.select("line", F.col(site).cast("string").alias("site")), min_sites)


def _word_pairs(words: str) -> Column:
    """The smallest hashes of the pairs of neighbours in an array of words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda word, following: F.hash(word, following))
    return F.slice(F.sort_array(F.array_distinct(pairs)), 1, PAIRS)


def _common_share(a: str, b: str) -> Column:
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, PAIRS)
    return F.size(F.array_intersect(F.array_intersect(a, b), smallest)) / F.size(smallest)


def _sites_of_different_texts(found: DataFrame) -> DataFrame:
    """``(line, site)``, one row for each different text that a line of ``found`` stands in.

    Each line has a model, the text with the most characters in lines of ``found``: of a
    copied article, a copy with few edits.  Near copies of the model count as one text.
    """
    texts = found.groupBy("version").agg(
        F.min("site").alias("site"), F.first("pairs").alias("pairs"), F.collect_set(F.struct("at", "line", "size")).alias("lines")
    ).checkpoint()
    size = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["size"])
    placed = texts.select("version", "site", "pairs", size.alias("size"), F.explode(F.array_distinct("lines.line")).alias("line"))
    models = placed.groupBy("line").agg(F.max_by(F.struct("version", "pairs"), F.struct("size", "version")).alias("model")).checkpoint()
    compared = placed.join(small_side(models), "line")
    text = F.when(_common_share("pairs", "model.pairs") >= COPY_SHARE, F.col("model.version")).otherwise(F.col("version"))
    return compared.groupBy("line", text.alias("text")).agg(F.min("site").alias("site")).select("line", "site")


def _free_name(name: str, taken: list[str]) -> str:
    while name in {c.lower() for c in taken}:
        name += "_"
    return name


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with shared lines cut out of ``text``, and ``removed_lines``, how many went.

    A line is shared if at least ``min_sites`` sites have it in different texts, where near
    copies of one text count as one (see ``COPY_SHARE``).  It is cut from every text,
    whatever share of the text it makes up.  A text of shared lines alone becomes empty, and
    no row is dropped.  Texts without shared lines, null ones included, are unchanged.  Rows
    with one ``doc_id`` are told apart by their texts, and repeated rows count once.  A column
    ``removed_lines`` of ``docs`` is replaced; all others stay as they are.
    """
    checkpoint_root(docs.sparkSession)
    likely = shared_lines(docs, site, min_sites).checkpoint()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), F.col(site).cast("string").alias("site"), "text", F.split("text", "[ \\t-\\r]+").alias("words"))
    lines = _hashed_lines(keyed.withColumn("pairs", _word_pairs("words")), "doc_id", "version", "site", "pairs")
    found = lines.join(small_side(likely), "line", "left_semi").checkpoint()
    shared = _on_many_sites(_sites_of_different_texts(found.where("site IS NOT NULL")), min_sites).checkpoint()
    cuts = found.join(small_side(shared), "line", "left_semi").groupBy("doc_id", "version").agg(F.collect_set("line").alias("cut"))
    cut, rest = _free_name("_cut", docs.columns), _free_name("_rest", docs.columns)
    cuts = cuts.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("cut").alias(cut))
    same = docs["doc_id"].eqNullSafe(cuts["_id"]) & (F.xxhash64(docs["text"]) == cuts["_version"])
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(cut, _line_hash(line)))
    joined = docs.join(cuts, same, "left").withColumn(rest, F.when(F.col(cut).isNotNull(), left))
    gone = F.coalesce(F.size(F.split("text", "\n")) - F.when(F.col(rest).isNotNull(), F.size(rest)), F.lit(0))
    text = F.when(F.exists(rest, lambda line: line.rlike("[^ \\t-\\r]")), F.array_join(rest, "\n")).when(F.col(rest).isNotNull(), "").otherwise(F.col("text"))
    result = joined.withColumns({"removed_lines": gone, "text": text})
    return result.select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines")
