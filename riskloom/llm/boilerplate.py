"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices.

Line frequency is computed per site, so a small site's template lines are removed, while a sentence quoted
once on many sites is kept. Uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import document_key, materialize, text_or_empty
from riskloom.operators.skew import hot_keys_from_counts, salted_join

BOILERPLATE_RATIO = 0.05

# On a site with few pages every line exceeds the ratio, so also require a minimum page count.
MIN_PAGES = 5

_WHITE_SPACE = " \t\x0b\x0c\r"


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _line_hashes() -> Column:
    """Hash each line after trimming whitespace. Blank lines map to null."""
    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def _hash_page_lines(docs: DataFrame, host_col: str) -> DataFrame:
    columns = [
        document_key().alias("doc_key"),
        F.col(host_col).alias("host"),
        _line_hashes().alias("lines"),
    ]
    return materialize(
        docs.select(columns).filter(F.col("host").isNotNull()), "line-hashes"
    )


def _find_frequent_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    host_totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    common_lines = (
        pages.select(
            "host", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    line_counts = salted_join(
        materialize(common_lines, "common-lines"), host_totals, ["host"]
    )
    return materialize(
        line_counts.filter(F.col("pages") / F.col("host_pages") > ratio), "boilerplate"
    )


def remove_boilerplate(
    docs: DataFrame,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    host_col: str = "source",
) -> DataFrame:
    """Remove lines that appear on more than `ratio` of a host's pages and on at least `min_pages` of them.

    For each input row, returns `doc_id`, the cleaned `text`, `n_lines`, `n_removed_lines`, and the original
    row nested in the `document` struct to avoid column name collisions.

    Lines are split on line feeds and trimmed for comparison. A line counts once per page, but all of its
    occurrences are removed; blank lines are kept. Every row counts as a page, including duplicates.
    Documents with a null host are unchanged, null text stays null, and text that is all boilerplate
    becomes empty. Only hashes are aggregated, and the text is shuffled at most once.
    """
    pages = _hash_page_lines(docs, host_col)
    boilerplate = _find_frequent_lines(pages, ratio, min_pages)
    join_keys = ["host", "line"]
    lines = pages.select(
        "doc_key", "host", F.posexplode("lines").alias("position", "line")
    )
    removals = (
        salted_join(
            lines.dropna(),
            boilerplate.select(join_keys),
            join_keys,
            hot_keys=hot_keys_from_counts(boilerplate, join_keys, "pages"),
        )
        .groupBy("doc_key", "host")
        .agg(F.collect_set("position").alias("removed"))
    )
    docs_with_removals = docs.select(
        document_key().alias("doc_key"),
        F.col(host_col).alias("host"),
        F.struct("*").alias("document"),
    ).join(materialize(removals, "removals"), ["doc_key", "host"], "left")

    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get("lines", position)), "\n"
    )
    return (
        docs_with_removals.withColumn("text", F.col("document.text"))
        .withColumn("lines", _split_lines())
        .select(
            F.col("document.doc_id").alias("doc_id"),
            F.when(F.isnull("removed"), F.col("text"))
            .otherwise(cleaned_text)
            .alias("text"),
            F.when(text_or_empty() == "", 0)
            .otherwise(F.size("lines"))
            .cast("long")
            .alias("n_lines"),
            F.coalesce(F.array_size("removed"), F.lit(0))
            .cast("long")
            .alias("n_removed_lines"),
            "document",
        )
    )
