"""Main text of web pages, with a style tree per site.

Each page is split into blocks, without the parts that its markup names as
menus, adverts, comments and the like.  The pages of a host are then merged
into one tree of branches, which finds the parts that only repetition gives
away.  A branch is important if its contents differ between pages, or if its
pages lay it out in different ways; both are measured as entropies.  Where a
site marks its texts as ``article`` or ``main``, branches beside these marks
count less.  Branches of low importance are cut from each page.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagstream.llm.html import Block, blocks
from tagstream.session import ensure_checkpoint_dir, new_work_dir

#: A branch is judged if so many different pages of a host have it.
LEAST_PAGES = 10
#: Branches below this importance, which lies between 0 and 1, are cut.
LEAST_IMPORTANCE = 0.2
#: What a branch beside all marks loses of its importance if the marks hold all texts of its site.
#: What differs from page to page stays, however a site sets its marks.
UNMARKED_LOSS = 0.5
MARKED = r"/(article|main)(\.|/|$)"
#: Beyond so many bytes of branches to cut, pages are shuffled to them instead.
BROADCAST_BYTES = 32 << 20


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def layouts(own: list[Block]) -> list[dict]:
    """The sequence of blocks below each branch of a page, as a hash."""
    below: dict[str, list[str]] = {}
    for block in own:
        steps = block.path.split("/")
        for depth in range(2, len(steps) + 1):
            below.setdefault("/".join(steps[:depth]), []).append(block.path)
    return [{"branch": branch, "layout": _signed(xxh64_intdigest("\n".join(paths)))}
            for branch, paths in below.items()]


def parse(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, content, blocks`` and ``layouts`` of every page; equal pages have
    equal ``content``."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [blocks(page or "") for page in batch["html"]]
            yield pd.DataFrame({
                "page_id": batch["page_id"], "url": batch["url"], "host": batch["url"].map(host),
                "content": [_signed(xxh64_intdigest("\n".join(block.text for block in own)))
                            for own in found],
                "blocks": [[block._asdict() for block in own] for own in found],
                "layouts": list(map(layouts, found))})

    named = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html")
    return named.mapInPandas(
        split, "page_id string, url string, host string, content long, "
        "blocks array<struct<path:string,text:string>>, "
        "layouts array<struct<branch:string,layout:long>>")


def low_branches(parsed: DataFrame, least_pages: int = LEAST_PAGES,
                 least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """The style tree's branches of low importance: ``site`` and their ``paths``.

    A text in ``n`` of a branch's ``m`` pages has entropy log n / log m, and a
    branch's content importance is 1 less the mean of its texts.  Its layout
    importance is the entropy of the sequences of blocks that its pages have
    there.  The larger of both counts, less up to ``UNMARKED_LOSS`` of it for a
    branch without marked texts, by the share of the site's texts that is
    marked.  Copies of a page count once.
    """
    # Copies are found by narrow rows; texts take part as hashes.
    firsts = parsed.groupBy("host", "content").agg(F.min("page_id").alias("page_id"))
    page = F.struct(F.transform("blocks", lambda block: F.struct(
        block["path"].alias("leaf"), F.xxhash64(block["text"]).alias("text"))).alias("texts"),
        "layouts")
    once = parsed.select("page_id", page.alias("page")).join(
        firsts.select("page_id", "host"), "page_id")
    texts = (once.select("host", F.explode(F.array_distinct("page.texts")).alias("at"))
             .groupBy("host", "at.leaf", "at.text").agg(F.count("*").alias("n")))
    leaves = texts.groupBy("host", "leaf").agg(
        F.sum(F.log("n")).alias("logs"), F.count("*").alias("texts"))
    steps = F.split("leaf", "/")
    marked = F.when(F.col("leaf").rlike(MARKED), F.col("texts")).otherwise(0).alias("marked")
    contents = (leaves.select("host", "logs", "texts", marked, F.explode(F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(steps), F.lit(2))),
        lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))).alias("branch"))
        .groupBy("host", "branch").agg(*(F.sum(x).alias(x) for x in ("logs", "texts", "marked"))))
    laid = (once.select("host", F.explode("page.layouts").alias("at"))
            .groupBy("host", "at.branch", "at.layout").agg(F.count("*").alias("n")))
    sites = laid.groupBy("host", "branch").agg(
        F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("spread"))
    layout = (F.log("m") - F.col("spread") / F.col("m")) / F.log("m")
    content = 1 - F.col("logs") / F.col("texts") / F.log("m")
    judged = sites.filter(F.col("m") >= least_pages).join(contents, ["host", "branch"]).select(
        "host", "branch", "texts", "marked", F.greatest(layout, content).alias("importance"))
    outermost = F.size(F.split("branch", "/")) == 2
    may_be_low = F.col("importance") * (1 - UNMARKED_LOSS) < least_importance
    low = judged.groupBy(F.col("host").alias("site")).agg(
        (F.sum(F.when(outermost, F.col("marked")))
         / F.sum(F.when(outermost, F.col("texts")))).alias("share"),
        F.collect_list(F.when(may_be_low, F.struct("branch", "marked", "importance"))).alias("all"))
    loss = F.coalesce("share", F.lit(0)) * UNMARKED_LOSS
    paths = F.transform(F.filter("all", lambda x: x["importance"] * F.when(
        x["marked"] == 0, 1 - loss).otherwise(1) < least_importance), lambda x: x["branch"])
    return low.select("site", paths.alias("paths")).filter(F.size("paths") > 0)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url`` and the main ``text`` of every page, blocks joined by line feeds.

    A null or empty page, and one without blocks, has the empty text.  Pages
    without a usable URL are taken as one host.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    stored = new_work_dir(spark, "page-blocks")
    parse(pages).write.parquet(stored)
    parsed = spark.read.parquet(stored)
    low = low_branches(parsed).checkpoint()
    held = low.agg(F.sum(F.octet_length(F.array_join("paths", " ")) + 64)).first()[0] or 0
    joined = parsed.join(F.broadcast(low) if held <= BROADCAST_BYTES else low,
                         F.col("host") == F.col("site"), "left")
    kept = F.filter("blocks", lambda block: ~F.exists(
        F.coalesce("paths", F.array().cast("array<string>")),
        lambda path: F.startswith(F.concat(block["path"], F.lit("/")), F.concat(path, F.lit("/")))))
    kind = pages.schema["page_id"].dataType
    return joined.select(F.col("page_id").cast(kind).alias("page_id"), "url", F.array_join(
        F.transform(kept, lambda block: block["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
