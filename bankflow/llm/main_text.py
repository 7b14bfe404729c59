"""Extract the main text of web pages using per-host wrapper induction.

Pages are shuffled once, by host. Large hosts are hash-partitioned into shards of bounded size. Each shard infers the
host's wrapper from all of its own pages (``wrappers``) and uses it to extract their articles (``article_slots``). This
avoids skew: even a host with a third of the crawl is spread over a number of tasks proportional to its size.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from bankflow.llm.article_slots import extract_articles
from bankflow.llm.columns import empty_if_null
from bankflow.llm.html_tokens import tokenize
from bankflow.llm.steps import checkpoint
from bankflow.llm.wrappers import infer_wrapper
from bankflow.operators.skew import lookup_join

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"


def _extract_shard_text(shard: pa.Table) -> pa.Table:
    pages = shard.sort_by([("page_id", "ascending"), ("html", "ascending")])
    wrapper = infer_wrapper(tokenize(page.as_py()) for page in pages["html"])
    texts = pa.array(
        ["\n\n".join(blocks) for blocks in extract_articles(wrapper)],
        pages["html"].type,
    )
    return pages.select(["page_id", "url"]).append_column("text", texts)


def extract_main_text(
    pages: DataFrame, shard_pages: int = 128, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. ``shard_pages`` and ``shard_bytes`` limit the average shard size, not the size of each shard.

    Null or empty pages, and pages without an article, produce empty text. Pages without a host are grouped as one
    host. For a single-page host, the page is its own wrapper and extraction relies only on its structure and tag and
    attribute words. Duplicate rows are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    host = lower(regexp_extract(empty_if_null("url"), _HOST_PATTERN, 1)).alias("host")
    pages_with_host = pages.select(
        "page_id", "url", host, make_valid_utf8(empty_if_null("html")).alias("html")
    )
    num_shards = ceil(
        greatest(count("*") / shard_pages, F.sum(octet_length("html")) / shard_bytes)
    )
    large_hosts = checkpoint(
        pages_with_host.groupBy("host")
        .agg(num_shards.alias("shards"))
        .filter("shards > 1"),
        "hosts",
    )
    return (
        lookup_join(pages_with_host, large_hosts, "host", "left")
        .withColumn(
            "shard", pmod(xxhash64("page_id", "url"), coalesce("shards", lit(1)))
        )
        .groupBy("host", "shard")
        .applyInArrow(
            _extract_shard_text,
            pages.select("page_id", "url").schema.toDDL() + ", text string",
        )
    )
