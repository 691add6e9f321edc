"""Field extraction from stored product list pages.

Pages are split into items with built-in regular-expression and array
functions, so the work stays in the JVM and is spread over pages.  An item
runs from its ``<div class="item">`` to the balancing ``</div>``, found with a
running div depth over the tags that follow it; an item cut off runs to the
page end.  Fields are the first match of each pattern inside the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_OPEN = '<div class="item">'

# Patterns of the list page layout (Java regular expressions).
LINK = r'<a href="([^"]*)">'
IMAGE = r'(?s)<img.*src="(.*?)"'
TITLE = r'<span class="title">(.*?)</span>'
RATING = r'<span class="rating_num"[^>]*>(.*?)</span>'
VOTES = r'<span>(\d+)人评价</span>'
BLURB = r'<span class="inq">(.*?)</span>'
DETAILS = r'(?s)<p class="">(.*?)</p>'


def _first(text: Column, pattern: str) -> Column:
    """First capture of ``pattern`` in ``text``, null when there is none."""
    found = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.when(F.size(found) > 0, found[0])


def _item_body(chunk: Column) -> Column:
    """Cut a chunk starting at an item's open tag at the item's balancing end tag."""
    pieces = F.split(chunk, r"(?=<div[\s>]|</div>)")
    step = F.transform(pieces, lambda p: F.when(p.startswith("</div>"), -1)
                       .when(p.rlike(r"^<div[\s>]"), 1).otherwise(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("i"), F.lit(-1).alias("end"))
    scan = F.aggregate(step, start, lambda acc, d: F.struct(
        (acc["depth"] + d).alias("depth"), (acc["i"] + 1).alias("i"),
        F.when((acc["end"] < 0) & (acc["depth"] + d == 0), acc["i"] + 1).otherwise(acc["end"]).alias("end")))
    end = scan["end"]
    closed = F.concat(F.array_join(F.slice(pieces, 1, F.greatest(end - 1, F.lit(1))), ""), F.lit("</div>"))
    return F.when(end > 0, closed).otherwise(chunk)


def extract_html_fields(pages: DataFrame, html: str = "html", key: str = "page_id") -> DataFrame:
    """One row per item: ``page_id, item_no`` and link, image, titles, rating, votes, blurb, details."""
    chunks = F.filter(F.split(F.col(html), r'(?=<div class="item">)'), lambda c: c.startswith(ITEM_OPEN))
    items = (pages.where(F.col(html).isNotNull())
             .select(key, F.posexplode(chunks).alias("pos", "chunk"))
             .select(key, (F.col("pos") + 1).cast("int").alias("item_no"), _item_body(F.col("chunk")).alias("item")))
    item = F.col("item")
    titles = F.regexp_extract_all(item, F.lit(TITLE), 1)
    details = _first(item, DETAILS)
    details = F.regexp_replace(F.regexp_replace(F.regexp_replace(details, r"<br/>\s*", ""), "/", ""),
                               r"^\s+|\s+$", "")
    blurb = _first(item, BLURB)
    return items.select(
        key, "item_no",
        _first(item, LINK).alias("link"),
        _first(item, IMAGE).alias("image"),
        F.when(F.size(titles) > 0, titles[0]).alias("title"),
        F.when(F.size(titles) == 2, F.regexp_replace(titles[1], "/", "")).otherwise(F.lit(" ")).alias("other_title"),
        _first(item, RATING).alias("rating"),
        _first(item, VOTES).alias("votes"),
        F.coalesce(F.regexp_replace(blurb, "。", ""), F.lit(" ")).alias("blurb"),
        F.coalesce(details, F.lit(" ")).alias("details"))
