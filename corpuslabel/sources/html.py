"""Category records from fetched taxonomy pages.

Each page repeats a block ``<div class="columns divided">`` holding a
heading ``<h4>CODE <span>(Name)</span></h4>`` and a second column of
description paragraphs. Spark splits the pages into blocks; the standard HTML
parser reads each block, so every character reference is decoded and a column
ends at its own closing tag.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_START = '<div class="columns divided">'
FIELDS = T.StructType([T.StructField(name, T.StringType()) for name in ("code", "name", "description")])


class CategoryBlock(HTMLParser):
    """The heading's own text, its span's text and the second column's text."""

    def __init__(self, block: str):
        super().__init__(convert_charrefs=True)
        self.code = self.name = self.description = ""
        self.heading = None  # the field that heading text belongs to
        self.depth = 0  # open div elements, counted from the second column
        self.column_read = False
        self.feed(block)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "h4" and not self.code:
            self.heading = "code"
        elif tag == "span" and self.heading:
            self.heading = "name"
        elif tag == "div" and self.depth:
            self.depth += 1
        elif tag == "div" and not self.column_read and dict(attrs).get("class") == "column":
            self.depth, self.column_read = 1, True

    def handle_endtag(self, tag):
        if tag == "h4" or (tag == "span" and self.heading == "name"):
            self.heading = None
        elif tag == "div" and self.depth:
            self.depth -= 1

    def handle_data(self, data):
        if self.heading:
            setattr(self, self.heading, getattr(self, self.heading) + data)
        if self.depth:
            self.description += data


@F.pandas_udf(FIELDS)
def block_fields(blocks: pd.Series) -> pd.DataFrame:
    parsed = [CategoryBlock(block) for block in blocks]
    return pd.DataFrame({
        "code": [p.code.strip() for p in parsed],
        "name": [p.name.strip().removeprefix("(").removesuffix(")") for p in parsed],
        "description": [p.description for p in parsed],
    })


def extract_category_records(pages: DataFrame, page_col: str = "page_id",
                             html_col: str = "html") -> DataFrame:
    """One row per block: page_id, position (from 0 within the page),
    code, name and description."""
    blocks = pages.select(
        page_col, F.posexplode(F.split(F.col(html_col), BLOCK_START)).alias("pos", "block")
    ).filter(F.col("pos") > 0)
    return blocks.select(page_col, (F.col("pos") - 1).cast("int").alias("position"),
                         block_fields("block").alias("fields")).select(page_col, "position", "fields.*")
