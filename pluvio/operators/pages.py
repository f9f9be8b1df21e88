"""Saved current-weather pages: field extraction and typing.

Fields are found by CSS class.  Spark's XPath functions reject pages with
unclosed tags, so extraction runs in ``mapInPandas`` with the standard
library's tolerant HTML tokenizer building a small element tree per page;
typing the extracted strings is done with built-in expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's task-side code with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
FIELDS = ["temperature_text", "summary", "condition", "rain", "fine_dust", "ultrafine_dust"]


class _Node:
    # no link to the parent: a page's tree is then freed as soon as its fields are read
    __slots__ = ("tag", "classes", "children")

    def __init__(self, tag, classes):
        self.tag, self.classes, self.children = tag, classes, []

    def elements(self):
        return [c for c in self.children if isinstance(c, _Node)]

    def iter(self):
        # a stack, as unclosed tags can nest thousands deep
        waiting = self.elements()[::-1]
        while waiting:
            node = waiting.pop()
            yield node
            waiting.extend(node.elements()[::-1])

    def find_all(self, *classes):
        return [n for n in self.iter() if all(c in n.classes for c in classes)]

    def find(self, *classes):
        for n in self.iter():
            if all(c in n.classes for c in classes):
                return n
        return None

    def text(self):
        parts, waiting = [], self.children[::-1]
        while waiting:
            c = waiting.pop()
            if isinstance(c, _Node):
                waiting.extend(c.children[::-1])
            else:
                parts.append(c)
        return "".join(parts).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", set())
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        classes = set()
        for k, v in attrs:
            if k == "class" and v:
                classes.update(v.split())
        node = _Node(tag, classes)
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.pop()

    def handle_endtag(self, tag):
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), None)
        if at is not None:
            del self.open[at:]

    def handle_data(self, data):
        self.open[-1].children.append(data)


def extract_fields(html: str | None) -> dict:
    """The six weather fields of one page (None where missing)."""
    out = dict.fromkeys(FIELDS)
    if html is None:
        out["rain"] = "0mm"
        return out
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    root = b.root
    t = root.find("temperature_text")
    out["temperature_text"] = t.text() if t else None
    lists = root.find_all("summary_list")
    if lists:
        kids = lists[0].elements()
        if kids and "sort" in kids[0].classes:
            d = kids[0].find("desc")
            out["summary"] = d.text() if d else None
    cond = root.find("weather", "before_slash")
    out["condition"] = cond.text() if cond else None
    rain = None
    for lst in lists:
        for sort in lst.find_all("sort"):
            d = sort.find("desc")
            if d is not None:
                txt = d.text()
                if "mm" in txt and "%" not in txt:
                    rain = txt
                    break
                if "0mm" in txt and "%" in txt:
                    rain = "0mm"
                    break
        if rain is not None:
            break
    out["rain"] = rain if rain is not None else "0mm"
    for chart in root.find_all("today_chart_list"):
        for item in chart.find_all("item_today"):
            txt_node = item.find("txt")
            value = txt_node.text() if txt_node else None
            whole = item.text()
            if "초미세먼지" in whole:
                out["ultrafine_dust"] = value
            elif "미세먼지" in whole:
                out["fine_dust"] = value
    return out


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        fields = [extract_fields(h) for h in pdf["html"]]
        out = pdf[["page_id", "city", "fetched_at"]].copy()
        for f in FIELDS:
            out[f] = [x[f] for x in fields]
        yield out


def extract_weather_fields(pages: DataFrame) -> DataFrame:
    schema = ("page_id long, city string, fetched_at timestamp, " +
              ", ".join(f"{f} string" for f in FIELDS))
    return pages.select("page_id", "city", "fetched_at", "html").mapInPandas(_extract_batches, schema)


NUMBER = r"(-?\d+(?:\.\d+)?)"


def parse_weather_text(fields: DataFrame) -> DataFrame:
    """Signed temperature (default 20), rain in mm (0 for a percentage) and a condition class."""
    temp = F.regexp_extract(F.coalesce("temperature_text", F.lit("")), NUMBER, 1).try_cast("double")
    rain_txt = F.coalesce("rain", F.lit(""))
    rain_num = F.regexp_extract(rain_txt, NUMBER, 1).try_cast("double")
    cond = F.coalesce("condition", F.lit(""))
    cls = (F.when(F.contains(cond, F.lit("비")) | F.contains(F.lower(cond), F.lit("rain")), "rainy")
           .when(F.contains(cond, F.lit("흐림")) | F.contains(cond, F.lit("구름")), "cloudy")
           .otherwise("sunny"))
    return fields.select(
        "page_id", "city", "fetched_at", F.coalesce(temp, F.lit(20.0)).alias("temperature"),
        F.when(F.contains(rain_txt, F.lit("%")), F.lit(0.0))
        .otherwise(F.coalesce(rain_num, F.lit(0.0))).alias("rain_mm"),
        cls.alias("condition_class"), "fine_dust", "ultrafine_dust")


def latest_per_city(pages: DataFrame) -> DataFrame:
    """Each city's page with the latest fetched_at (ties: highest page_id); choose it before parsing."""
    w = Window.partitionBy("city").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return pages.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
