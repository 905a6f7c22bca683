"""Extract file links from an HTML directory listing.

Spark has no HTML parser, and a regular expression can't determine an anchor's parent element.
This is the library's only Python UDF outside ``stationflow.llm``.
"""

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that are implicitly closed by another start tag of the same type.
_NON_NESTING_TAGS = frozenset(("a", "p"))

# Valid parents of each table element. Its start tag closes open elements up to the nearest one.
_TABLE_SECTION_TAGS = {"table", "thead", "tbody", "tfoot"}
_PARENT_TAGS = {
    **dict.fromkeys(("td", "th"), _TABLE_SECTION_TAGS | {"tr"}),
    **dict.fromkeys(("caption", "thead", "tbody", "tfoot"), {"table"}),
    "tr": _TABLE_SECTION_TAGS,
}


class _CellLinkParser(HTMLParser):
    """Collect table cell links using a stack of open elements, tolerating omitted end tags."""

    def __init__(self):
        super().__init__()
        self.links: list[str] = []
        self._open: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in _PARENT_TAGS:
            while self._open and self._open[-1] not in _PARENT_TAGS[tag]:
                self._open.pop()
        elif not self._open and tag != "table":
            return
        elif tag in _NON_NESTING_TAGS or (tag == "li" and self._open[-1] == "li"):
            self.handle_endtag(tag)
        if tag == "a" and self._open[-1:] == ["td"]:
            hrefs = [value or "" for name, value in attrs if name == "href"]
            if hrefs:
                self.links.append(hrefs[0].strip())
        if tag not in _VOID_TAGS:
            self._open.append(tag)

    def handle_endtag(self, tag):
        is_table_tag = tag == "table" or tag in _PARENT_TAGS
        for depth in reversed(range(len(self._open))):
            open_tag = self._open[depth]
            if open_tag == tag:
                del self._open[depth:]
                return
            if open_tag == "table" or (open_tag in ("td", "th") and not is_table_tag):
                return


def _parse_links(page: str | None) -> list[str]:
    parser = _CellLinkParser()
    parser.feed(page or "")
    parser.close()
    return parser.links


def extract_cell_links(html: Column) -> Column:
    """Return the decoded, trimmed ``href`` of each anchor directly under a ``td``, in document order."""

    @pandas_udf("array<string>")
    def extract_links(pages: pd.Series) -> pd.Series:
        return pages.map(_parse_links)

    return extract_links(html)
