"""Tests for extracting links from directory listings. The pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from stationflow.operators.links import extract_links, plan_downloads
from stationflow.queries import loading
from stationflow.tables import INDEX_PAGES
from tests import build
from tests.build import collect_sorted_rows
from tests.compare import assert_matches_sql, run_sql

EXPECTED_LINKS_BY_ROW = {
    "<td><a href=\" a\n\">x</a> or <A HREF='b'>y</A><a href=c/>z</a></td>": [
        "a",
        "b",
        "c/",
    ],
    '<td><img src="i"><br/>text<a name="n"></a><a data-href="no" href="a">x</a>': ["a"],
    '<td><a href="a?x=1&amp;y=&#50;&eacute;">x</a>': ["a?x=1&y=2é"],
    '<td><a title="a > b <td>" href="first" href="second">x</a><a href>y</a>': [
        "first",
        "",
    ],
    '<th><a href="heading">x</a></th><td><b><a href="bold">x</a></b><a href="a">x</a>': [
        "a"
    ],
    '<td><!-- <a href="withdrawn">x</a> --><script>"<a href=code>"</script>': [],
    '<td><b>unclosed<td><a href="a">x<a href="b">y<tr><th><a href="heading">': [
        "a",
        "b",
    ],
    '<td><table><tr><td><a href="inner">x</a></table><a href="outer">y</a>': [
        "inner",
        "outer",
    ],
    '<td></div></b><a href="a">x</a></td><a href="between">y</a></table><a href="after">': [
        "a"
    ],
    '<td><p>one<p>two</p><a href="a">x</a><p><a href="in paragraph">y</a>': ["a"],
}


def make_index_pages_df(spark, *pages):
    return build.make_df(
        spark, INDEX_PAGES, ({"url": "u/", "html": page} for page in pages)
    )


def test_extracts_only_anchors_directly_inside_table_cells(spark):
    pages_df = make_index_pages_df(
        spark, *(f"<div><table><tr>{row}" for row in EXPECTED_LINKS_BY_ROW), None, ""
    )
    assert collect_sorted_rows(extract_links(pages_df)) == [
        (page_id, link_no, "u/", href)
        for page_id, hrefs in enumerate(EXPECTED_LINKS_BY_ROW.values(), start=1)
        for link_no, href in enumerate(hrefs, start=1)
    ]


def test_download_plan_lists_links_per_prefix_and_reports_unmatched_prefixes(spark):
    page = "<table><tr><td><a href=2011.gz></a><a href=2010.gz></a><a href=2010.gz></a>"
    assert collect_sorted_rows(
        plan_downloads(make_index_pages_df(spark, page, None), ["201", "2010", "1850"])
    ) == [
        (1, "1850", 0, None),
        (1, "201", 1, "u//2011.gz"),
        (1, "201", 2, "u//2010.gz"),
        (1, "201", 3, "u//2010.gz"),
        (1, "2010", 1, "u//2010.gz"),
        (1, "2010", 2, "u//2010.gz"),
        (2, "1850", 0, None),
        (2, "201", 0, None),
        (2, "2010", 0, None),
    ]


@pytest.fixture(scope="module")
def sample_links(medium_dir) -> dict[tuple[int, str], list[str]]:
    """Extract links from the sample pages. Regexes are sufficient because all tags are closed."""
    links_by_page = {}
    for page in run_sql("FROM index_pages", medium_dir).to_pylist():
        cleaned_html = re.sub(r"(?s)<!--.*?-->|<b>.*?</b>", "", page["html"] or "")
        cells = " ".join(re.findall(r"(?is)<td\b.*?</td>", cleaned_html))
        raw_hrefs = re.findall(r"""(?i)\shref=("[^"]*"|'[^']*'|[^\s>]+)""", cells)
        hrefs = [html.unescape(raw_href.strip("\"'")).strip() for raw_href in raw_hrefs]
        links_by_page[page["page_id"], page["url"]] = hrefs
    return links_by_page


def test_extracts_links_from_sample_pages(spark, medium_dir, sample_links):
    assert collect_sorted_rows(
        loading.extract_index_links(spark, medium_dir)
    ) == sorted(
        (page_id, link_no, url, href)
        for (page_id, url), hrefs in sample_links.items()
        for link_no, href in enumerate(hrefs, start=1)
    )


def test_plans_downloads_from_sample_pages(spark, medium_dir, sample_links):
    expected = []
    for (page_id, url), hrefs in sample_links.items():
        for prefix in ("190", "201", "2010", "1850"):
            download_urls = [
                f"{url}/{href}" for href in hrefs if href.startswith(prefix)
            ]
            matches = list(enumerate(download_urls, start=1)) or [(0, None)]
            expected += [(page_id, prefix, *match) for match in matches]
    assert collect_sorted_rows(loading.plan_downloads(spark, medium_dir)) == sorted(
        expected
    )


def test_loads_archives_linked_from_sample_pages(spark, medium_dir, sample_links):
    linked_files = sorted({href for hrefs in sample_links.values() for href in hrefs})
    files = [
        name
        for prefix in ("20", "190")
        for name in linked_files
        if name.startswith(prefix)
    ]
    cells_df = loading.load_from_index(spark, medium_dir)
    assert (
        assert_matches_sql(
            cells_df, loading.LAST_LOADED_CELLS_SQL, medium_dir, files=files
        )
        > 0
    )
