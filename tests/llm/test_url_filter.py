import os

import duckdb
import pytest

from worklens.llm import url_filter

URLS = ["https://WWW.Example.org/es/1", "http://example.org/en/12?x=/fr/", "http://org/", "http://notexample.org/en/1", "https://a.com/de/", "x://com/fr/#a",
        "https://a.com", "no scheme/com/de/", "a://b.com\n/de/x", "", None, "http://x.net/es/://y.org/", "http://ü.ORG/ä b", "http://example.org/en/1"]


def test_every_page_gets_the_longest_rule(spark):
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(URLS * 2)], "page_id long, url string, rule string, block string")
    rules = spark.createDataFrame(url_filter.RULES + [(None, "/", "block")], "host string, path string, verdict string")
    connection = duckdb.connect()
    connection.register("pages", pages.select("page_id", "url").toPandas())
    expected = connection.execute(url_filter.JUDGED_PAGES_SQL).fetchall()
    assert sorted(map(tuple, url_filter.judge_urls(pages, rules).collect())) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_against_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.exists(f"{root}/pages.parquet"):
        pytest.skip("no such tables")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS SELECT * FROM '{root}/pages.parquet'")
    expected = connection.execute(url_filter.JUDGED_PAGES_SQL).fetchall()
    assert sorted(map(repr, map(tuple, url_filter.judged_pages(spark, root).collect()))) == sorted(map(repr, expected))


def test_many_entries_share_filter_blocks(spark):
    rules = spark.createDataFrame([(f"h{i}.net", "/", "block") for i in range(500)], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"http://h{i}.net/x") for i in range(1000)], "page_id long, url string")
    found = url_filter.judge_urls(pages, rules).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in found) == list(range(500))
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 1000
