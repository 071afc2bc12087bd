import gzip

from pyspark.sql import functions as F

from stormlake.llm import web_archive
from stormlake.llm.web_archive import Finder, archive_pages, url_key

LONG, LONGER = "<p>é</p>" * 200, "<p>long</p>" * 20000
# Pages made up for this test: (id, URL, content).
PAGES = [
    (1, "https://www.example.com/a?b=1#c", LONG), (2, "http://shop.example.com", LONG), (3, None, LONG), (4, "http://example.com/a b\r\nX: y", "short"),
    (5, "http://example.com/é", "short"), (6, "", None), (7, "http://example.com/", ""), (8, "http://example.com/", LONGER), (9, "http://example.com/", LONGER),
    (9, "http://example.com/", LONGER), (None, "http://example.com/", "lost"),
]


def test_pages_come_back_whole_and_copies_refer_to_the_newest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 2)  # so that few pages fill many blocks
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string")
    archive = archive_pages(pages, str(tmp_path))
    found = archive.fetch(pages.where("page_id is not null")).select("page_id", F.col("payload").cast("string"), "record_type", "refers_to").collect()
    refers = {1: 3, 2: 3, 8: 9}
    expected = [(i, html or "", "revisit" if i in refers else "response", refers.get(i)) for i, _, html in PAGES if i]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    written = b"".join(gzip.decompress(f.read_bytes()) for f in tmp_path.glob("pages/*.warc.gz"))
    assert written.count(b"WARC/1.1\r\n") == 10 and written.count(LONGER.encode()) == 2

    finder = Finder(archive.shards)
    assert [line[1] for line in finder.find("com,example)/", None)] == [7, 8, 9, 9]
    assert [line[1] for line in finder.find("com,example)/", 8)] == [8] and not [*finder.find("com,example)/none", None)]


def test_keys_put_the_pages_of_a_site_together(spark):
    urls = ["https://user@WWW.Example.com:8080/Path?q=1#part", "http://a.b?x", "", None, "no scheme"]
    keys = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url"))).collect()]
    assert keys == ["com,example,www)/Path?q=1", "b,a)/?x", ")/", ")/", "no scheme)/"]


def test_nothing_is_found_without_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(pages, str(tmp_path)).fetch(spark.createDataFrame([(1, "x")], "page_id long, url string")).count() == 0
