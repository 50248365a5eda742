"""Web archives, main text and neighbour search on small made-up rows."""

import gzip
import io
import os
import time
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.html_blocks import leaf_blocks
from ledgerline.llm.labelled_pages import labelled_pages
from ledgerline.llm.main_text import MainTextModel
from ledgerline.llm.neighbours import nearest
from ledgerline.llm.web_archives import payload_digest, read_packages, warc_record, write_package, write_packages
from ledgerline.llm.zip_archives import ZipArchive


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u v\n", None), (4, "x", ""), (5, "y", "z\r\n\r\n" * 5000), (None, "n", "q")]
    path = os.path.join(scratch, "web")
    write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), path, package_bytes=100)
    got = {r.page_id: r for r in read_packages(spark, path).collect()}
    assert len(got) == 6
    for key, _, html in pages:
        payload = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(payload), payload_digest(payload))
        assert got[key].payload is None if key in (1, 3) else bytes(got[key].payload) == payload
    assert (got[1].record_type, got[1].refers_to, got[3].refers_to, got[2].record_type) == ("revisit", 2, 4, "response")


def test_records_beyond_four_gigabytes_are_read_by_their_place(spark, scratch):
    records = [("http://a/ b", warc_record(7, "http://a/ b", b"far out", None, "2024-05-06T07:08:09Z")),
               (None, warc_record(8, None, b"far out", 7, "2024-05-06T07:08:09Z"))]
    with open(os.path.join(scratch, "large one.wacz"), "wb") as file:
        file.seek(5 << 30)  # a hole, which takes no room on disk
        write_package(file, records, "2024-05-06T07:08:09Z")
    got = [(r.page_id, r.payload and bytes(r.payload), r.payload_bytes, r.refers_to) for r in read_packages(spark, scratch).collect()]
    assert got == [(7, b"far out", 7, None), (8, None, 7, 7)]


def test_packages_of_other_writers(spark, scratch):
    body = b"HTTP/1.1 200 OK\r\n\r\nhello"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    packed = gzip.compress(record)
    with zipfile.ZipFile(os.path.join(scratch, "other.wacz"), "w") as archive:
        archive.writestr("archive/crawl-1.warc.gz", b"before" + packed)
        line = '!meta 0 format\ncom,a)/ 2024 {"url": "http://a/", "filename": "crawl-1.warc.gz", "offset": "6", "length": "%d"}' % len(packed)
        archive.writestr("indexes/index.cdx.gz", gzip.compress(line.encode()))
        archive.writestr("datapackage.json", "{}")
    row, = read_packages(spark, scratch).collect()
    assert (row.page_id, bytes(row.payload), row.payload_bytes, row.payload_digest) == (None, b"hello", 5, payload_digest(b"hello"))


def test_zip64_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a", b"first member")
        archive.writestr("b", b"second member")
    data = out.getvalue()
    archive = ZipArchive(lambda at, length: data[at:at + length], len(data))
    assert archive.read("a") == b"first member" and archive.read("b") == b"second member"
    with pytest.raises(ValueError, match="not a ZIP"):
        ZipArchive(lambda at, length: b"x" * length, 100)


@pytest.fixture(scope="module")
def page_model():
    return MainTextModel(labelled_pages())


def test_main_text_on_held_out_layouts(page_model):
    model = page_model
    right = total = 0
    for page in labelled_pages(150, seed=77):
        blocks = leaf_blocks(page)
        right += sum(keep == (b.label == "keep") for b, keep in zip(blocks, model.label(blocks)))
        total += len(blocks)
    assert right / total > 0.98
    page = "<title>t</title><nav><a href=/>Menu</a></nav><article><h1>Head &amp; all</h1><p>One\n two.<br>Three.<p>Cut &am"
    assert model.extract(page) == "Head & all\n\nOne two. Three.\n\nCut &am"
    assert model.extract("") == ""


@pytest.mark.parametrize("element", [
    "<svg/>", "<svg class='a>b' width=\"1\" />", "<math />", "<SVG\n/>", "<svg a='/>'><text>no</text></svg>", "<svg><path/></svg>",
    "<template-card>", "<title-bar></title-bar>", "<object-view/>", "<script/>no</script>", "<title>no</title>"])
def test_text_after_an_element_without_text_stays(element):
    assert [b.text for b in leaf_blocks(f"<p>Before</p>{element}<p>After</p><svg></svg><p>End</p>")] == ["Before", "After", "End"]


ARTICLE = ["Bridge to be rebuilt", "The council voted on Tuesday to rebuild the old bridge. Work starts in spring.", "Residents had asked for a wider path.",
           "The cost is put at four million, half of it paid by the region."]
READERS = [("Anna", "Great news, I have waited for this for years!"), ("Tom B.", "They should have asked the people who live there first."),
           ("Maria", "Does anyone know when the road will be closed? I drive there every day.")]


@pytest.mark.parametrize("main", ["article", "div", "main", "div class=content"])
@pytest.mark.parametrize("around", ["<section id=comments><h2>Comments</h2>{}</section>", "<div class=comments>{}</div>", "<div><h3>3 comments</h3>{}</div>",
                                    "<h2>Reader comments</h2>{}", "<div id=disqus_thread><h3>Discussion</h3>{}</div>", "<ol class=commentlist>{}</ol>"])
def test_reader_comments_go_whatever_their_markup(page_model, main, around):
    title, *paragraphs = ARTICLE
    story = f"<h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    for each in ("<div class=comment><b>{}</b><p>{}</p></div>", "<li><p>{} says:</p><p>{}</p><a href=/>Reply</a></li>",
                 "<div><strong>{}</strong> 2 hours ago<p>{}</p></div>", "<article><h4>{}</h4><p>{}</p></article>", "<p><b>{}</b>: {}</p>"):
        comments = around.replace("{}", "".join(each.format(*reader) for reader in READERS))
        for inside, after in ((comments, ""), ("", comments)):
            page = (f"<body><nav><a href=/>Home</a> <a href=/n>News</a></nav><{main}>{story}{inside}</{main.split()[0]}>{after}"
                    "<footer>© 2025 The Daily</footer></body>")
            assert page_model.extract(page) == "\n\n".join(ARTICLE)


def test_deep_nesting_takes_time_in_proportion(page_model):
    start = time.process_time()
    blocks = leaf_blocks("<div class=a>" * 100_000 + "text" + "</p></div>" * 50_000 + "end")
    assert [b.text for b in blocks] == ["text", "end"] and time.process_time() - start < 10


def test_neighbours_reach_the_recall_of_brute_force(spark):
    # Enough rows for the full number of ranges, so the windows are as narrow as in any larger table.
    vectors = np.random.default_rng(2).normal(size=(6000, 24)).astype(np.float32)
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7000, None), (7050, [0.0] * 24), (7100, [float("nan")] * 24), (None, vectors[0].tolist())]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 6000, 50):
        score = np.round(unit @ unit[query], 9)
        score[query] = -2
        best = np.lexsort((np.arange(6000), -score))[:5]
        got = found[found.query_id == query].sort_values("rank")
        hits += len(set(best) & set(got.vec_id))
        if 100 <= query < 400:
            assert got.vec_id.tolist() == best.tolist()
    assert hits / 600 >= 0.9
    assert set(found.query_id) == set(range(0, 6000, 50))


def test_vectors_of_other_lengths_change_nothing_and_ties_go_to_small_ids(spark):
    direction = np.random.default_rng(3).normal(size=8)
    rows = [(i, (direction * (1 + i / 7)).tolist()) for i in range(40)]  # one direction, forty lengths
    rows += [(100, [1.0, 2.0]), (101, [2.0, 1.0]), (150, [5.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 30, 100, 150)).collect()
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(row.query_id, []).append(row.vec_id)
    assert got == {0: [1, 2, 3, 4, 5], 30: [0, 1, 2, 3, 4], 100: [101]}
