"""Catalog preparation: worked examples and reference SQL over the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from vitrine.operators import catalog as C
from vitrine.plans import catalog as jobs

JUNK = C.JUNK_MARKER
FEED_SCHEMA = "asin string, title string, description string, brand string, image_url_high_res string, line_no long"


def feed_rows(spark):
    # Dirty feed rows made up for the test: duplicate, junk, null and odd-case titles.
    rows = [
        ("A0", "Red Scarf", "\t wool \n", "Acme", "['a.jpg', 'b.jpg']", 0),
        ("A1", "Red Scarf", "silk", "Bolt", None, 1),
        ("A2", f"x {JUNK}", None, None, None, 2),
        ("A3", None, None, None, "", 3),
        ("A4", None, "belt", "Acme", None, 4),
        ("A5", "red scarf", "nan", None, "[broken", 5),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_prepare_catalog_worked_example(spark):
    cat = C.prepare_catalog(feed_rows(spark)).orderBy("train_id").collect()
    assert [(r.train_id, r.asin) for r in cat] == [(0, "A0"), (1, "A3"), (2, "A5")]
    assert cat[0].image_url == ["a.jpg", "b.jpg"]
    assert cat[1].image_url == [] and cat[2].image_url == []
    texts = C.product_text(C.prepare_catalog(feed_rows(spark))).orderBy("train_id").collect()
    assert [t.text_content for t in texts] == ["Red Scarf wool Acme", "", "red scarf"]
    kept = C.drop_empty_text(C.product_text(C.prepare_catalog(feed_rows(spark)))).collect()
    assert sorted(r.asin for r in kept) == ["A0", "A5"]


def test_cleaning_counts_worked_example(spark):
    report = C.cleaning_report(feed_rows(spark)).first()
    assert (report.raw_rows, report.junk_rows, report.after_filter_rows, report.final_rows) == (6, 1, 5, 3)
    assert report.duplicated_titles == 1
    dups = C.duplicate_titles(feed_rows(spark)).collect()
    assert [(r.title, r.n_rows) for r in dups] == [("Red Scarf", 2)]


def test_image_list_parsing(spark):
    # Made-up image-list texts covering each accepted and rejected form.
    cases = [("['a.jpg', 'b.jpg']", ["a.jpg", "b.jpg"]), ('["x", "y"]', ["x", "y"]), ("[]", []),
             ("", []), (None, []), ("[https://i/1.jpg", []), ("['a, b']", ["a, b"]),
             ("[ 'a' ,\"b\" ]", ["a", "b"]), ("nan", [])]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "line_no long, image_url_high_res string")
    got = {r.line_no: r.image_url for r in C.normalize_image_urls(df).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_product_cards_placeholders(spark):
    rows = [(0, "A", "t", None, "", []), (1, "B", "t", " ", "Acme", ["u.jpg"])]
    df = spark.createDataFrame(rows, "train_id long, asin string, title string, description string, "
                                     "brand string, image_url array<string>")
    cards = {r.train_id: r for r in C.product_cards(df, "p.png").collect()}
    assert (cards[0].image, cards[0].brand_label, cards[0].description_label) == \
        ("p.png", "Brand", "No description available.")
    assert (cards[1].image, cards[1].brand_label, cards[1].description_label) == ("u.jpg", "Acme", " ")


def test_catalog_changes_latest_wins(spark):
    base = spark.createDataFrame([(0, "P1", "old", None, None, []), (1, "P2", "keep", None, None, []),
                                  (2, "P1", "old2", None, None, [])],
                                 "train_id long, asin string, title string, description string, brand string, image_url array<string>")
    changes = spark.createDataFrame([
        (1, "2024-03-01 00:00:00", "P1", "upsert", "new", None, None, None),
        (1, "2024-03-01 00:00:00", "P1", "upsert", "new", None, None, None),
        (2, "2024-03-01 00:00:00", "P3", "upsert", "  ", None, None, None),
        (3, "2024-03-01 00:00:01", "P4", "upsert", "fresh", None, None, ["i"]),
        (4, "2024-03-01 00:00:01", "P2", "delete", None, None, None, None),
    ], "change_id long, changed_at string, asin string, op string, title string, description string, "
       "brand string, image_url array<string>").withColumn("changed_at", F.to_timestamp("changed_at"))
    merged, rejected = C.apply_catalog_changes(base, changes)
    got = sorted((r.train_id if r.train_id is not None else -1, r.asin, r.title, tuple(r.image_url))
                 for r in merged.collect())
    assert got == [(-1, "P4", "fresh", ("i",)), (0, "P1", "new", ())]
    assert [r.change_id for r in rejected.collect()] == [2]


def test_catalog_csv_round_trip_keeps_text(spark, tmp_path):
    from vitrine.sources.files import read_catalog_csv, write_catalog_csv
    # Made-up catalog values with separators, quotes, padding and null tokens.
    rows = [(0, "A", 'a, "quoted"\ttab\nline', "  padded  ", "nan", ["x", "y"]),
            (1, "B", "", None, "N/A", [])]
    df = spark.createDataFrame(rows, "train_id long, asin string, title string, description string, "
                                     "brand string, image_url array<string>")
    path = str(tmp_path / "csv")
    write_catalog_csv(df, path)
    back = {r.train_id: r for r in read_catalog_csv(spark, path).collect()}
    assert back[0].title == 'a, "quoted"\ttab\nline' and back[0].description == "  padded  "
    assert back[0].brand is None and back[0].image_url == '["x","y"]'
    assert back[1].title is None and back[1].brand is None and back[1].image_url == "[]"
    with pytest.raises(Exception):
        read_catalog_csv(spark, str(tmp_path / "missing")).collect()


ORACLE = [
    ("split_scrape_junk", jobs.split_scrape_junk, jobs.SPLIT_SCRAPE_JUNK_SQL),
    ("dedup_titles", jobs.dedup_titles, jobs.DEDUP_TITLES_SQL),
    ("duplicate_titles", jobs.duplicate_titles, jobs.DUPLICATE_TITLES_SQL),
    ("cleaning_report", jobs.cleaning_report, jobs.CLEANING_REPORT_SQL),
    ("normalize_image_urls", jobs.normalize_image_urls, jobs.NORMALIZE_IMAGE_URLS_SQL),
    ("product_text", jobs.product_text, jobs.PRODUCT_TEXT_SQL),
    ("drop_empty_text", jobs.drop_empty_text, jobs.DROP_EMPTY_TEXT_SQL),
    ("title_exists", jobs.title_exists, jobs.TITLE_EXISTS_SQL),
    ("product_cards", jobs.product_cards, jobs.PRODUCT_CARDS_SQL),
    ("prepare_catalog", jobs.prepare_catalog, jobs.PREPARE_CATALOG_SQL),
    ("catalog_csv_round_trip", jobs.catalog_csv_round_trip, jobs.CATALOG_CSV_ROUND_TRIP_SQL),
    ("apply_catalog_changes", jobs.apply_catalog_changes, jobs.APPLY_CATALOG_CHANGES_SQL),
    ("products_without_vectors", jobs.products_without_vectors, jobs.PRODUCTS_WITHOUT_VECTORS_SQL),
    ("orphan_vectors", jobs.orphan_vectors, jobs.ORPHAN_VECTORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLE, ids=[o[0] for o in ORACLE])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_catalog_jobs_match_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_read_catalog_json_keeps_file_order(spark, tmp_path):
    import gzip
    import json
    from vitrine.sources.files import read_catalog_json
    # Made-up scraped lines; descriptions and images arrive as JSON lists or text.
    lines = [{"asin": f"A{i:03d}", "title": f"T{i % 7}", "description": ["Zip closure", f"d{i}"],
              "brand": "Acme", "imageURLHighRes": [f"https://i/{i}.jpg"], "rank": i} for i in range(300)]
    lines[5]["description"] = "plain text"
    for part in range(2):
        with gzip.open(tmp_path / f"feed-{part}.json.gz", "wt") as fh:
            for row in lines[part * 150:(part + 1) * 150]:
                fh.write(json.dumps(row) + "\n")
    feed = read_catalog_json(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [r.asin for r in feed] == [x["asin"] for x in lines]
    assert [r.line_no for r in feed] == list(range(300))
    assert feed[5].description == "plain text" and feed[0].description == '["Zip closure", "d0"]'
    catalog = C.prepare_catalog(read_catalog_json(spark, str(tmp_path))).orderBy("train_id").collect()
    assert [r.asin for r in catalog] == [f"A{i:03d}" for i in range(7)]
    assert catalog[0].image_url == ["https://i/0.jpg"]
