"""Strict parsing of point lines, feed items and run-request arguments."""

from rarepoint.sources import items


def test_feed_items(spark):
    # Made-up feed texts, including replays of one position and non-ASCII digits.
    rows = [(1, "7"), (2, "07"), (3, " +7\r"), (4, "-7"), (5, "abc"), (6, "1.5"), (7, None),
            (8, "99999999999999999999"), (9, "７"), (10, "7e3"), (3, " +7\r"), (11, "")]
    df = spark.createDataFrame([(s, v, None) for s, v in rows], "seq long, item string, arrived_at timestamp_ntz")
    occ = {r["seq"]: r["item"] for r in items.occurrences(df).collect()}
    assert occ == {1: 7, 2: 7, 3: 7, 4: -7}
    rej = {r["seq"]: r["reason"] for r in items.item_rejects(df).collect()}
    assert rej == {5: "format", 6: "format", 7: "missing", 8: "range", 9: "format", 10: "format",
                   11: "format"}
    spell = {(r["item"], r["raw"]): r["n"] for r in items.item_spellings(df).collect()}
    assert spell[(7, " +7\r")] == 1 and spell[(7, "07")] == 1
