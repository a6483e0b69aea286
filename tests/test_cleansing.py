"""Hand-computed cleansing cases, including dirty values."""

from pyspark.sql import functions as F

from foglamp.functions import cleansing as C
from foglamp.plans import cleanse, star


def _one(spark, expr, *values, schema="a string"):
    df = spark.createDataFrame([tuple(values)], schema)
    return df.select(expr).first()


def test_split_period(spark):
    df = spark.createDataFrame([(" 2014-02 ",), ("abcd-xx",), ("201402",), ("2014/02",), (None,)], "m string")
    y, m = C.split_period("m")
    got = [tuple(r) for r in df.select(y, m).collect()]
    assert got == [(2014, 2), (None, None), (2014, 201402), (2014, None), (None, None)]


def test_mutual_fill_keeps_empty_text(spark):
    df = spark.createDataFrame([(None, " B "), ("", "B"), (" A", None)], "a string, b string")
    a, b = C.mutual_fill("a", "b")
    assert [tuple(r) for r in df.select(a, b).collect()] == [("B", "B"), ("", "B"), ("A", "A")]


def test_point_parts(spark):
    df = spark.createDataFrame([("-0.5", "51.4"), ("", "51.4"), ("0", "95"), (" 1.25 ", "2"), ("1e3", "2")],
                               "x string, y string")
    lon, lat = C.point_parts("x", "y")
    got = [tuple(r) for r in df.select(lon, lat).collect()]
    assert got == [(-0.5, 51.4), (None, None), (None, None), (1.25, 2.0), (None, None)]


def test_plain_number_rejects_odd_text(spark):
    vals = [(" 7.5 ",), ("---",), ("12.3*",), ("",), ("NaN",), ("1d",), ("7.0#",), ("\t7",), ("-3",)]
    df = spark.createDataFrame(vals, "v string")
    got = [r[0] for r in df.select(C.plain_number("v")).collect()]
    assert got == [7.5, None, None, None, None, None, None, None, -3.0]


def test_fold_severity_and_flags(spark):
    df = spark.createDataFrame([(" Public order ",), ("Bicycle theft",), ("burglary",), (None,)], "c string")
    folded = C.fold_category("c")
    out = df.select(folded.alias("f")).select(
        "f", C.severity_score("f"), C.membership_flag("f", ["Other theft"]),
        C.membership_flag("f", ["Public disorder and weapons"]))
    assert [tuple(r) for r in out.collect()] == [
        ("Public disorder and weapons", 3, 0, 1), ("Other theft", 4, 1, 0), ("burglary", None, 0, 0),
        (None, None, 0, 0)]


def test_sunshine_from_damaged_column(spark):
    rows = [("s", 0.0, 0.0, "A ", 2015, 1, "5", "1", "0", "10", None, "41.2$"),
            ("s", 0.0, 0.0, "A", 2009, 1, "5", "1", "0", "10", "3", None),
            ("s", 0.0, 0.0, "A", 2016, 1, "---", "1", "0", "10", "3", None)]
    df = spark.createDataFrame(rows, "station string, longitude double, latitude double, area string, yyyy int, "
                                     "mm int, tmax string, tmin string, af string, rain string, sun string, f10 string")
    out = cleanse.clean_weather(df).collect()
    assert len(out) == 1 and out[0]["hours_of_sun"] == 41.2 and out[0]["area"] == "A"


def test_season_and_dates(spark):
    cal = spark.createDataFrame([(2012, 1), (2011, 12), (2011, 3)], "year int, month int")
    got = [tuple(r) for r in star.dim_date(cal).orderBy("date_id").collect()]
    assert got == [(1, 2011, 3, "Spring"), (2, 2011, 12, "Winter"), (3, 2012, 1, "Winter")]


def test_label_dimension_orders_null_first_by_code_point(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("a",), ("b",)], "outcome string")
    got = [tuple(r) for r in star.dim_outcome(df).orderBy("outcome_id").collect()]
    assert got == [(None, 1), ("B", 2), ("a", 3), ("b", 4)]


def test_keys_dense_and_independent_of_partitioning(spark):
    raw = spark.range(0, 5000).select(
        F.lit("file-a").alias("_source_file"), F.col("id").alias("_source_row"), (F.col("id") % 7).alias("v"))
    from foglamp.operators import keys
    a = keys.position_keys(raw.repartition(7), "k", "_source_file", "_source_row", chunk_rows=256)
    b = keys.position_keys(raw.repartition(3), "k", "_source_file", "_source_row", chunk_rows=1024)
    ka = {r["_source_row"]: r["k"] for r in a.collect()}
    kb = {r["_source_row"]: r["k"] for r in b.collect()}
    assert ka == kb and sorted(ka.values()) == list(range(1, 5001))
    c = keys.content_keys(raw.select("v").repartition(5), "k", buckets=16)
    assert sorted(r["k"] for r in c.collect()) == list(range(1, 5001))


def test_relational_operators(spark):
    from foglamp.operators import relational as R
    df = spark.createDataFrame([(1, 2015, "x$", "a"), (330, 2016, None, "b"), (5, 2009, "y", "c")],
                               "id int, year int, F10 string, station string")
    assert [r.id for r in R.exclude_range(df, "id", 327, 391).collect()] == [1, 5]
    assert [r.id for r in R.recent_complete(df, 2009, ["F10"]).collect()] == [1]
    fixed = R.repair_source(df, {"F10": "sun"}, {"sun": "$"})
    assert [r.sun for r in fixed.collect()] == ["x", None, "y"]
    named = R.label_source(df.withColumn("area", F.lit("Site 1")), {"b": "Durham"})
    assert [r.area for r in named.collect()] == ["Site 1", "Durham", "Site 1"]
    both = R.union_sources([df.select("id"), df.select("id", "year")])
    assert both.count() == 6 and both.where("year IS NULL").count() == 3
    assert R.project_rename(df, {"k": "id", "y2": F.col("year") + 1}).columns == ["k", "y2"]


def test_orphan_and_duplicate_reports_find_planted_errors(spark):
    from foglamp.operators import quality
    child = spark.createDataFrame([(1, 10), (2, None), (9, 11), (9, 12)], "a int, b int")
    pa = spark.createDataFrame([(1,), (2,), (2,)], "a int")
    pb = spark.createDataFrame([(10,), (11,)], "b int")
    got = {r["child_key"]: r["orphans"] for r in quality.orphan_counts(child, {"a": (pa, "a"), "b": (pb, "b")}).collect()}
    assert got == {"a": 2, "b": 1}
    dup = {r["value"]: r["occurrences"] for r in quality.duplicate_keys(child, "b").collect()}
    assert dup == {None: 1}
    dup_a = {r["value"]: r["occurrences"] for r in quality.duplicate_keys(child, "a").collect()}
    assert dup_a == {"9": 2}


def test_point_recode_and_measure(spark):
    df = spark.createDataFrame([("-0.5", "51.4", " Violent crime ", " 41.2$ "), ("", "1", "Drugs", "---")],
                               "x string, y string, c string, m string")
    out = df.select(C.make_point("x", "y").alias("p"), C.recode("c", {"Violent crime": "V"}).alias("r"),
                    C.parse_measure("m", strip="$").alias("v")).collect()
    assert out[0]["p"]["lon"] == -0.5 and out[0]["p"]["lat"] == 51.4 and out[1]["p"] is None
    assert [r["r"] for r in out] == ["V", "Drugs"]
    assert [r["v"] for r in out] == [41.2, None]


def test_content_keys_split_hot_copies(spark):
    from foglamp.operators import keys
    hot = spark.range(0, 3000).select(F.lit("same").alias("v"), F.lit(None).cast("int").alias("n"))
    rest = spark.range(0, 2000).select((F.col("id") % 97).cast("string").alias("v"), F.col("id").cast("int").alias("n"))
    df = hot.unionByName(rest)
    a = keys.content_keys(df.repartition(7), "k", buckets=8, chunk_rows=256)
    b = keys.content_keys(df.repartition(2), "k", buckets=32, chunk_rows=100_000)
    assert sorted(r["k"] for r in a.collect()) == list(range(1, 5001))
    assert a.drop("k").exceptAll(df).count() == 0 and df.exceptAll(a.drop("k")).count() == 0
    assert b.drop("k").exceptAll(df).count() == 0
    ka = sorted((r["v"], r["n"], r["k"]) for r in a.where("v <> 'same'").collect())
    assert len({k for _, _, k in ka}) == 2000
