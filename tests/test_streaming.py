"""Per-batch steps of the streaming jobs: replaying a batch leaves the tables unchanged."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from foglamp import schemas
from foglamp.plans import cleanse
from foglamp.streaming import incidents as S


def _root(spark):
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return os.path.join(base, "stream-tests", uuid.uuid4().hex)


def _rows(spark, rows):
    return spark.createDataFrame(rows, schemas.INCIDENT_REPORTS)


def _rec(cid, outcome, day, force="Force A", month="2014-02"):
    # Made-up records for the test.
    return (cid, month, force, force, "-1.5", "52.5", "On or near X", "L1", "Area 1", "Burglary", outcome, None,
            dt.datetime(2014, 3, day, 12, 0, 0))


def test_upsert_replay_and_reissue(spark):
    table = _root(spark)
    first = _rows(spark, [_rec("a", "Under investigation", 10), _rec("", "", 10), _rec(None, None, 10)])
    second = _rows(spark, [_rec("a", "Charged", 20), _rec("b", None, 20), _rec("b", "Zed", 20)])
    S.upsert_batch(spark, table, first, 0)
    S.upsert_batch(spark, table, second, 1)
    before = sorted(map(tuple, S.current_incidents(spark, table).collect()), key=repr)
    S.upsert_batch(spark, table, second, 1)
    S.upsert_batch(spark, table, first, 0)
    after = sorted(map(tuple, S.current_incidents(spark, table).collect()), key=repr)
    assert before == after
    cur = {r["crime_id"]: r["last_outcome_category"] for r in S.current_incidents(spark, table).collect()}
    assert cur["a"] == "Charged" and cur["b"] == "Zed"
    assert S.current_incidents(spark, table).where(F.coalesce(F.col("crime_id"), F.lit("")) == "").count() == 2


def test_clean_batch_replay(spark):
    table = _root(spark)
    batch = _rows(spark, [_rec("a", "", 10), _rec("a", "", 10)])
    S.append_clean_batch(table, batch, 0)
    S.append_clean_batch(table, batch, 0)
    out = spark.read.parquet(table)
    assert out.count() == 2 and out.select("crime_key").distinct().count() == 2


def test_label_append_keeps_ids(spark):
    table = _root(spark)
    b0 = _rows(spark, [_rec("a", "X", 10, force="Force B")])
    b1 = _rows(spark, [_rec("b", "A", 11, force="Force A")])
    S.append_labels(spark, table, b0.select(*cleanse.incident_columns(b0)), 0)
    ids0 = {(r["dimension"], r["value"]): r["id"] for r in spark.read.parquet(table).collect()}
    S.append_labels(spark, table, b1.select(*cleanse.incident_columns(b1)), 1)
    S.append_labels(spark, table, b1.select(*cleanse.incident_columns(b1)), 1)
    ids1 = {(r["dimension"], r["value"]): r["id"] for r in spark.read.parquet(table).collect()}
    assert all(ids1[k] == v for k, v in ids0.items())
    assert ids1[("falls_within", "Force A")] == 2 and ids1[("outcome", "A")] == 2
    assert len(ids1) == len(set(ids1))


def test_rerun_of_an_earlier_batch_keeps_all_ids(spark):
    table = _root(spark)
    batches = [_rows(spark, [_rec("a", "X", 10, force="Force B")]), _rows(spark, [_rec("b", "A", 11, force="Force A")])]
    labels = [b.select(*cleanse.incident_columns(b)) for b in batches]
    read = lambda: sorted(map(tuple, spark.read.parquet(table).select("dimension", "value", "id").collect()), key=repr)
    S.append_labels(spark, table, labels[0], 0)
    S.append_labels(spark, table, labels[1], 1)
    before = read()
    S.append_labels(spark, table, labels[0], 0)
    assert read() == before


def test_upsert_leaves_other_batches_alone_and_compacts(spark):
    table = _root(spark)
    S.upsert_batch(spark, table, _rows(spark, [_rec("a", "X", 10), _rec(None, None, 10)]), 0)
    files = lambda: {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table).select("path").collect()}
    first = files()
    S.upsert_batch(spark, table, _rows(spark, [_rec("a", "Y", 12)]), 1)
    assert first < files()
    S.compact_incidents(spark, table, table + "-compacted")
    rows = [sorted(map(tuple, S.current_incidents(spark, t).collect()), key=repr) for t in (table, table + "-compacted")]
    assert rows[0] == rows[1] and len(rows[0]) == 2


def test_first_labels_after_a_batch_without_records(spark):
    table = _root(spark)
    batch = _rows(spark, [_rec("a", None, 10, force="Force B"), _rec("b", "X", 11, force="Force A")])
    labels = batch.select(*cleanse.incident_columns(batch))
    S.append_labels(spark, table, labels.limit(0), 0)
    S.append_labels(spark, table, labels, 1)
    ids = {(r["dimension"], r["value"]): r["id"] for r in spark.read.parquet(table).collect()}
    assert ids == {("outcome", None): 1, ("outcome", "X"): 2, ("reported_by", "Force A"): 1, ("reported_by", "Force B"): 2,
                   ("falls_within", "Force A"): 1, ("falls_within", "Force B"): 2, ("crime_type", "Burglary"): 1}


def test_label_dimensions_are_empty_before_the_first_record(spark):
    table = _root(spark)
    batch = _rows(spark, [_rec("a", "X", 10)]).limit(0)
    S.append_labels(spark, table, batch.select(*cleanse.incident_columns(batch)), 0)
    assert {name: dim.count() for name, dim in S.label_dims_from(spark, table).items()} == {
        "outcome": 0, "reported_by": 0, "falls_within": 0, "crime_type": 0}


def test_merged_table_without_records_that_lack_an_id(spark):
    table = _root(spark)
    S.upsert_batch(spark, table, _rows(spark, [_rec("a", "X", 10)]), 0)
    assert [r["crime_id"] for r in S.current_incidents(spark, table).collect()] == ["a"]


def test_batches_hold_only_what_cleansing_reads(spark, monkeypatch):
    root, seen, append = _root(spark), [], S.append_clean_batch
    _rows(spark, [_rec("a", "", 10), _rec("b", "Charged", 11)]).write.parquet(f"{root}/landing")
    monkeypatch.setattr(S, "append_clean_batch", lambda table, batch, i: (seen.extend(batch.columns), append(table, batch, i)))
    out = S.stream_clean_incidents(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint")
    assert sorted(r["outcome"] or "" for r in out.collect()) == ["", "Charged"]
    assert seen and not {"crime_id", "location", "lsoa_name", "context", "published_at"} & set(seen)
