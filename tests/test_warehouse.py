"""Versioned and bucketed tables: merges touch only their buckets, commits are atomic."""

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelstack import schemas, warehouse
from panelstack.operators.merge import upsert, upsert_newest
from panelstack.plans import raw, refresh
from panelstack.warehouse import Warehouse, key_bucket

T = [dt.datetime(2026, 12, d, tzinfo=dt.timezone.utc) for d in range(1, 5)]


@pytest.fixture(autouse=True)
def restored_bucket_setting(spark):
    yield
    spark.conf.unset("spark.panelstack.tableBuckets")


def rows(spark, items):
    return spark.createDataFrame([(k, "m", T[i], f"{k}@{i}") for k, i in items], schemas.RAW_CHAPTERS)


def newest(current, batch):
    return upsert_newest(current, batch, ["chapter_id"], ["pulled_at"])


def test_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    spark.conf.set("spark.panelstack.tableBuckets", "8")
    wh = Warehouse(spark, scratch_dir)
    first = rows(spark, [(f"c{i}", 0) for i in range(40)])
    wh.merge_keyed("t", first, ["chapter_id"], newest, schemas.RAW_CHAPTERS)
    before = wh._snapshot("t").folders
    change = rows(spark, [("c3", 1)])
    out = wh.merge_keyed("t", change, ["chapter_id"], newest, schemas.RAW_CHAPTERS)
    after = wh._snapshot("t").folders
    touched = change.select(key_bucket(["chapter_id"], 8)).first()[0]
    assert {b for b in after if after[b] != before.get(b)} == {touched}
    assert out.count() == 40
    assert out.filter("chapter_id = 'c3'").first().payload == "c3@1"


def test_uncommitted_write_is_ignored_and_full_replace_hides_older(spark, scratch_dir):
    spark.conf.set("spark.panelstack.tableBuckets", "4")
    wh = Warehouse(spark, scratch_dir)
    wh.merge_keyed("t", rows(spark, [("a", 0), ("b", 0), ("c", 0)]), ["chapter_id"], newest, schemas.RAW_CHAPTERS)
    # Data of a write that never committed (no marker): readers must not see it.
    wh._write_buckets("t", rows(spark, [("a", 3)]), ["chapter_id"], 4)
    assert wh.read("t", schemas.RAW_CHAPTERS).filter("chapter_id = 'a'").first().payload == "a@0"
    out = wh.merge_keyed("t", rows(spark, [("b", 1)]), ["chapter_id"], newest, schemas.RAW_CHAPTERS)
    assert sorted(r.payload for r in out.collect()) == ["a@0", "b@1", "c@0"]
    replaced = wh.replace_keyed("t", rows(spark, [("z", 2)]), ["chapter_id"], schemas.RAW_CHAPTERS)
    assert [r.chapter_id for r in replaced.collect()] == ["z"]


def test_replace_keeps_old_version_readable_while_writing(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.replace("v", rows(spark, [("a", 0)]))
    current = wh.read("v", schemas.RAW_CHAPTERS)
    wh.replace("v", current.unionByName(rows(spark, [("b", 1)])))
    assert wh.read("v", schemas.RAW_CHAPTERS).count() == 2
    assert len(wh._versions("v")) == 2


def test_a_table_begun_small_gains_buckets(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    schema = "chapter_id string, n long"
    rows = [(f"c{i}", i) for i in range(3000)]
    empty = spark.createDataFrame([], schema).schema

    def merge(batch):
        return wh.merge_keyed("grown", spark.createDataFrame(batch, schema), ["chapter_id"],
                              lambda current, new: upsert(current, new, ["chapter_id"]), empty)

    merge(rows[:1])
    assert wh.bucket_count("grown") == 1
    monkeypatch.setattr(warehouse, "TARGET_BUCKET_BYTES", 4000)
    assert sorted(map(tuple, merge(rows).collect())) == sorted(rows)
    assert wh.bucket_count("grown") > 1
    changed = [("c5", -5), ("new", 1)]
    assert sorted(map(tuple, merge(changed).collect())) == sorted([row for row in rows if row[0] != "c5"] + changed)


def test_writers_at_once_lose_and_repeat_nothing(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    shared = [(f"c{i}", 0) for i in range(20)]
    batches = [shared + [(f"w{w}-{i}", 1) for i in range(20)] for w in range(3)]
    for _ in range(2):
        jobs = [lambda batch=batch: wh.merge_keyed("t", rows(spark, batch), ["chapter_id"], newest, schemas.RAW_CHAPTERS) for batch in batches]
        jobs += [lambda job=job: raw.record_report(wh, f"job {job}", T[0], {"received": job}) for job in range(8)]
        with ThreadPoolExecutor(len(jobs)) as pool:
            for done in [pool.submit(job) for job in jobs]:
                done.result()
        found = [r.chapter_id for r in wh.read("t", schemas.RAW_CHAPTERS).collect()]
        assert sorted(found) == sorted({key for batch in batches for key, _ in batch})
    reports = wh.read_appended(raw.REPORTS, StructType.fromDDL(raw.REPORT_SCHEMA)).collect()
    assert sorted(r.value for r in reports) == sorted([*range(8)] * 2)


@pytest.fixture()
def small_tasks(spark):
    """Two buckets a table, each far larger than what one task should read."""
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {size: spark.conf.get(size) for size in sizes}
    spark.conf.set("spark.panelstack.tableBuckets", "2")
    for size in sizes:
        spark.conf.set(size, "20k")
    yield
    for size, value in before.items():
        spark.conf.set(size, value)


def long_rows(spark, count, day=0):
    return spark.range(0, count, 1, 8).select(
        F.concat(F.lit("c"), "id").alias("chapter_id"), F.lit("m").alias("manga_id"),
        F.lit(T[day]).cast("timestamp").alias("pulled_at"), F.sha2(F.col("id").cast("string"), 512).alias("payload"),
    )


def files_by_bucket(table):
    return Counter(file.rsplit("/", 2)[1] for file in table.inputFiles())


def test_several_tasks_replace_a_large_bucket(spark, scratch_dir, small_tasks):
    wh = Warehouse(spark, scratch_dir)
    out = wh.replace_keyed("t", long_rows(spark, 4000), ["chapter_id"], schemas.RAW_CHAPTERS)
    assert sorted(out.collect()) == sorted(long_rows(spark, 4000).collect())
    files = files_by_bucket(out)
    assert sorted(files) == ["bucket=0", "bucket=1"]
    assert min(files.values()) > 1


def test_several_tasks_merge_a_large_load_into_a_small_table(spark, scratch_dir, small_tasks):
    wh = Warehouse(spark, scratch_dir)
    raw.merge_chapters(wh, long_rows(spark, 10))
    out = raw.merge_chapters(wh, long_rows(spark, 4000, day=1))
    assert sorted(out.collect()) == sorted(long_rows(spark, 4000, day=1).collect())
    files = files_by_bucket(out)
    assert sorted(files) == ["bucket=0", "bucket=1"]
    assert min(files.values()) > 1


def test_several_tasks_stage_a_large_load_of_chapters(spark, scratch_dir, small_tasks):
    # Made-up chapters whose title is their long payload.
    record = F.struct(F.col("chapter_id").alias("id"), F.struct(F.col("payload").alias("title")).alias("attributes"))
    chapters = long_rows(spark, 4000).withColumn("payload", F.to_json(record))
    out = refresh.stage_chapters_incremental(Warehouse(spark, scratch_dir), chapters, T[1])
    found = out.select("chapter_id", "title").collect()
    assert sorted(found) == sorted(long_rows(spark, 4000).select("chapter_id", "payload").collect())
    files = files_by_bucket(out)
    assert sorted(files) == ["bucket=0", "bucket=1"]
    assert min(files.values()) > 1
