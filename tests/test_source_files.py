"""Checks of the files behind a raw source; rows are made up."""

import time

import pytest

from forecourt.sources import SchemaMismatch, read_raw_parquet
from forecourt.sources.schemas import RAW_SCHEMAS

LEADS = RAW_SCHEMAS["raw_leads"]


def leads(spark, n=20):
    return spark.range(n).selectExpr("id as lead_id", "'5' as customer_id", "'web' as source_channel", "cast(null as string) as campaign_name",
                                     "'2024-01-01 00:00:00' as created_at", "id % 2 = 0 as converted_flag")


@pytest.mark.parametrize("lacking", ["campaign_name", "converted_flag", "lead_id"])
def test_one_short_file_among_many_fails_the_load(spark, scratch_dir, lacking):
    path = f"{scratch_dir}/leads"
    leads(spark).repartition(4).write.parquet(path)
    assert read_raw_parquet(spark, path, LEADS).count() == 20
    leads(spark, 1).drop(lacking).write.mode("append").parquet(path)
    for _ in range(2):
        with pytest.raises(SchemaMismatch, match="missing column"):
            read_raw_parquet(spark, path, LEADS)


def test_one_file_with_another_type_fails_the_load(spark, scratch_dir):
    for name, change in (("a", "cast(lead_id as int) as lead_id"), ("b", "cast(converted_flag as string) as converted_flag")):
        path = f"{scratch_dir}/{name}"
        other = leads(spark).selectExpr(change, *(c for c in LEADS.names if c not in change.split()[-1]))
        other.write.parquet(path)
        with pytest.raises(SchemaMismatch, match="declared"):
            read_raw_parquet(spark, path, LEADS)
        leads(spark).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch, match="different types"):
            read_raw_parquet(spark, path, LEADS)


def test_many_files_take_little_longer_than_few(spark, scratch_dir):
    seconds = []
    for files in (10, 10, 400):
        path = f"{scratch_dir}/{len(seconds)}"
        leads(spark, 4000).repartition(files).write.parquet(path)
        begin = time.monotonic()
        read_raw_parquet(spark, path, LEADS)
        seconds.append(time.monotonic() - begin)
    assert seconds[2] < 4 * seconds[1] + 4
