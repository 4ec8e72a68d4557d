"""Keeping current state up to date as snapshot files arrive.

Each job is a native streaming aggregation in ``update`` mode: Spark keeps
the per-key state in its checkpointed state store and emits, per
micro-batch, only the keys that changed.  Each batch's updates are
appended under ``<store>/batch_id=<n>``; nothing stored is ever replaced or
removed.  The aggregates are monotone (a newer day or a higher id only ever
wins), so the current state is the max (or min) over all stored updates of
a key, and a batch replayed after a crash only repeats updates that the
final merge collapses: nothing is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.text import email_key, read_timestamp_z


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 256) -> DataFrame:
    """A stream over the Parquet files of one table (a single file or a folder of parts).

    ``files_per_batch`` bounds each micro-batch, so a backlog of many
    snapshot files is drained in batches of predictable size.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_to_store(updates: DataFrame, store: str, checkpoint: str) -> None:
    """Drain everything available into the store, batch by batch, then stop."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{store.rstrip('/')}/batch_id={batch_id}")
    query = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def read_store(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """Everything the stream has stored; an empty table when no batch ran yet."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(store)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def users_updates(stream: DataFrame) -> DataFrame:
    """Each person's newest day and the highest id on it.

    State grows with people, not with pulls.  Rows without an email share one
    entry per state, so that a day that holds nothing else still counts as
    the state's newest.
    """
    return stream.groupBy("state", email_key("email").alias("email")).agg(
        F.max(F.struct("as_of_date", "id")).alias("newest"))


def users_current_from_store(store: DataFrame) -> DataFrame:
    """Current accounts: each state's newest day; a late older day never wins."""
    people = store.groupBy("state", "email").agg(F.max("newest").alias("newest")).select("state", "email", "newest.*")
    latest = F.broadcast(store.groupBy("state").agg(F.max("newest.as_of_date").alias("as_of_date")))
    return (people.filter(F.col("email").isNotNull())
            .join(latest, on=["state", "as_of_date"], how="left_semi").select("state", "email", "id"))


def claims_updates(stream: DataFrame) -> DataFrame:
    """Per claim (state, shift, email): its earliest day and that day's claim time."""
    rows = stream.select("state", "shift_id", email_key("email").alias("email"), "as_of_date",
                         read_timestamp_z("inserted_at").alias("claimed_at")).filter(
        F.col("shift_id").isNotNull() & F.col("email").isNotNull())
    first = F.min(F.struct("as_of_date", F.col("claimed_at").isNull().alias("no_time"), "claimed_at"))
    return rows.groupBy("state", "shift_id", "email").agg(first.alias("first"))


def claims_hourly_from_store(store: DataFrame) -> DataFrame:
    claims = store.groupBy("state", "shift_id", "email").agg(F.min("first").alias("first"))
    timed = claims.filter(F.col("first.claimed_at").isNotNull())
    return timed.groupBy("state", F.date_trunc("hour", "first.claimed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("claims"))


RECORD_KEY = ("base_id", "table_name", "airtable_record_id")


def records_updates(stream: DataFrame) -> DataFrame:
    """Newest payload per captured record: greatest (day, sync time, payload text)."""
    return stream.groupBy(*RECORD_KEY).agg(F.max(F.struct("as_of_date", "synced_at", "fields")).alias("newest"))


def latest_records_from_store(store: DataFrame) -> DataFrame:
    newest = store.groupBy(*RECORD_KEY).agg(F.max("newest").alias("n"))
    return newest.select(*RECORD_KEY, F.col("n.fields").alias("fields"), F.col("n.as_of_date").alias("as_of_date"),
                         F.col("n.synced_at").alias("synced_at"))


_TRIM = r"'^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$'"

STREAM_USERS_CURRENT_SQL = f"""
with k as (select state, as_of_date, lower(regexp_replace(email, {_TRIM}, '', 'g')) as e, id from user_pulls u
           where as_of_date = (select max(as_of_date) from user_pulls x where x.state = u.state))
select state, e as email, max(id) as id from k where e <> '' group by 1, 2
"""

STREAM_CLAIMS_HOURLY_SQL = f"""
with c as (
  select state, shift_id, lower(regexp_replace(email, {_TRIM}, '', 'g')) as e, as_of_date,
    case when regexp_full_match(inserted_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
         then try_cast(replace(replace(inserted_at, 'T', ' '), 'Z', '') as timestamp) end as t
  from shift_pulls where shift_id is not null),
f as (select *, row_number() over (partition by state, shift_id, e order by as_of_date, t is null, t) as rn
      from c where e <> '')
select state, date_trunc('hour', t) as hour, count(*) as claims from f where rn = 1 and t is not null group by 1, 2
"""

STREAM_LATEST_RECORDS_SQL = """
select base_id, table_name, airtable_record_id, fields, as_of_date, synced_at from (
  select *, row_number() over (partition by base_id, table_name, airtable_record_id
                               order by as_of_date desc, synced_at desc, fields desc) as rn from form_records)
where rn = 1
"""
