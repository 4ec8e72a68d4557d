"""Freshness, regression and data-quality reports over the snapshot tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import strip_ws
from rollcall.operators.snapshots import latest_snapshot

REPORT_TODAY = "2026-08-19"
# A pull counts as late once it lands this many hours after its snapshot day began.
LATE_LOAD_HOURS = 48
# Email shape accepted by the identity check.
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def check_identity_quality(users: DataFrame) -> DataFrame:
    """Counts of blank and malformed emails and malformed phones per state."""
    cur = latest_snapshot(users)
    email = F.coalesce(F.lower(strip_ws("email")), F.lit(""))
    digits = F.regexp_replace("phone_number", r"[^0-9]", "")
    n = F.when((F.length(digits) == 11) & digits.startswith("1"), F.lit(10)).otherwise(F.length(digits))
    phone_present = F.coalesce(strip_ws("phone_number"), F.lit("")) != ""
    return cur.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(email == "").alias("blank_email"),
        F.count_if((email != "") & ~email.rlike(EMAIL_SHAPE)).alias("bad_email"),
        F.count_if(phone_present & (n != 10)).alias("bad_phone"),
    )


def detect_scope_regression(snapshots: DataFrame, as_of: str = REPORT_TODAY, scope: str = "state",
                            failed: Sequence[str] = (), pulled: Sequence[str] = ()) -> DataFrame:
    """Label each scope on ``as_of`` against the last earlier day any scope landed rows.

    Missed days are skipped, so a drop is reported once and survives gaps.
    ``regressed``: rows now none but some before; ``empty``: none either day;
    ``failed``: the pull itself failed; ``ok`` otherwise.  Only the caller
    knows which pulls failed and which succeeded without rows, so scopes
    named in ``failed`` and ``pulled`` are labelled even if no row names them.
    """
    day = F.lit(as_of).cast("date")
    baseline = snapshots.filter(F.col("as_of_date") < day).select(F.max("as_of_date")).scalar()
    rows = (snapshots.filter((F.col("as_of_date") == day) | (F.col("as_of_date") == baseline))
            .drop("loaded_at").distinct())
    counts = rows.groupBy(scope).agg(
        F.count_if(F.col("as_of_date") == day).alias("rows_now"),
        F.count_if(F.col("as_of_date") == baseline).alias("prior_rows"))
    named = sorted({*failed, *pulled})
    if named:
        asked = snapshots.sparkSession.createDataFrame([(s,) for s in named], f"{scope} string")
        counts = counts.join(asked, on=scope, how="full").fillna(0, ["rows_now", "prior_rows"])
    status = (F.when(F.col(scope).isin(list(failed)), "failed").when(F.col("rows_now") > 0, "ok")
              .when(F.col("prior_rows") > 0, "regressed").otherwise("empty"))
    return counts.select(scope, "rows_now", "prior_rows", status.alias("status"))


def _side_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per key: for each column whether it has NULLs, and its least and greatest value.

    That is enough to tell whether every old/new pair agrees (both sides a
    single equal value) without forming the pairs.
    """
    aggs = []
    for c in columns:
        aggs += [F.bool_or(F.col(c).isNull()).alias(f"{c}__n"), F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    return df.groupBy("state", "id").agg(*aggs)


def diff_tables(users: DataFrame, old_day: str = "2026-08-18", new_day: str = "2026-08-19",
                columns: Sequence[str] = ("email", "phone_number", "source_code", "county")) -> DataFrame:
    """Migration check between two pulled days keyed by (state, id).

    One row per compared column with the number of keys whose values differ
    (NULL equal to NULL, every old/new pair considered), plus ``only_old``
    and ``only_new`` counts of keys present on one side.
    """
    def side(day):
        return (users.filter((F.col("as_of_date") == F.lit(day).cast("date")) & F.col("id").isNotNull())
                .drop("loaded_at").distinct())
    old = _side_profile(side(old_day), columns).withColumn("_old", F.lit(True))
    new = _side_profile(side(new_day), columns).withColumn("_new", F.lit(True))
    o = old.select("state", "id", "_old", *[F.col(f"{c}__{p}").alias(f"o_{c}__{p}") for c in columns for p in ("n", "lo", "hi")])
    n = new.select("state", "id", "_new", *[F.col(f"{c}__{p}").alias(f"n_{c}__{p}") for c in columns for p in ("n", "lo", "hi")])
    both = o.join(n, on=["state", "id"], how="full")

    def single(prefix, c):
        has_null, lo, hi = (F.col(f"{prefix}_{c}__{p}") for p in ("n", "lo", "hi"))
        only_null = has_null & lo.isNull()
        one_value = ~has_null & (lo == hi)
        return only_null, one_value, lo

    counts = []
    for c in columns:
        on_, ov_, ol_ = single("o", c)
        nn_, nv_, nl_ = single("n", c)
        same = (on_ & nn_) | (ov_ & nv_ & (ol_ == nl_))
        counts.append(F.count_if(F.col("_old") & F.col("_new") & ~F.coalesce(same, F.lit(False))).alias(c))
    counts.append(F.count_if(F.col("_old") & F.col("_new").isNull()).alias("only_old"))
    counts.append(F.count_if(F.col("_new") & F.col("_old").isNull()).alias("only_new"))
    names = [*columns, "only_old", "only_new"]
    wide = both.agg(*counts)
    stack = "stack({}, {}) as (column_name, changed)".format(
        len(names), ", ".join(f"'{c}', `{c}`" for c in names))
    return wide.selectExpr(stack)


def late_loads(sources: dict[str, DataFrame], hours: int = LATE_LOAD_HOURS) -> DataFrame:
    """State pulls whose earliest load came ``hours`` or more after their day began."""
    parts = []
    for name, df in sources.items():
        first = df.groupBy("state", "as_of_date").agg(F.min("loaded_at").alias("_first"))
        lag = F.unix_seconds("_first") - F.unix_seconds(F.to_timestamp("as_of_date"))
        parts.append(first.select(F.lit(name).alias("source"), "state", "as_of_date", lag.alias("_lag")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.filter(F.col("_lag") >= hours * 3600)
            .select("source", "state", "as_of_date", F.floor(F.col("_lag") / 3600).cast("long").alias("lag_hours")))


def _freshness(df: DataFrame, source: str, scope, sync_col: str | None, today: str) -> DataFrame:
    per_day = df.groupBy(scope.alias("scope"), "as_of_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.max(sync_col) if sync_col else F.lit(None).cast("timestamp")).alias("latest_sync"))
    newest = per_day.groupBy("scope").agg(
        F.max(F.struct("as_of_date", "row_count", "latest_sync")).alias("_n"))
    return newest.select(
        F.lit(source).alias("source"), "scope",
        F.col("_n.as_of_date").alias("latest_as_of"), F.col("_n.latest_sync").alias("latest_sync"),
        F.col("_n.row_count").alias("row_count"),
        F.datediff(F.lit(today).cast("date"), F.col("_n.as_of_date")).cast("long").alias("staleness_days"))


def sync_health(users: DataFrame, shifts: DataFrame, cards: DataFrame, boards: DataFrame,
                grid: DataFrame, records: DataFrame, today: str = REPORT_TODAY) -> DataFrame:
    """Freshness per source family and scope that ever landed.

    Scope is the state for users and shifts, ``STATE__board name`` for
    boards, the tab for the grid and ``prefix__table`` for forms.  Counts are
    taken per (scope, day) first, so the shuffle carries one row per scope
    and day rather than the rows themselves.
    """
    registered = cards.join(F.broadcast(boards.select("project_gid", F.col("state").alias("_bs"),
                                                      F.col("name").alias("_bn"))), on="project_gid")
    parts = [
        _freshness(users, "users", F.col("state"), None, today),
        _freshness(shifts, "shifts", F.col("state"), None, today),
        _freshness(registered, "boards", F.concat_ws("__", "_bs", "_bn"), None, today),
        _freshness(grid, "grid", F.col("tab"), "synced_at", today),
        _freshness(records, "forms", F.concat_ws("__", "bq_table_prefix", "table_key"), "synced_at", today),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_source_coverage(sources: DataFrame, records: DataFrame) -> DataFrame:
    """Enabled form sources whose base landed no record at all."""
    enabled = sources.filter(F.col("enabled")).select("name", "base_id", "base_type")
    return enabled.join(records.select("base_id").distinct(), on="base_id", how="left_anti").select(
        "name", "base_id", "base_type")


_TRIM = r"'^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$'"
_CUR_USERS = """
  select distinct as_of_date, id, email, join_date, phone_number, first_name, last_name, county,
         zip_code, source_code, regional_admin, shifted, training, role, state
  from user_pulls u
  where as_of_date = (select max(as_of_date) from user_pulls x where x.state = u.state)"""

CHECK_IDENTITY_QUALITY_SQL = f"""
with cur as ({_CUR_USERS}),
k as (select state, coalesce(lower(regexp_replace(email, {_TRIM}, '', 'g')), '') as e,
             coalesce(regexp_replace(phone_number, {_TRIM}, '', 'g'), '') as p,
             regexp_replace(coalesce(phone_number, ''), '[^0-9]', '', 'g') as dg from cur)
select state, count(*) as rows, count(*) filter (where e = '') as blank_email,
  count(*) filter (where e <> '' and not regexp_matches(e, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')) as bad_email,
  count(*) filter (where p <> '' and (case when length(dg) = 11 and dg like '1%' then 10 else length(dg) end) <> 10) as bad_phone
from k group by state
"""

DETECT_SCOPE_REGRESSION_SQL = """
with b as (select max(as_of_date) as d from user_pulls where as_of_date < date '2026-08-19'),
r as (select distinct as_of_date, id, email, join_date, phone_number, first_name, last_name, county,
             zip_code, source_code, regional_admin, shifted, training, role, state
      from user_pulls where as_of_date = date '2026-08-19' or as_of_date = (select d from b))
select state, count(*) filter (where as_of_date = date '2026-08-19') as rows_now,
       count(*) filter (where as_of_date = (select d from b)) as prior_rows,
       case when count(*) filter (where as_of_date = date '2026-08-19') = 0
             and count(*) filter (where as_of_date = (select d from b)) > 0 then 'regressed' else 'ok' end as status
from r group by state
"""

DIFF_TABLES_SQL = """
with o as (select distinct * exclude (loaded_at) from user_pulls where as_of_date = date '2026-08-18' and id is not null),
n as (select distinct * exclude (loaded_at) from user_pulls where as_of_date = date '2026-08-19' and id is not null),
ko as (select distinct state, id from o), kn as (select distinct state, id from n),
pairs as (select o.state, o.id,
            o.email is distinct from n.email as d_email,
            o.phone_number is distinct from n.phone_number as d_phone,
            o.source_code is distinct from n.source_code as d_code,
            o.county is distinct from n.county as d_county
          from o join n on o.state = n.state and o.id = n.id),
per_key as (select state, id, bool_or(d_email) e, bool_or(d_phone) p, bool_or(d_code) c, bool_or(d_county) k
            from pairs group by 1, 2)
select 'email' as column_name, count(*) filter (where e) as changed from per_key
union all select 'phone_number', count(*) filter (where p) from per_key
union all select 'source_code', count(*) filter (where c) from per_key
union all select 'county', count(*) filter (where k) from per_key
union all select 'only_old', count(*) from ko anti join kn using (state, id)
union all select 'only_new', count(*) from kn anti join ko using (state, id)
"""

LATE_LOADS_SQL = """
with f as (
  select 'users' as source, state, as_of_date, min(loaded_at) as fl from user_pulls group by all
  union all
  select 'shifts', state, as_of_date, min(loaded_at) from shift_pulls group by all)
select source, state, as_of_date,
  cast(floor((epoch(fl) - epoch(cast(as_of_date as timestamptz))) / 3600) as bigint) as lag_hours
from f where epoch(fl) - epoch(cast(as_of_date as timestamptz)) >= 48 * 3600
"""

SYNC_HEALTH_SQL = """
with d as (
  select 'users' as source, state as scope, as_of_date, count(*) as n, cast(null as timestamptz) as s
  from user_pulls group by all
  union all select 'shifts', state, as_of_date, count(*), null from shift_pulls group by all
  union all select 'boards', b.state || '__' || b.name, c.as_of_date, count(*), null
    from board_cards c join board_sources b on b.project_gid = c.project_gid group by all
  union all select 'grid', tab, as_of_date, count(*), max(synced_at) from tracker_grid group by all
  union all select 'forms', bq_table_prefix || '__' || table_key, as_of_date, count(*), max(synced_at)
    from form_records group by all),
r as (select *, row_number() over (partition by source, scope order by as_of_date desc) as rn from d)
select source, scope, as_of_date as latest_as_of, s as latest_sync, n as row_count,
       cast(date '2026-08-19' - as_of_date as bigint) as staleness_days
from r where rn = 1
"""

CHECK_SOURCE_COVERAGE_SQL = """
select name, base_id, base_type from form_sources s
where enabled and not exists (select 1 from form_records r where r.base_id = s.base_id)
"""
