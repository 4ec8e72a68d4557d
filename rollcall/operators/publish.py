"""Publishing: field maps, guarded upserts, audience routing and exports.

Destinations are matched on an exact, case-sensitive key.  Before anything
is written each incoming key is classified: blank keys and keys that match
several destination rows are skipped, keys whose case twins exist are sent
but flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.ordering import positions
from rollcall.functions.text import email_key, strip_ws
from rollcall.operators.shifts import REPORT_TODAY
from rollcall.operators.snapshots import latest_snapshot, scope_latest_dates

# Default mapping of signup columns to destination fields.
DEFAULT_FIELD_MAP = (("email", "Email"), ("first_name", "First Name"), ("last_name", "Last Name"),
                     ("phone_number", "Phone Number"), ("county", "County"), ("state", "State"))
KEY_COLUMN = "email"
# Codes that never deserve their own export target.
IGNORED_CODES = ("previous_years", "cc", "adwords", "actionnetwork", "quiz")
IGNORED_CODE_PREFIX = "email-"
MIN_PEOPLE_FOR_TARGET = 25


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def field_maps(targets: DataFrame) -> DataFrame:
    """Per target, the merged map of source column to destination column."""
    empty = F.from_json(F.lit("{}"), "map<string,string>")
    ov = F.coalesce(F.from_json("field_map_overrides", "map<string,string>"), empty)
    defaults = _literal_map(DEFAULT_FIELD_MAP)
    kept = F.map_filter(defaults, lambda k, v: ~F.map_contains_key(ov, k))
    merged = F.map_concat(kept, F.map_filter(ov, lambda k, v: v.isNotNull()))
    key_default = dict(DEFAULT_FIELD_MAP)[KEY_COLUMN]
    merged = F.when(F.map_contains_key(merged, KEY_COLUMN), merged).otherwise(
        F.map_concat(merged, _literal_map([(KEY_COLUMN, key_default)])))
    return targets.select("name", "state", "enabled", merged.alias("field_map"))


def project_field_map(targets: DataFrame) -> DataFrame:
    """One row per target and mapped source column; the key column is always mapped."""
    maps = field_maps(targets)
    return maps.select("name", F.explode("field_map").alias("source_column", "destination_column")).withColumn(
        "is_key", F.col("source_column") == KEY_COLUMN)


def incoming_keys(shifts: DataFrame, targets: DataFrame, current_only: bool = True) -> DataFrame:
    """Distinct trimmed, case-kept keys per enabled target from its state's pulls.

    With ``current_only`` each state's newest pull is used; otherwise every
    pulled day gives its own set, keyed by ``as_of_date``.
    """
    rows = latest_snapshot(shifts, distinct=False) if current_only else shifts
    t = targets.filter(F.col("enabled")).select("name", "state")
    return (rows.join(F.broadcast(t), on="state")
            .select("as_of_date", "name", F.coalesce(strip_ws("email"), F.lit("")).alias("key")).distinct())


def classify_keys(keys: DataFrame, dest: DataFrame) -> DataFrame:
    """Classify incoming keys against destination rows (exact and case-blind counts)."""
    d = dest.select(F.col("target_name").alias("name"), strip_ws("email").alias("_dk"))
    exact = d.groupBy("name", F.col("_dk").alias("key")).agg(F.count(F.lit(1)).alias("exact"))
    folded = d.groupBy("name", F.lower("_dk").alias("_lk")).agg(F.count(F.lit(1)).alias("folded"))
    j = (keys.withColumn("_lk", F.lower("key")).join(exact, on=["name", "key"], how="left")
         .join(folded, on=["name", "_lk"], how="left").fillna(0, ["exact", "folded"]))
    status = (F.when(F.col("key") == "", "skip_blank").when(F.col("exact") > 1, "skip_duplicate")
              .when(F.col("folded") > F.col("exact"), "send_flagged").otherwise("send"))
    return j.withColumn("status", status).drop("_lk")


def classify_upsert(shifts: DataFrame, targets: DataFrame, dest: DataFrame) -> DataFrame:
    """Per target and incoming key: skip, send, or send with a case-variant flag."""
    out = classify_keys(incoming_keys(shifts, targets), dest)
    return out.select("name", "key", "exact", "folded", "status")


def incoming_people(shifts: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target and key, the contact values of the person's latest signup."""
    cur = latest_snapshot(shifts, distinct=False)
    t = targets.filter(F.col("enabled")).select("name", "state")
    rows = cur.join(F.broadcast(t), on="state").withColumn("key", F.coalesce(strip_ws("email"), F.lit("")))
    picked = rows.groupBy("name", "key").agg(F.max(F.struct(
        "inserted_at", "shift_id", "first_name", "last_name", "phone_number", "county", "state")).alias("_p"))
    values = F.create_map(F.lit("email"), F.col("key"), *[x for c in ("first_name", "last_name", "phone_number",
                                                                         "county", "state")
                                                        for x in (F.lit(c), F.col(f"_p.{c}"))])
    return picked.select("name", "key", values.alias("values"))


DEST_OWNED = ("email", "first_name", "last_name", "phone_number", "county", "state")


def _snake(c: Column) -> Column:
    return F.regexp_replace(F.lower(strip_ws(c)), "[^a-z0-9]+", "_")


def _stored_as(mapping: Column) -> Column:
    """Table column of a mapped field: the destination's own name, or the field's where no column has that name."""
    renamed = _snake(mapping["value"])
    return F.when(renamed.isin(*DEST_OWNED), renamed).otherwise(mapping["key"])


def apply_upsert(dest: DataFrame, people: DataFrame, classified: DataFrame, targets: DataFrame,
                 run_at: str = f"{REPORT_TODAY} 12:00:00") -> DataFrame:
    """The new version of every destination table.

    Keys classified ``send``/``send_flagged`` with one exact match update
    that row's owned columns (those the target's field map writes); keys
    with no match are inserted; every other row and column is kept as is.
    ``action`` tells which happened.  The result is a new version to write
    beside the old one, never over the path it was read from.
    """
    maps = field_maps(targets).select("name", F.map_from_entries(F.transform(
        F.map_entries("field_map"), lambda e: F.struct(_stored_as(e), e["key"]))).alias("_dest_to_src"))
    sends = (classified.filter(F.col("status").isin("send", "send_flagged"))
             .select("name", "key", "exact").join(people, on=["name", "key"]).join(F.broadcast(maps), on="name"))

    def owned_value(c):
        src = F.try_element_at(F.col("_dest_to_src"), F.lit(c))
        return src.isNotNull(), F.try_element_at(F.col("values"), src)

    upd = sends.filter(F.col("exact") == 1).select(
        F.col("name").alias("target_name"), F.col("key").alias("_match"), "_dest_to_src", "values")
    d = dest.withColumn("_match", strip_ws("email"))
    joined = d.join(upd, on=["target_name", "_match"], how="left")
    cols = []
    for c in dest.columns:
        if c in DEST_OWNED:
            owned, val = owned_value(c)
            cols.append(F.when(F.col("values").isNotNull() & owned, val).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = joined.select(*cols, F.when(F.col("values").isNotNull(), "updated").otherwise("kept").alias("action"))
    ins = sends.filter(F.col("exact") == 0)
    new_cols = []
    for c in dest.columns:
        if c == "target_name":
            new_cols.append(F.col("name").alias(c))
        elif c == "record_id":
            new_cols.append(F.concat(F.lit("new_"), F.sha2(F.concat_ws("|", "name", "key"), 256)).alias(c))
        elif c == "created_at":
            new_cols.append(F.to_timestamp(F.lit(run_at)).alias(c))
        elif c in DEST_OWNED:
            owned, val = owned_value(c)
            new_cols.append(F.when(owned, val).cast(dest.schema[c].dataType).alias(c))
        else:
            new_cols.append(F.lit(None).cast(dest.schema[c].dataType).alias(c))
    inserted = ins.select(*new_cols, F.lit("inserted").alias("action"))
    return updated.unionByName(inserted)


def person_codes(users: DataFrame) -> DataFrame:
    """Every (state, email, code) a person ever had; code trimmed and lower-cased."""
    return (users.select("state", email_key("email").alias("email"),
                         F.lower(strip_ws("source_code")).alias("code"))
            .filter(F.col("email").isNotNull()).distinct())


def route_to_targets(users: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair every person with each enabled export target that wants them.

    State targets take the people of their state; partner targets take the
    people who ever had one of their codes.  Targets are a registry-sized
    table and go to every task by broadcast; a popular code costs no skew.
    """
    t = targets.filter(F.col("enabled"))
    codes = person_codes(users)
    by_state = (t.filter(F.col("target_type") == "state")
                .select("target_key", F.upper(F.regexp_extract("target_key", "^state_(.*)$", 1)).alias("state")))
    by_code = (t.filter(F.col("target_type") == "partner")
               .select("target_key", F.explode("source_codes").alias("_c"))
               .select("target_key", F.lower(strip_ws("_c")).alias("code")).distinct())
    people = codes.select("state", "email").distinct()
    a = people.join(F.broadcast(by_state), on="state").select("target_key", "state", "email")
    b = codes.join(F.broadcast(by_code), on="code").select("target_key", "state", "email")
    return a.unionByName(b).distinct()


# What a person's newest row tells, in the order that breaks ties after its day and id.
PERSON_COLUMNS = ("source_code", "first_name", "last_name", "phone_number", "county", "zip_code", "role", "training",
                  "join_date", "shifted", "email_raw")


def _newest_people(users: DataFrame, columns: tuple[str, ...] = PERSON_COLUMNS) -> DataFrame:
    """Per person: newest row's attributes, first and last seen, codes ever, presence on the latest day.

    ``columns`` are the first of PERSON_COLUMNS.  Most pulls repeat what the
    day before said, so equal rows of different days become one before the
    newest is sought: memory then grows with people, not with pulls.
    """
    rows = users.withColumn("email_raw", F.col("email")).withColumn("email", email_key("email")).filter(
        F.col("email").isNotNull())
    rows = rows.groupBy("state", "email", "id", *columns).agg(
        F.max("as_of_date").alias("as_of_date"), F.min("as_of_date").alias("_first"))
    code = F.lower(F.col("source_code"))
    agg = rows.groupBy("state", "email").agg(
        F.max(F.struct("as_of_date", "id", *columns)).alias("_n"),
        F.min("_first").alias("first_seen_date"), F.max("as_of_date").alias("last_seen_date"),
        F.array_sort(F.collect_set(F.when(code != "", code))).alias("source_codes_ever"))
    latest = F.broadcast(scope_latest_dates(users, ["state"]).withColumnRenamed("as_of_date", "ptv_as_of_date"))
    agg = agg.join(latest, on="state")
    return agg.select("state", "email", *[F.col(f"_n.{c}").alias(c) for c in ("id", *columns)], "first_seen_date",
                      "last_seen_date", "source_codes_ever",
                      (F.col("last_seen_date") == F.col("ptv_as_of_date")).alias("is_active"), "ptv_as_of_date")


def unregistered_codes(users: DataFrame, targets: DataFrame, minimum: int = MIN_PEOPLE_FOR_TARGET) -> DataFrame:
    """Current codes held by ``minimum`` or more active people that no target covers, most people first."""
    people = _newest_people(users, PERSON_COLUMNS[:1]).filter(F.col("is_active"))
    code = F.lower(strip_ws("source_code"))
    covered = targets.select(F.explode("source_codes").alias("code")).distinct()
    cand = (people.select(code.alias("code"))
            .filter((F.col("code") != "") & ~F.col("code").isin(list(IGNORED_CODES))
                    & ~F.col("code").startswith(IGNORED_CODE_PREFIX)))
    counts = cand.groupBy("code").agg(F.count(F.lit(1)).alias("people")).filter(F.col("people") >= minimum)
    return counts.join(F.broadcast(covered), on="code", how="left_anti").orderBy(F.desc("people"), "code")


def export_roster(users: DataFrame, shift_totals: DataFrame) -> DataFrame:
    """All-time platform roster in stable order: id (NULL last), state, email.

    New people append at the end, so row positions of a shared sheet stay
    put between runs.  Phones are shown as pulled.
    """
    people = _newest_people(users)
    j = people.join(shift_totals, on=["state", "email"], how="left").fillna(0, ["shift_count", "upcoming_shift_count"])
    out = j.select(
        "id", "state", "email", "first_name", "last_name", "phone_number", "county", "zip_code", "join_date", "role",
        "training", "source_code", F.array_join("source_codes_ever", ", ").alias("source_codes_ever"),
        "shift_count", "upcoming_shift_count", "first_shift_date", "latest_shift_date",
        F.when(F.col("is_active"), "Y").otherwise("N").alias("active"), "last_seen_date")
    return positions(out, [F.col("id").asc_nulls_last(), F.col("state"), F.col("email")])


def stale_upsert_report(log: DataFrame, today: str = REPORT_TODAY, days: int = 7) -> DataFrame:
    """Targets with skipped or case-variant keys in the last ``days`` days, newest first."""
    recent = log.filter((F.col("stage") == "upsert")
                        & (F.col("as_of_date") > F.date_sub(F.lit(today).cast("date"), days))
                        & ((F.col("skipped_dupe_exact") > 0) | (F.col("case_variants") > 0)))
    out = recent.select("as_of_date", F.col("scope").alias("target"), "state", "skipped_blank", "skipped_dupe_exact",
                        "case_variants", "skipped_keys")
    return positions(out, [F.col("as_of_date").desc(), F.col("target")], name="rank")


ROUTE_TO_TARGETS_SQL = r"""
with p as (select distinct state, lower(regexp_replace(email, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) as email,
                  lower(regexp_replace(source_code, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) as code
           from user_pulls),
q as (select * from p where email <> ''),
t as (select * from export_targets where enabled),
tc as (select target_key, lower(regexp_replace(unnest(source_codes), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) as code
       from t where target_type = 'partner')
select distinct t.target_key, q.state, q.email from q join t on t.target_type = 'state' and upper(substr(t.target_key, 7)) = q.state
union
select distinct tc.target_key, q.state, q.email from q join tc on tc.code = q.code
"""

CLASSIFY_UPSERT_SQL = r"""
with t as (select name, state from upsert_targets where enabled),
s as (select * from shift_pulls p where as_of_date = (select max(as_of_date) from shift_pulls x where x.state = p.state)),
k as (select distinct t.name, coalesce(regexp_replace(s.email, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g'), '') as key
      from s join t on t.state = s.state),
d as (select target_name as name, regexp_replace(email, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') as dk from destination_rows),
c as (select k.name, k.key,
        (select count(*) from d where d.name = k.name and d.dk = k.key) as exact,
        (select count(*) from d where d.name = k.name and lower(d.dk) = lower(k.key)) as folded
      from k)
select name, key, exact, folded,
  case when key = '' then 'skip_blank' when exact > 1 then 'skip_duplicate'
       when folded > exact then 'send_flagged' else 'send' end as status
from c
"""

PROJECT_FIELD_MAP_SQL = """
with d(source_column, destination_column) as (values ('email', 'Email'), ('first_name', 'First Name'),
       ('last_name', 'Last Name'), ('phone_number', 'Phone Number'), ('county', 'County'), ('state', 'State')),
o as (select name, unnest(json_keys(coalesce(field_map_overrides, '{}'))) as k, field_map_overrides as j from upsert_targets),
ov as (select name, k as source_column, json_extract_string(j, '$."' || k || '"') as v from o),
m as (
  select t.name, d.source_column, d.destination_column from upsert_targets t cross join d
  where not exists (select 1 from ov where ov.name = t.name and ov.source_column = d.source_column)
  union all select name, source_column, v from ov where v is not null),
k as (select * from m union all
      select t.name, 'email', 'Email' from upsert_targets t
      where not exists (select 1 from m where m.name = t.name and m.source_column = 'email'))
select name, source_column, destination_column, source_column = 'email' as is_key from k
"""

UNREGISTERED_CODES_SQL = r"""
with k as (select *, lower(regexp_replace(email, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) as e,
                  max(as_of_date) over (partition by state) as sl from user_pulls),
r as (select *, row_number() over (partition by state, e order by as_of_date desc, id desc nulls last, source_code desc nulls last) as rn,
             bool_or(as_of_date = sl) over (partition by state, e) as active
      from k where e <> ''),
c as (select lower(regexp_replace(source_code, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) as code
      from r where rn = 1 and active),
cov as (select distinct unnest(source_codes) as code from export_targets)
select code, count(*) as people from c
where code <> '' and code not in ('previous_years', 'cc', 'adwords', 'actionnetwork', 'quiz')
  and not starts_with(code, 'email-') and code not in (select code from cov where code is not null)
group by code having count(*) >= 25
"""


LOG_COLUMNS = ("run_at", "as_of_date", "stage", "scope", "state", "status", "rows_in", "rows_written", "prior_rows",
               "skipped_blank", "skipped_dupe_exact", "case_variants", "skipped_keys", "detail")


def upsert_log(classified: DataFrame, targets: DataFrame, run_at: str) -> DataFrame:
    """One upsert log row per (day, target) with send and skip counts, and the keys that were duplicates or case variants."""
    t = targets.select("name", "state")
    per = classified.groupBy("as_of_date", "name").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("status").isin("send", "send_flagged")).alias("rows_written"),
        F.count_if(F.col("status") == "skip_blank").alias("skipped_blank"),
        F.count_if(F.col("status") == "skip_duplicate").alias("skipped_dupe_exact"),
        F.count_if(F.col("status") == "send_flagged").alias("case_variants"),
        F.array_sort(F.collect_list(F.when(F.col("status").isin("skip_duplicate", "send_flagged"), F.col("key")))).alias("_skipped"))
    return per.join(F.broadcast(t), on="name").select(
        F.to_timestamp(F.lit(run_at)).alias("run_at"), "as_of_date", F.lit("upsert").alias("stage"),
        F.col("name").alias("scope"), "state", F.lit("ok").alias("status"), "rows_in", "rows_written",
        F.lit(None).cast("long").alias("prior_rows"), "skipped_blank", "skipped_dupe_exact", "case_variants",
        F.to_json("_skipped").alias("skipped_keys"), F.lit(None).cast("string").alias("detail"))


def pull_log(regression: DataFrame, as_of: str, run_at: str) -> DataFrame:
    """One pull log row per state with its regression label and row counts."""
    return regression.select(
        F.to_timestamp(F.lit(run_at)).alias("run_at"), F.lit(as_of).cast("date").alias("as_of_date"),
        F.lit("pull").alias("stage"), F.col("state").alias("scope"), "state", "status",
        F.col("rows_now").alias("rows_in"), F.col("rows_now").alias("rows_written"), "prior_rows",
        F.lit(None).cast("long").alias("skipped_blank"), F.lit(None).cast("long").alias("skipped_dupe_exact"),
        F.lit(None).cast("long").alias("case_variants"), F.lit(None).cast("string").alias("skipped_keys"),
        F.lit(None).cast("string").alias("detail"))


# Flags that are not partner organisations even when marked external.
NOT_PARTNER_CODES = ("previous_years", "quiz", "actionnetwork")


def seed_partner_targets(users: DataFrame, archive: DataFrame, targets: DataFrame) -> DataFrame:
    """Proposed partner export targets from codes flagged external.

    Codes of current accounts are grouped case-insensitively; the spelling
    held by the most current rows names the group.  A code is external if any
    row of its newest cycle in the ``archive`` says so.  Those that no partner
    target covers yet are proposed, with a slug key, a sheet title and the
    number of current rows holding them.
    """
    cur = latest_snapshot(users).filter(F.col("source_code").isNotNull() & (F.col("source_code") != ""))
    spelled = cur.groupBy("source_code").agg(F.count(F.lit(1)).alias("cnt"))
    grouped = spelled.groupBy(F.lower(strip_ws("source_code")).alias("code_lower")).agg(
        F.max(F.struct("cnt", "source_code")).alias("_top"), F.sum("cnt").alias("people"))
    code = F.lower(strip_ws("source_code")).alias("code_lower")
    flagged = F.coalesce(F.lower(strip_ws("external")) == "y", F.lit(False))
    newest = archive.groupBy(code).agg(F.max(F.struct(F.col("cycle"), flagged.alias("external"))).alias("newest"))
    covered = (targets.filter(F.col("target_type") == "partner")
               .select(F.explode("source_codes").alias("code")).select(F.lower(strip_ws("code")).alias("code_lower")))
    external = newest.filter("newest.external").select("code_lower").join(covered, on="code_lower", how="left_anti")
    picked = grouped.join(external, on="code_lower", how="left_semi").filter(
        ~F.col("code_lower").isin(list(NOT_PARTNER_CODES)))
    return picked.select(
        F.regexp_replace("code_lower", "[^a-z0-9]+", "-").alias("target_key"), F.lit("partner").alias("target_type"),
        F.concat(F.lit("Volunteers - "), F.col("_top.source_code")).alias("sheet_title"),
        F.array("code_lower").alias("source_codes"), F.col("_top.source_code").alias("canonical"),
        F.col("people").cast("long").alias("people"))
