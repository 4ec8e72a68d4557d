"""Stacking differently shaped captured tables under one entity contract.

Form bases drift: the same fact sits under ``Zip``, ``Zip Code`` or
``zip-code``, score columns carry their maximum in the name, and some
tables reach people only through record links.  An :class:`Entity` states
the target columns and where to look for each; :func:`harmonize` applies it
to every enabled source of the entity's base type in a single plan.

Which field feeds a column is decided once for each source table, from the
fields that its current records have (:func:`resolved_fields`).  So two
records of a table never take a column from different fields.  The registry
and that choice hold a row per base or table and are joined by broadcast: the
plan does not grow with the number of sources, and no metadata passes through
the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import payload as P
from rollcall.functions.text import email_key, sanitize_name
from rollcall.operators.snapshots import current_records, latest_snapshot

OVERRIDES_TYPE = "map<string,map<string,string>>"
COMMON_COLUMNS = ("state", "base_key", "base_id", "record_id", "created_at", "synced_at")


@dataclass(frozen=True)
class Target:
    """One contract column: its name, how to read it, and where to look.

    ``kind`` is one of ``text`` (scalar as text), ``email`` (normalized
    email), ``phone`` (its last ten digits), ``long``, ``flag`` (JSON true,
    else false), ``first`` (first element of a lookup array) and ``captured``
    (the number that ``pattern`` captures from the field's own name).
    ``pattern`` is matched against column-safe field names, of which the first
    in order wins.  Without one, the first of ``sources``, display names, that
    the table has is read.
    """
    name: str
    kind: str = "text"
    sources: tuple[str, ...] = ()
    pattern: str | None = None


@dataclass(frozen=True)
class Entity:
    name: str
    base_type: str
    targets: tuple[Target, ...]
    table_names: tuple[str, ...] = ()
    sanitized_table: str | None = None
    computed: tuple[str, ...] = field(default=())

    def takes_table(self, table_name: Column) -> Column:
        if self.table_names:
            return table_name.isin(list(self.table_names))
        if self.sanitized_table:
            return F.regexp_replace(F.lower(table_name), "[^a-z0-9]+", "_") == self.sanitized_table
        return F.lit(True)


# Email join key as SQL: edge-trimmed (Unicode spaces too), lower-cased, NULL when empty.
EMAIL_SQL = ("nullif(lower(regexp_replace({}, '^[\\\\s\\\\x{{0B}}\\\\p{{Z}}\\\\x{{85}}\\\\x{{1C}}-\\\\x{{1F}}]+|"
             "[\\\\s\\\\x{{0B}}\\\\p{{Z}}\\\\x{{85}}\\\\x{{1C}}-\\\\x{{1F}}]+$', '')), '')")


def _typed_read(kind: str, x: str) -> str:
    """SQL reading slot ``x`` (its variant ``x``, type ``x_t``, text ``x_s``, number ``x_d``)."""
    t, txt, d = f"{x}_t", f"{x}_s", f"{x}_d"
    scalar = f"({x} IS NOT NULL AND NOT startswith({t}, 'ARRAY') AND NOT startswith({t}, 'OBJECT'))"
    text = (f"(CASE WHEN NOT {scalar} THEN CAST(NULL AS STRING) WHEN {t} IN ('DOUBLE', 'FLOAT') AND {d} = floor({d}) "
            f"THEN CAST(CAST({d} AS BIGINT) AS STRING) ELSE {txt} END)")
    if kind == "text":
        return text
    if kind == "email":
        return EMAIL_SQL.format(text)
    if kind == "phone":
        return f"nullif(right(regexp_replace({text}, '[^0-9]', ''), 10), '')"
    if kind == "long":
        return f"try_cast(round(coalesce({d}, try_cast({text} AS DOUBLE))) AS BIGINT)"
    if kind == "flag":
        return f"coalesce({t} = 'BOOLEAN' AND try_variant_get({x}, '$', 'boolean'), false)"
    if kind == "first":
        return f"(CASE WHEN startswith({t}, 'ARRAY') THEN try_variant_get({x}, '$[0]', 'string') END)"
    raise ValueError(kind)


def entity_sources(entity: Entity, sources: DataFrame, records: DataFrame,
                   current: DataFrame | None = None) -> DataFrame:
    """Current records of the entity's tables in enabled bases, registry attached.

    ``current`` may hold the current records of all tables, computed once
    by a caller that stacks several entities.
    """
    reg = (sources.filter(F.col("enabled") & (F.col("base_type") == entity.base_type))
           .select("base_id", F.col("state").alias("_reg_state"), F.col("bq_table_prefix").alias("_reg_prefix"),
                   F.col("exclude_tables").alias("_exclude"),
                   F.try_element_at(F.from_json("canonical_overrides", OVERRIDES_TYPE),
                                    F.lit(entity.name)).alias("_ov")))
    if current is None:
        cur = current_records(records.filter(entity.takes_table(F.col("table_name"))))
    else:
        cur = current.filter(entity.takes_table(F.col("table_name")))
    joined = cur.join(F.broadcast(reg), on="base_id")
    keep = ~F.coalesce(F.array_contains("_exclude", F.col("table_name")), F.lit(False))
    return joined.filter(keep).withColumn("_m", P.parse_payload("fields"))


def _name_key(c: Column) -> Column:
    """A field name with everything but letters and digits turned into underscores."""
    return F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_")


def resolved_fields(entity: Entity, rows: DataFrame) -> DataFrame:
    """(base_id, table_name, _k0, _k1, ...): the field that each column is read from, for every source table.

    A registry override comes first, and gives no field if it is null or names
    none of the table's columns.  Then comes the first field that fits the
    column's pattern, or else the first of its candidates that the table has.
    """
    names = (rows.select("base_id", "table_name", F.explode(F.map_keys("_m")).alias("_k")).groupBy("base_id", "table_name")
             .agg(F.sort_array(F.collect_set(F.struct(_name_key(F.col("_k")).alias("name"), F.col("_k").alias("field")))).alias("_fields")))
    overrides = rows.filter(F.col("_ov").isNotNull()).groupBy("base_id").agg(F.any_value("_ov").alias("_ov"))
    tables = names.join(F.broadcast(overrides), "base_id", "left")

    def chosen(t: Target) -> Column:
        if t.pattern:
            usual = F.get(F.filter("_fields", lambda f: f["name"].rlike(t.pattern)), 0)["field"]
        else:
            has = F.transform("_fields", lambda f: f["field"])
            usual = F.get(F.filter(F.array(*map(F.lit, t.sources)), lambda c: F.array_contains(has, c)), 0)
        forced = F.get(F.filter("_fields", lambda f: sanitize_name(f["field"]) == F.try_element_at("_ov", F.lit(t.name))), 0)["field"]
        return F.when(F.map_contains_key("_ov", t.name), forced).otherwise(usual)
    return tables.select("base_id", "table_name", *[chosen(t).alias(f"_k{i}") for i, t in enumerate(entity.targets)])


def harmonize(entity: Entity, sources: DataFrame, records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Stack every enabled source's current records under the entity contract.

    Every branch starts with state (from the registry), base key, base id,
    record id, creation and sync time.  Each contract column is read from the
    field that :func:`resolved_fields` gives for the record's table, whose
    value's type, text and number are derived once and then read as the
    column's type.  No sources gives an empty table with the full schema.
    """
    rows = entity_sources(entity, sources, records, current)
    # a field that is null throughout a table is none of its fields
    rows = rows.withColumn("_m", F.expr("map_filter(_m, (k, v) -> schema_of_variant(v) <> 'VOID')"))
    base = ["_reg_state", "_reg_prefix", "base_id", "airtable_record_id", "airtable_created_time", "synced_at", "table_name", "_m"]
    chosen = [f"_k{i}" for i in range(len(entity.targets))]
    rows = rows.select(*base).join(F.broadcast(resolved_fields(entity, rows)), ["base_id", "table_name"], "left")
    rows = rows.select(*base, *chosen, *[F.expr(f"try_element_at(_m, _k{i})").alias(f"_x{i}") for i in range(len(chosen))])
    parts = []
    for i in range(len(entity.targets)):
        x = f"_x{i}"
        parts += [F.col(x), F.schema_of_variant(x).alias(f"{x}_t"), F.col(x).cast("string").alias(f"{x}_s"),
                  F.try_variant_get(x, "$", "double").alias(f"{x}_d")]
    rows = rows.select(*base, *chosen, *parts)
    cols = [F.col("_reg_state").alias("state"), F.col("_reg_prefix").alias("base_key"), F.col("base_id"),
            F.col("airtable_record_id").alias("record_id"), F.col("airtable_created_time").alias("created_at"),
            F.col("synced_at")]
    for i, t in enumerate(entity.targets):
        value = (F.regexp_extract(_name_key(F.col(f"_k{i}")), t.pattern, 1).cast("long") if t.kind == "captured"
                 else F.expr(_typed_read(t.kind, f"_x{i}")))
        cols.append(value.alias(t.name))
    return rows.select(*cols, "table_name", "_m")


def _finish(df: DataFrame, entity: Entity, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*COMMON_COLUMNS, *[t.name for t in entity.targets], *extra)


# Grader column pattern: the maximum score is the number in the name.
SCORE_KEY = r"^correct_answers_out_of_([0-9]+)$"

QUIZ = Entity(
    name="quiz_responses", base_type="quiz",
    targets=(
        Target("email", "email", ("Email",)),
        Target("email_raw", "text", ("Email",)),
        Target("full_name", "text", ("Full Name",)),
        Target("score", "long", pattern=SCORE_KEY),
        Target("score_max", "captured", pattern=SCORE_KEY),
        Target("role_id", "long", ("Role ID",)),
        Target("role_id_2", "long", ("Role ID 2",)),
        Target("shift_type", "text", ("Shift", "What type of poll shift do you want?")),
    ),
    computed=("passed",),
)

INCIDENTS = Entity(
    name="incident_reports", base_type="field_report", sanitized_table="incident_reports",
    targets=(
        Target("report_id", "long", ("Report ID",)),
        Target("volunteer_name", "text", ("Volunteer Name",)),
        Target("volunteer_first_name", "text", ("Volunteer First Name",)),
        Target("volunteer_last_name", "text", ("Volunteer Last Name",)),
        Target("volunteer_email", "email", ("Volunteer Email",)),
        Target("volunteer_email_raw", "text", ("Volunteer Email",)),
        Target("volunteer_phone", "phone", ("Volunteer's Phone Number",)),
        Target("source", "text", ("Source",)),
        Target("caller", "text", ("Caller",)),
        Target("category", "text", ("Voting Issue Category",)),
        Target("voting_method", "text", ("Voting Method",)),
        Target("polling_place_name", "first", ("Polling Place Name (from Polling Place)",)),
        Target("county", "first", ("County (from Polling Place)",)),
        Target("description", "text", ("Notes/Comments",)),
        Target("requires_escalation", "flag", ("Requires Escalation",)),
        Target("escalation_resolved", "flag", ("Escalation Resolved",)),
        Target("escalation_notes", "text", ("Escalation Notes",)),
    ),
)

POLLING_PLACES = Entity(
    name="polling_places", base_type="field_report", table_names=("Polling Places",),
    targets=(
        Target("name", "text", ("Polling Place",)),
        Target("pp_name", "text", ("PP Name",)),
        Target("address", "text", ("Address",)),
        Target("city", "text", ("City",)),
        Target("zip_code", "text", ("Zip",)),
        Target("county", "text", ("County",)),
        Target("notes", "text", ("Location Notes",)),
    ),
)

SHIFTED_VOLUNTEERS = Entity(
    name="shifted_volunteers", base_type="field_report", table_names=("Shifted Volunteers",),
    targets=(
        Target("email", "email", ("Email",)),
        Target("email_raw", "text", ("Email",)),
        Target("first_name", "text", ("First Name",)),
        Target("last_name", "text", ("Last Name",)),
        Target("full_name", "text", ("Full Name",)),
        Target("phone", "phone", ("Phone Number", "Phone")),
        Target("county", "text", ("County",)),
        Target("zip_code", "text", ("Zip", "Zip Code")),
        Target("unique_id", "long", ("Unique ID Column",)),
    ),
    computed=("in_ptv",),
)

CHECKLISTS = Entity(
    name="checklist_submissions", base_type="field_report",
    table_names=("Polling Place Checklist", "Checklist Submissions"),
    targets=(
        Target("volunteer_email", "email", ("Volunteer Email",)),
        Target("volunteer_name", "text", ("Volunteer Name",)),
        Target("volunteer_phone", "text", ("Volunteer Phone",)),
        Target("polling_place", "text", ("Polling Place",)),
        Target("county", "text", ("County",)),
        Target("checklist_name", "text", ("Polling Place Checklist",)),
    ),
)

ENTITIES = {e.name: e for e in (QUIZ, INCIDENTS, POLLING_PLACES, SHIFTED_VOLUNTEERS, CHECKLISTS)}


def quiz_responses(sources: DataFrame, records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Quiz responses of all enabled quiz bases with score, maximum and pass flag.

    The grader column is the table's first field whose name reads
    ``correct_answers_out_of_<n>``; ``n`` is the maximum.
    """
    scored = harmonize(QUIZ, sources, records, current).withColumn("passed", F.col("score") == F.col("score_max"))
    return scored.select(*COMMON_COLUMNS, "email", "email_raw", "full_name", "score", "score_max", "passed",
                         "role_id", "role_id_2", "shift_type")


def incident_reports(sources: DataFrame, records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Incident reports of enabled field-report bases; voter fields never appear."""
    return _finish(harmonize(INCIDENTS, sources, records, current), INCIDENTS)


def polling_places(sources: DataFrame, records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Polling-place reference records of enabled field-report bases."""
    return _finish(harmonize(POLLING_PLACES, sources, records, current), POLLING_PLACES)


def current_user_keys(users: DataFrame) -> DataFrame:
    """Distinct (state, normalized email) of the current platform accounts."""
    return (latest_snapshot(users, distinct=False).select("state", email_key("email").alias("email"))
            .filter(F.col("email").isNotNull()).distinct())


def flag_membership(df: DataFrame, keys: DataFrame, on=("state", "email"), name: str = "in_ptv") -> DataFrame:
    """Boolean for whether the row's key is among ``keys``; never adds rows."""
    marked = keys.select(*on).distinct().withColumn("_hit", F.lit(True))
    return df.join(marked, on=list(on), how="left").withColumn(
        name, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def shifted_volunteers(sources: DataFrame, records: DataFrame, users: DataFrame | None = None,
                       current_keys: DataFrame | None = None, current: DataFrame | None = None) -> DataFrame:
    """Form-side volunteer contacts, flagged when they are a current platform account.

    ``current_keys`` (state, email) may be passed when the caller already
    holds the current accounts, which saves another pass over the pulls.
    """
    rows = _finish(harmonize(SHIFTED_VOLUNTEERS, sources, records, current), SHIFTED_VOLUNTEERS)
    keys = current_keys if current_keys is not None else current_user_keys(users)
    out = flag_membership(rows, keys)
    return out.select(*COMMON_COLUMNS, *[t.name for t in SHIFTED_VOLUNTEERS.targets], "in_ptv")


def _first_present_sql(keys) -> str:
    return "coalesce(" + ", ".join(P.value_sql("_m", k) for k in keys) + ")"


# Display names of record-link fields that point at a base's volunteer table.
VOLUNTEER_LINKS = ("Volunteer", "Shifted Volunteers")
PLACE_LINKS = ("Polling Places",)


def linked_table(sources: DataFrame, records: DataFrame, table_name: str, base_type: str,
                 columns: dict[str, tuple[str, tuple[str, ...]]], current: DataFrame | None = None) -> DataFrame:
    """Current records of one table per base, as link targets keyed by record id."""
    target = Entity(name=f"_{table_name}", base_type=base_type, table_names=(table_name,),
                    targets=tuple(Target(n, kind, src) for n, (kind, src) in columns.items()))
    rows = harmonize(target, sources, records, current)
    return rows.select("base_id", F.col("record_id").alias("_link_id"), *columns)


def checklist_submissions(sources: DataFrame, records: DataFrame, catalog: DataFrame,
                          current: DataFrame | None = None) -> DataFrame:
    """Checklist submissions with person and place from direct fields or record links.

    Which way a table goes is decided once per table from its field catalog:
    with a ``Volunteer Email`` field the person is read directly, otherwise
    through the first id of its volunteer link; the same for the place.
    """
    rows = harmonize(CHECKLISTS, sources, records, current)
    shape = (catalog.groupBy("base_id", "table_name").agg(
        F.bool_or(F.col("field_name") == "Volunteer Email").alias("_direct_person"),
        F.bool_or(F.col("field_name") == "Polling Place").alias("_direct_place"),
        F.bool_or(F.col("field_name") == "County").alias("_direct_county")))
    rows = rows.join(F.broadcast(shape), on=["base_id", "table_name"], how="left")
    rows = (rows.withColumn("_vol_link", F.expr(P.first_sql(_first_present_sql(VOLUNTEER_LINKS))))
            .withColumn("_place_link", F.expr(P.first_sql(_first_present_sql(PLACE_LINKS)))))
    people = linked_table(sources, records, "Shifted Volunteers", "field_report", {
        "_sv_email": ("email", ("Email",)), "_sv_name": ("text", ("Full Name",)),
        "_sv_phone": ("text", ("Phone Number", "Phone"))}, current)
    places = linked_table(sources, records, "Polling Places", "field_report", {
        "_pp_place": ("text", ("Polling Place",)), "_pp_county": ("text", ("County",))}, current)
    rows = rows.join(people.withColumnRenamed("_link_id", "_vol_link"), on=["base_id", "_vol_link"], how="left")
    rows = rows.join(places.withColumnRenamed("_link_id", "_place_link"), on=["base_id", "_place_link"], how="left")
    person = F.coalesce(F.col("_direct_person"), F.lit(False))

    def pick(flag, direct, linked):
        return F.when(F.coalesce(F.col(flag), F.lit(False)), F.col(direct)).otherwise(F.col(linked))
    return rows.select(
        *COMMON_COLUMNS,
        F.when(person, F.col("volunteer_email")).otherwise(F.col("_sv_email")).alias("volunteer_email"),
        F.when(person, F.col("volunteer_name")).otherwise(F.col("_sv_name")).alias("volunteer_name"),
        F.when(person, F.col("volunteer_phone")).otherwise(F.col("_sv_phone")).alias("volunteer_phone"),
        pick("_direct_place", "polling_place", "_pp_place").alias("polling_place"),
        pick("_direct_county", "county", "_pp_county").alias("county"),
        "checklist_name",
    )


def resolve_record_links(records: DataFrame, table_name: str = "Polling Place Checklist",
                         target_table: str = "Shifted Volunteers") -> DataFrame:
    """Follow the first id of each record's volunteer link to its contact record.

    Links stay inside one base.  Empty, NULL or dangling links give NULL.
    """
    cur = current_records(records.filter(F.col("table_name").isin(table_name, target_table)))
    cur = cur.withColumn("_m", P.parse_payload("fields"))
    src = cur.filter(F.col("table_name") == table_name).select(
        "base_id", F.col("airtable_record_id").alias("record_id"),
        F.expr(P.first_sql(_first_present_sql(VOLUNTEER_LINKS))).alias("linked_id"))
    tgt = cur.filter(F.col("table_name") == target_table).select(
        "base_id", F.col("airtable_record_id").alias("linked_id"),
        F.expr(EMAIL_SQL.format(P.text_sql(P.value_sql("_m", "Email")))).alias("linked_email"))
    return src.join(tgt, on=["base_id", "linked_id"], how="left").select(
        "base_id", "record_id", "linked_id", "linked_email")


def record_field_values(records: DataFrame, field_name: str = "County") -> DataFrame:
    """One display-named field of every current record as text, by its exact key.

    Only scalar values give a row; arrays and objects are skipped.
    """
    cur = (current_records(records).withColumn("_m", P.parse_payload("fields"))
           .withColumn("_v", F.expr(P.value_sql("_m", field_name))))
    return cur.filter(F.expr(P.is_scalar_sql("_v"))).select(
        "base_id", "table_name", F.col("airtable_record_id").alias("record_id"), F.expr(P.text_sql("_v")).alias("value"))


def harmonize_entity(name: str, sources: DataFrame, records: DataFrame, catalog: DataFrame | None = None,
                     users: DataFrame | None = None, current: DataFrame | None = None) -> DataFrame:
    """Any declared entity by name, with its computed columns."""
    if name == "quiz_responses":
        return quiz_responses(sources, records, current)
    if name == "shifted_volunteers":
        return shifted_volunteers(sources, records, users, current=current)
    if name == "checklist_submissions":
        return checklist_submissions(sources, records, catalog, current)
    entity = ENTITIES[name]
    return _finish(harmonize(entity, sources, records, current), entity)


def shared_current_records(records: DataFrame) -> DataFrame:
    """Current records of every captured table, computed once and checkpointed.

    Jobs that stack several entities read these instead of rebuilding
    "current" per entity; the checkpoint lives in the session's shared
    checkpoint folder.
    """
    from rollcall.session import checkpoint_dir
    checkpoint_dir(records.sparkSession)
    return current_records(records).checkpoint(eager=True)


def _path(key: str) -> str:
    return "'$.\"" + key.replace("'", "''") + "\"'"


def _sql_text(key: str, f: str = "fields") -> str:
    p = _path(key)
    return (f"(case when json_type({f}, {p}) in ('ARRAY', 'OBJECT', 'NULL') then null "
            f"when json_type({f}, {p}) = 'DOUBLE' and floor(cast(json_extract({f}, {p}) as double)) = "
            f"cast(json_extract({f}, {p}) as double) then cast(cast(cast(json_extract({f}, {p}) as double) as bigint) as varchar) "
            f"else json_extract_string({f}, {p}) end)")


def _sql_coalesce(keys, f: str = "fields") -> str:
    return "coalesce(" + ", ".join(_sql_text(k, f) for k in keys) + ")" if len(keys) > 1 else _sql_text(keys[0], f)


def _sql_long(key: str, f: str = "fields") -> str:
    return f"cast(round(try_cast({_sql_text(key, f)} as double)) as bigint)"


def _sql_phone(expr: str) -> str:
    return f"nullif(right(regexp_replace({expr}, '[^0-9]', '', 'g'), 10), '')"


def _sql_email(expr: str) -> str:
    trim = r"'^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$'"
    return f"nullif(lower(regexp_replace({expr}, {trim}, '', 'g')), '')"


def _sql_first(key: str, f: str = "fields") -> str:
    p = _path(key)
    return f"(case when json_type({f}, {p}) = 'ARRAY' then json_extract_string({f}, {p} || '[0]') end)"


def _sql_flag(key: str, f: str = "fields") -> str:
    p = _path(key)
    return f"coalesce(json_type({f}, {p}) = 'BOOLEAN' and cast(json_extract({f}, {p}) as boolean), false)"


def _sql_current(where: str) -> str:
    return f"""
  select * from (
    select r.*, row_number() over (partition by r.base_id, r.table_name, r.airtable_record_id
                                   order by r.synced_at desc, r.fields desc) as rn
    from form_records r
    where r.as_of_date = (select max(as_of_date) from form_records x
                          where x.base_id = r.base_id and x.table_name = r.table_name)
      and ({where}))
  where rn = 1"""


def _sql_branch(base_type: str, where: str) -> str:
    return f"""
  select s.state as reg_state, s.bq_table_prefix as reg_prefix, c.*
  from ({_sql_current(where)}) c
  join form_sources s on s.base_id = c.base_id and s.enabled and s.base_type = '{base_type}'
  where not coalesce(list_contains(s.exclude_tables, c.table_name), false)"""


_SQL_COMMON = ("reg_state as state, reg_prefix as base_key, base_id, airtable_record_id as record_id, "
               "airtable_created_time as created_at, synced_at")

QUIZ_RESPONSES_SQL = f"""
with b as ({_sql_branch('quiz', 'true')}),
k as (select base_id, table_name, unnest(json_keys(fields)) as k from b),
g as (select base_id, table_name, arg_min(k, regexp_replace(lower(k), '[^a-z0-9]+', '_', 'g')) as sk,
             min(regexp_replace(lower(k), '[^a-z0-9]+', '_', 'g')) as nk
      from k where regexp_full_match(regexp_replace(lower(k), '[^a-z0-9]+', '_', 'g'), 'correct_answers_out_of_[0-9]+')
      group by 1, 2),
j as (select b.*, g.sk, cast(regexp_extract(g.nk, '([0-9]+)$', 1) as bigint) as score_max
      from b left join g on g.base_id = b.base_id and g.table_name = b.table_name),
s as (select *, cast(round(try_cast(json_extract_string(fields, '$."' || sk || '"') as double)) as bigint) as score from j)
select {_SQL_COMMON}, {_sql_email(_sql_text('Email'))} as email, {_sql_text('Email')} as email_raw,
  {_sql_text('Full Name')} as full_name, score, score_max, score = score_max as passed,
  {_sql_long('Role ID')} as role_id, {_sql_long('Role ID 2')} as role_id_2,
  {_sql_coalesce(('Shift', 'What type of poll shift do you want?'))} as shift_type
from s
"""

_NC_OVERRIDE = "json_extract_string(canonical_overrides, '$.incident_reports')"

INCIDENT_REPORTS_SQL = f"""
with b as (
  select s.state as reg_state, s.bq_table_prefix as reg_prefix, s.canonical_overrides, c.*
  from ({_sql_current("regexp_replace(lower(r.table_name), '[^a-z0-9]+', '_', 'g') = 'incident_reports'")}) c
  join form_sources s on s.base_id = c.base_id and s.enabled and s.base_type = 'field_report'
  where not coalesce(list_contains(s.exclude_tables, c.table_name), false))
select {_SQL_COMMON}, {_sql_long('Report ID')} as report_id,
  {_sql_text('Volunteer Name')} as volunteer_name, {_sql_text('Volunteer First Name')} as volunteer_first_name,
  {_sql_text('Volunteer Last Name')} as volunteer_last_name,
  {_sql_email(_sql_text('Volunteer Email'))} as volunteer_email, {_sql_text('Volunteer Email')} as volunteer_email_raw,
  {_sql_phone(_sql_text("Volunteer's Phone Number"))} as volunteer_phone, {_sql_text('Source')} as source,
  case when json_exists(canonical_overrides, '$.incident_reports.caller') then null else {_sql_text('Caller')} end as caller,
  {_sql_text('Voting Issue Category')} as category, {_sql_text('Voting Method')} as voting_method,
  {_sql_first('Polling Place Name (from Polling Place)')} as polling_place_name,
  {_sql_first('County (from Polling Place)')} as county,
  {_sql_text('Notes/Comments')} as description,
  {_sql_flag('Requires Escalation')} as requires_escalation, {_sql_flag('Escalation Resolved')} as escalation_resolved,
  {_sql_text('Escalation Notes')} as escalation_notes
from b
"""

POLLING_PLACES_SQL = f"""
with b as ({_sql_branch('field_report', "r.table_name = 'Polling Places'")})
select {_SQL_COMMON}, {_sql_text('Polling Place')} as name, {_sql_text('PP Name')} as pp_name,
  {_sql_text('Address')} as address, {_sql_text('City')} as city, {_sql_text('Zip')} as zip_code,
  {_sql_text('County')} as county, {_sql_text('Location Notes')} as notes
from b
"""

SHIFTED_VOLUNTEERS_SQL = f"""
with b as (
  select s.state as reg_state, s.bq_table_prefix as reg_prefix, s.canonical_overrides as ov, c.*
  from ({_sql_current("r.table_name = 'Shifted Volunteers'")}) c
  join form_sources s on s.base_id = c.base_id and s.enabled and s.base_type = 'field_report'
  where not coalesce(list_contains(s.exclude_tables, c.table_name), false)),
u as (select distinct state, {_sql_email('email')} as e from user_pulls p
      where as_of_date = (select max(as_of_date) from user_pulls x where x.state = p.state)),
v as (
  select b.*,
    case when json_exists(ov, '$.shifted_volunteers.email') then null
         else {_sql_email(_sql_text('Email'))} end as email_n,
    case when json_exists(ov, '$.shifted_volunteers.county') then null else {_sql_text('County')} end as county_n
  from b)
select {_SQL_COMMON}, email_n as email, {_sql_text('Email')} as email_raw,
  {_sql_text('First Name')} as first_name, {_sql_text('Last Name')} as last_name,
  {_sql_text('Full Name')} as full_name, {_sql_phone(_sql_coalesce(('Phone Number', 'Phone')))} as phone,
  county_n as county, {_sql_coalesce(('Zip', 'Zip Code'))} as zip_code,
  {_sql_long('Unique ID Column')} as unique_id,
  exists (select 1 from u where u.state = v.reg_state and u.e = v.email_n) as in_ptv
from v
"""

_LINK = f"coalesce({_sql_first('Volunteer')}, {_sql_first('Shifted Volunteers')})"

CHECKLIST_SUBMISSIONS_SQL = f"""
with b as ({_sql_branch('field_report', "r.table_name in ('Polling Place Checklist', 'Checklist Submissions')")}),
sv as (select base_id, airtable_record_id as id, {_sql_email(_sql_text('Email'))} as email,
              {_sql_text('Full Name')} as full_name, {_sql_coalesce(('Phone Number', 'Phone'))} as phone
       from ({_sql_branch('field_report', "r.table_name = 'Shifted Volunteers'")})),
pp as (select base_id, airtable_record_id as id, {_sql_text('Polling Place')} as place, {_sql_text('County')} as county
       from ({_sql_branch('field_report', "r.table_name = 'Polling Places'")})),
shape as (select base_id, table_name, bool_or(field_name = 'Volunteer Email') as dp,
                 bool_or(field_name = 'Polling Place') as dpl, bool_or(field_name = 'County') as dc
          from field_catalog group by 1, 2),
j as (select b.*, coalesce(shape.dp, false) as dp, coalesce(shape.dpl, false) as dpl, coalesce(shape.dc, false) as dc,
             {_LINK} as vl, {_sql_first('Polling Places')} as pl
      from b left join shape on shape.base_id = b.base_id and shape.table_name = b.table_name)
select j.reg_state as state, j.reg_prefix as base_key, j.base_id, j.airtable_record_id as record_id,
  j.airtable_created_time as created_at, j.synced_at,
  case when dp then {_sql_email(_sql_text('Volunteer Email'))} else sv.email end as volunteer_email,
  case when dp then {_sql_text('Volunteer Name')} else sv.full_name end as volunteer_name,
  case when dp then {_sql_text('Volunteer Phone')} else sv.phone end as volunteer_phone,
  case when dpl then {_sql_text('Polling Place')} else pp.place end as polling_place,
  case when dc then {_sql_text('County', 'j.fields')} else pp.county end as county,
  {_sql_text('Polling Place Checklist')} as checklist_name
from j left join sv on sv.base_id = j.base_id and sv.id = j.vl
       left join pp on pp.base_id = j.base_id and pp.id = j.pl
"""

RESOLVE_RECORD_LINKS_SQL = f"""
with c as ({_sql_current("r.table_name in ('Polling Place Checklist', 'Shifted Volunteers')")}),
src as (select base_id, airtable_record_id as record_id, {_LINK} as linked_id from c
        where table_name = 'Polling Place Checklist'),
tgt as (select base_id, airtable_record_id as id, {_sql_email(_sql_text('Email'))} as email from c
        where table_name = 'Shifted Volunteers')
select src.base_id, src.record_id, src.linked_id, tgt.email as linked_email
from src left join tgt on tgt.base_id = src.base_id and tgt.id = src.linked_id
"""

RECORD_FIELD_VALUES_SQL = f"""
select base_id, table_name, airtable_record_id as record_id, {_sql_text('County')} as value
from ({_sql_current('true')})
where json_type(fields, {_path('County')}) not in ('ARRAY', 'OBJECT', 'NULL')
"""


def quiz_score_coverage(responses: DataFrame) -> DataFrame:
    """Per quiz base: responses, the share with a score, and whether a maximum was found."""
    return responses.groupBy("state", "base_key", "base_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("score").isNotNull()).alias("scored"),
        F.avg(F.col("score").isNotNull().cast("double")).alias("share_scored"),
        F.bool_or(F.col("score_max").isNotNull()).alias("has_max"))
