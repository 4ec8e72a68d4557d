"""Kanban boards: flattening nested task documents, contacts, stages, profiles.

A card's stage is the section of its membership on the board that was
pulled; the same task can sit on several boards.  ``state`` and board names
come from the registry, never from the card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import EMAIL_IN_TEXT, PHONE_IN_TEXT, WS_CLASS, phone_key, strip_ws
from rollcall.operators.snapshots import latest_snapshot

PIPELINE_KIND = "volunteer_pipeline"


def board_membership(task: str = "task", board: str = "project_gid") -> Column:
    """The first membership of the task on the pulled board (NULL if none)."""
    return F.get(F.filter(F.col(f"{task}.memberships"),
                          lambda m: m["project"]["gid"] == F.col(board)), 0)


def stage_rank(stage: Column, order: Column) -> Column:
    """0-based position of the stage in the registry order, exact match, else NULL."""
    return F.nullif(F.array_position(order, stage), F.lit(0)) - 1


def flatten_board_tasks(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """One flat row per card, board and pull; rows of unregistered boards drop.

    Repeated rows stay repeated (a rerun is de-duplicated downstream).  Tags
    are sorted by code point and joined with ``", "``.
    """
    reg = boards.select("project_gid", F.col("state"), F.col("name").alias("project_name"),
                        F.col("stage_order").alias("_order"))
    rows = cards.filter(F.col("task").isNotNull()).join(F.broadcast(reg), on="project_gid")
    member = board_membership()
    tags = F.array_join(F.array_sort(F.transform(F.col("task.tags"), lambda t: t["name"])), ", ")
    return rows.select(
        "as_of_date", "project_gid", "state", "project_name",
        F.col("task.gid").alias("task_gid"), F.col("task.name").alias("task_name"),
        member["section"]["name"].alias("stage"), member["section"]["gid"].alias("stage_gid"),
        stage_rank(member["section"]["name"], F.col("_order")).cast("long").alias("stage_order"),
        F.coalesce(tags, F.lit("")).alias("source_tags"),
        F.col("task.completed").alias("completed"), F.col("task.completed_at").alias("completed_at"),
        F.col("task.created_at").alias("task_created_at"), F.col("task.modified_at").alias("task_modified_at"),
        F.col("task.num_subtasks").alias("num_subtasks"),
        F.col("task.assignee.name").alias("assignee_name"), F.col("task.assignee.email").alias("assignee_email"),
    )


def _field_value(name_col: str) -> Column:
    """Display value of the first custom field whose trimmed, case-blind name matches."""
    want = F.lower(strip_ws(F.col(name_col)))
    hit = F.get(F.filter(F.col("task.custom_fields"), lambda f: F.lower(strip_ws(f["name"])) == want), 0)
    return hit["display_value"]


def _nonblank(c: Column) -> Column:
    return F.when(F.coalesce(strip_ws(c), F.lit("")) != "", c)


def card_email(email_field: str = "_email_field", from_notes: str = "_email_notes") -> Column:
    """Contact email: named custom field first, then notes when allowed."""
    field = _nonblank(_field_value(email_field))
    notes = F.when(F.col(from_notes), F.regexp_substr(F.col("task.notes"), F.lit(EMAIL_IN_TEXT)))
    return F.nullif(F.lower(strip_ws(F.coalesce(field, notes))), F.lit(""))


def card_phone(phone_field: str = "_phone_field", from_notes: str = "_phone_notes") -> Column:
    """Contact phone: named custom field first, then notes past their email when allowed."""
    notes = F.regexp_substr(_without_first(F.col("task.notes"), EMAIL_IN_TEXT), F.lit(PHONE_IN_TEXT))
    return phone_key(F.coalesce(_nonblank(_field_value(phone_field)), F.when(F.col(from_notes), notes)))


def split_title(title: Column) -> tuple[Column, Column]:
    """First whitespace-delimited token of the trimmed title, and the trimmed rest."""
    t = strip_ws(title)
    first = F.regexp_extract(t, rf"^((?:(?!{WS_CLASS}).)*)", 1)
    rest = F.nullif(strip_ws(F.regexp_replace(t, rf"^((?:(?!{WS_CLASS}).)*)", "")), F.lit(""))
    return first, rest


def board_current_cards(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Current cards of enabled volunteer-pipeline boards, one per task.

    Each board contributes its own newest pull.  A task on two boards keeps
    the copy with the latest modification, then the smaller board id.
    """
    reg = (boards.filter(F.col("enabled") & (F.col("project_kind") == PIPELINE_KIND))
           .select("project_gid", "state", F.col("name").alias("board_name"),
                   F.col("email_field_name").alias("_email_field"), F.col("email_from_notes").alias("_email_notes")))
    rows = latest_snapshot(cards.join(F.broadcast(reg.select("project_gid")), on="project_gid", how="left_semi"),
                           scope=("project_gid",), drop=(), distinct=False)
    rows = rows.filter(F.col("task").isNotNull()).join(F.broadcast(reg), on="project_gid")
    first, rest = split_title(F.col("task.name"))
    flat = rows.select(
        "state", "project_gid", "board_name", F.col("task.gid").alias("task_gid"),
        F.col("task.name").alias("task_name"), first.alias("first_token"), rest.alias("rest"),
        board_membership()["section"]["name"].alias("stage"), card_email().alias("email"),
        "as_of_date", F.col("task.modified_at").alias("task_modified_at"))
    never = F.lit(9223372036854775807)
    order = F.struct(F.coalesce(-F.unix_micros("task_modified_at"), never).alias("_m"), "project_gid")
    cols = ["state", "project_gid", "board_name", "task_name", "first_token", "rest", "stage", "email",
            "as_of_date", "task_modified_at"]
    picked = flat.groupBy("task_gid").agg(F.min(F.struct(order.alias("_o"), *cols)).alias("_p"))
    return picked.select(
        F.col("_p.state").alias("state"), F.col("_p.project_gid").alias("project_gid"),
        F.col("_p.board_name").alias("board_name"), "task_gid", *[F.col(f"_p.{c}").alias(c) for c in cols[3:]])


def stage_transitions(cards: DataFrame) -> DataFrame:
    """Stage changes of each card on each board between its successive pulls.

    Reruns of a day keep the latest sync, then the latest modification.  The
    window is per card and board, so a partition holds one row per day the
    card was pulled: small and evenly spread.
    """
    rows = cards.filter(F.col("task").isNotNull()).select(
        "project_gid", F.col("task.gid").alias("task_gid"), "as_of_date", "synced_at",
        F.col("task.modified_at").alias("_mod"), board_membership()["section"]["name"].alias("stage"))
    daily = rows.groupBy("project_gid", "task_gid", "as_of_date").agg(
        F.max(F.struct("synced_at", "_mod", "stage")).alias("_p")).select(
        "project_gid", "task_gid", "as_of_date", F.col("_p.stage").alias("stage"))
    w = Window.partitionBy("project_gid", "task_gid").orderBy("as_of_date")
    seq = daily.select("*", F.lag("stage").over(w).alias("previous_stage"),
                       F.lag("as_of_date").over(w).alias("previous_as_of_date"))
    return seq.filter(F.col("previous_as_of_date").isNotNull() & ~F.col("stage").eqNullSafe(F.col("previous_stage")))


def board_quality_profile(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Per registered board: cards, email coverage, distinct emails and unranked stages."""
    reg = boards.select("project_gid", F.col("stage_order").alias("_order"))
    cur = latest_snapshot(cards, scope=("project_gid",), drop=(), distinct=False).filter(F.col("task").isNotNull())
    cur = cur.join(F.broadcast(reg), on="project_gid")
    text = F.concat_ws("\n", F.col("task.notes"),
                       F.array_join(F.transform(F.col("task.custom_fields"), lambda f: f["display_value"]), "\n"))
    rows = cur.select("project_gid", F.col("task.gid").alias("task_gid"), "synced_at",
                      F.lower(F.regexp_substr(text, F.lit(EMAIL_IN_TEXT))).alias("_email"),
                      (~F.coalesce(F.array_contains("_order", board_membership()["section"]["name"]),
                                   F.lit(False))).alias("_unranked"))
    tasks = rows.groupBy("project_gid", "task_gid").agg(F.max(F.struct("synced_at", "_email", "_unranked")).alias("_t"))
    return tasks.groupBy("project_gid").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("_t._email").isNotNull()).alias("with_email"),
        F.count_distinct("_t._email").alias("distinct_emails"),
        F.count_if(F.col("_t._unranked")).alias("unranked"))


def _without_first(text: Column, pattern: str) -> Column:
    """``text`` without the first match of ``pattern``."""
    return F.regexp_replace(text, rf"(?s)\A(.*?)(?:{pattern})", "$1")


def extract_contacts(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Email and phone per card, where each came from, and the leftover notes.

    A named custom field wins; notes are searched when the registry allows.
    The first email is removed from the notes before the phone is searched,
    and both are removed from the residual whichever source won.
    """
    reg = boards.select("project_gid", F.col("email_field_name").alias("_ef"),
                        F.col("email_from_notes").alias("_en"), F.col("phone_field_name").alias("_pf"),
                        F.col("phone_from_notes").alias("_pn"))
    rows = cards.filter(F.col("task").isNotNull()).join(F.broadcast(reg), on="project_gid")
    notes = F.coalesce(F.col("task.notes"), F.lit(""))
    note_email = F.regexp_substr(notes, F.lit(EMAIL_IN_TEXT))
    without_email = _without_first(notes, EMAIL_IN_TEXT)
    rows = rows.withColumn("_ne", note_email).withColumn("_rest", without_email)
    note_phone = F.regexp_substr(F.col("_rest"), F.lit(PHONE_IN_TEXT))
    residual = _without_first(F.col("_rest"), PHONE_IN_TEXT)
    field_email = _nonblank(_field_value("_ef"))
    field_phone = _nonblank(_field_value("_pf"))
    email = F.when(field_email.isNotNull(), F.struct(field_email.alias("v"), F.lit("custom_field").alias("s"))) \
        .when(F.col("_en") & F.col("_ne").isNotNull(), F.struct(F.col("_ne").alias("v"), F.lit("notes").alias("s")))
    phone = F.when(field_phone.isNotNull(), F.struct(field_phone.alias("v"), F.lit("custom_field").alias("s"))) \
        .when(F.col("_pn") & note_phone.isNotNull(), F.struct(note_phone.alias("v"), F.lit("notes").alias("s")))
    digits = F.regexp_replace(phone["v"], "[^0-9]", "")
    clean_residual = F.nullif(strip_ws(F.regexp_replace(residual, r"\n\s*\n+", "\n")), F.lit(""))
    return rows.select(
        "as_of_date", "project_gid", F.col("task.gid").alias("task_gid"),
        F.nullif(F.lower(strip_ws(email["v"])), F.lit("")).alias("parsed_email"), email["s"].alias("email_source"),
        F.when(F.length(digits) > 0, F.substring(digits, -10, 10)).alias("parsed_phone"), phone["s"].alias("phone_source"),
        clean_residual.alias("notes_residual"),
        email["v"].isNotNull().alias("notes_had_email"),
    )


_BOARD_CUR = """
  select c.*, b.state as reg_state, b.name as reg_name, b.stage_order as reg_order,
         b.email_field_name, b.email_from_notes
  from board_cards c join board_sources b on b.project_gid = c.project_gid
  where c.as_of_date = (select max(as_of_date) from board_cards x where x.project_gid = c.project_gid)"""

_EMAIL_RE = r"'[\w.+-]+@[\w-]+\.[\w.-]*\w'"

FLATTEN_BOARD_TASKS_SQL = """
with j as (
  select c.*, b.state as reg_state, b.name as reg_name, b.stage_order as reg_order,
    list_filter(c.task.memberships, lambda m: m.project.gid = c.project_gid)[1] as mem
  from board_cards c join board_sources b on b.project_gid = c.project_gid
  where c.task is not null)
select as_of_date, project_gid, reg_state as state, reg_name as project_name, task.gid as task_gid,
  task.name as task_name, mem.section.name as stage, mem.section.gid as stage_gid,
  cast(nullif(list_position(reg_order, mem.section.name), 0) - 1 as bigint) as stage_order,
  coalesce(array_to_string(list_sort(list_transform(task.tags, lambda t: t.name)), ', '), '') as source_tags,
  task.completed as completed, task.completed_at as completed_at, task.created_at as task_created_at,
  task.modified_at as task_modified_at, task.num_subtasks as num_subtasks,
  task.assignee.name as assignee_name, task.assignee.email as assignee_email
from j
"""

STAGE_TRANSITIONS_SQL = """
with r as (
  select project_gid, task.gid as task_gid, as_of_date,
    list_filter(task.memberships, lambda m: m.project.gid = board_cards.project_gid)[1].section.name as stage,
    row_number() over (partition by project_gid, task.gid, as_of_date
                       order by synced_at desc, task.modified_at desc) as rn
  from board_cards where task is not null),
d as (select project_gid, task_gid, as_of_date, stage,
        lag(stage) over (partition by project_gid, task_gid order by as_of_date) as previous_stage,
        lag(as_of_date) over (partition by project_gid, task_gid order by as_of_date) as previous_as_of_date
      from r where rn = 1)
select * from d where previous_as_of_date is not null and stage is distinct from previous_stage
"""

# Unicode word class written out for the SQL check (its regex engine's \w is ASCII-only).
_W = r"[\p{L}\p{M}\p{Nd}\p{Pc}]"
_EMAIL_SQL_RE = "'[" + _W[1:-1] + ".+-]+@[" + _W[1:-1] + "-]+\\.[" + _W[1:-1] + ".-]*" + _W + "'"
_WS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"
_TRIM_SQL = f"'^{_WS}+|{_WS}+$'"

BOARD_CURRENT_CARDS_SQL = f"""
with reg as (select * from board_sources where enabled and project_kind = 'volunteer_pipeline'),
cur as (
  select c.*, reg.state, reg.name as board_name, reg.email_field_name as ef, reg.email_from_notes as en,
    list_filter(c.task.memberships, lambda m: m.project.gid = c.project_gid)[1].section.name as stage,
    list_filter(c.task.custom_fields, lambda f: lower(regexp_replace(f.name, {_TRIM_SQL}, '', 'g'))
                = lower(regexp_replace(reg.email_field_name, {_TRIM_SQL}, '', 'g')))[1].display_value as fv,
    regexp_replace(c.task.name, {_TRIM_SQL}, '', 'g') as t
  from board_cards c join reg on reg.project_gid = c.project_gid
  where c.as_of_date = (select max(as_of_date) from board_cards x where x.project_gid = c.project_gid)
    and c.task is not null),
e as (
  select *, nullif(lower(regexp_replace(coalesce(
      case when coalesce(regexp_replace(fv, {_TRIM_SQL}, '', 'g'), '') <> '' then fv end,
      case when en then nullif(regexp_extract(task.notes, {_EMAIL_SQL_RE}), '') end), {_TRIM_SQL}, '', 'g')), '') as email,
    row_number() over (partition by task.gid order by task.modified_at desc nulls last, project_gid) as rn
  from cur)
select state, project_gid, board_name, task.gid as task_gid, task.name as task_name,
  regexp_extract(t, '^([^\\s\\x{{0B}}\\p{{Z}}\\x{{85}}\\x{{1C}}-\\x{{1F}}]*)', 1) as first_token,
  nullif(regexp_replace(regexp_replace(t, '^[^\\s\\x{{0B}}\\p{{Z}}\\x{{85}}\\x{{1C}}-\\x{{1F}}]*', ''), {_TRIM_SQL}, '', 'g'), '') as rest,
  stage, email, as_of_date, task.modified_at as task_modified_at
from e where rn = 1
"""

BOARD_QUALITY_PROFILE_SQL = f"""
with cur as (
  select c.*, b.stage_order,
    list_filter(c.task.memberships, lambda m: m.project.gid = c.project_gid)[1].section.name as stage
  from board_cards c join board_sources b on b.project_gid = c.project_gid
  where c.as_of_date = (select max(as_of_date) from board_cards x where x.project_gid = c.project_gid and x.task is not null)
    and c.task is not null),
t as (
  select project_gid, task.gid as task_gid,
    lower(nullif(regexp_extract(concat_ws(chr(10), task.notes,
      array_to_string(list_transform(task.custom_fields, lambda f: f.display_value), chr(10))), {_EMAIL_SQL_RE}), '')) as em,
    not coalesce(list_contains(stage_order, stage), false) as unranked,
    row_number() over (partition by project_gid, task.gid order by synced_at desc) as rn
  from cur)
select project_gid, count(*) as cards, count(em) as with_email, count(distinct em) as distinct_emails,
       count(*) filter (where unranked) as unranked
from t where rn = 1 group by project_gid
"""
