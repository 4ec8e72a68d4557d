"""Layouts of kanban boards: sections, custom fields, owner and state, and how they change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import blank_to_null
from rollcall.operators.snapshots import dedupe_reruns

ITEMS = "array<struct<gid:string,name:string>>"


def board_structure_snapshot(documents: DataFrame, boards: DataFrame) -> DataFrame:
    """One row per board and pulled day: its sections in display order, its custom fields, owner and team.

    A day's reruns collapse to the newest.  ``section_names`` leaves out
    nameless sections, ``sections`` keeps them.  A board without an archived
    flag is not archived, and one without settings has no custom fields.
    State and workspace come from the registry, where the board is listed.
    """
    known = documents.filter(F.col("project").isNotNull() | F.col("sections").isNotNull())
    newest = dedupe_reruns(known, ["as_of_date", "project_gid"], ["synced_at"])
    settings = F.coalesce("project.custom_field_settings", F.array())
    fields = F.filter(F.transform(settings, lambda s: s["custom_field"]), lambda f: f.isNotNull())
    registry = boards.select("project_gid", "state", "workspace_gid", "stage_order")
    return newest.join(F.broadcast(registry), "project_gid", "left").select(
        "as_of_date", "project_gid", F.col("project.name").alias("project_name"), "state", "workspace_gid",
        F.col("project.team.name").alias("team_name"), F.col("project.owner.name").alias("owner_name"),
        F.coalesce("project.archived", F.lit(False)).alias("archived"), F.col("project.created_at").alias("project_created_at"),
        F.col("project.modified_at").alias("project_modified_at"), blank_to_null("project.notes").alias("project_notes"),
        F.filter(F.transform("sections", lambda s: s["name"]), lambda n: n.isNotNull() & (n != "")).alias("section_names"),
        F.coalesce("sections", F.array().cast(ITEMS)).alias("sections"), fields.alias("custom_fields"),
        F.size(fields).cast("long").alias("n_custom_fields"), "stage_order")


def _named(gids: Column, items: Column, change: str, before: bool = False) -> Column:
    """A change for each of ``gids``, with the item's name as the new value, or as the old one."""
    def one(gid: Column) -> Column:
        name = F.get(F.filter(items, lambda s: s["gid"] == gid), 0)["name"]
        none = F.lit(None).cast("string")
        return _change(change, gid, name if before else none, none if before else name)
    return F.transform(gids, one)


def _change(change: str, gid: Column, old: Column, new: Column) -> Column:
    return F.struct(F.lit(change).alias("change"), gid.cast("string").alias("item_gid"), old.alias("old_value"), new.alias("new_value"))


def _gids(items: str) -> Column:
    return F.array_distinct(F.transform(items, lambda s: s["gid"]))


def _item_changes(before: str, after: str, kind: str) -> Column:
    """Items added, removed and renamed between two lists, told apart by id."""
    kept = F.filter(after, lambda s: F.exists(before, lambda b: (b["gid"] == s["gid"]) & ~b["name"].eqNullSafe(s["name"])))
    renamed = F.transform(kept, lambda s: _change(f"{kind}_renamed", s["gid"], F.get(F.filter(before, lambda b: b["gid"] == s["gid"]), 0)["name"], s["name"]))
    return F.concat(_named(F.array_except(_gids(after), _gids(before)), F.col(after), f"{kind}_added"),
                    _named(F.array_except(_gids(before), _gids(after)), F.col(before), f"{kind}_removed", before=True), renamed)


def _moved(before: str, after: str) -> Column:
    """Ids of as few items as explain the new order; the others, the longest chain still in order, stayed."""
    places = F.filter(F.transform(after, lambda s: F.array_position(_gids(before), s["gid"])), lambda p: p > 0)

    def extended(chains: Column, place: Column) -> Column:
        fitting = F.filter(chains, lambda c: (F.size(c) == 0) | (F.element_at(c, -1) < place))
        longest = F.get(F.array_sort(fitting, lambda a, b: F.size(b) - F.size(a)), 0)
        return F.array_append(chains, F.array_append(longest, place))

    chains = F.aggregate(places, F.array(F.array().cast("array<bigint>")), extended)
    stayed = F.get(F.array_sort(chains, lambda a, b: F.size(b) - F.size(a)), 0)
    return F.transform(F.array_except(places, stayed), lambda p: F.get(_gids(before), (p - 1).cast("int")))


def board_structure_drift(snapshots: DataFrame) -> DataFrame:
    """Every change of a board's layout since its pull before, one row each.

    ``change`` is board_renamed, board_archived, board_reopened, or for
    sections and custom fields one of added, removed, renamed and (sections
    only) moved.  Items are told apart by id, so a new name is no new section.
    ``unranked`` marks sections added or renamed to a name that the registry's
    stage order lacks.
    """
    board = Window.partitionBy("project_gid").orderBy("as_of_date")
    now = ("project_name", "archived", "sections", "fields")
    rows = snapshots.withColumn("fields", F.transform("custom_fields", lambda f: F.struct(f["gid"].alias("gid"), f["name"].alias("name"))))
    pairs = rows.select("project_gid", "state", "as_of_date", "stage_order", F.lag("as_of_date").over(board).alias("previous_as_of_date"),
                        *now, *[F.lag(c).over(board).alias(f"old_{c}") for c in now]).filter(F.col("previous_as_of_date").isNotNull())
    gid, text = F.col("project_gid"), F.col("archived").cast("string")
    whole = F.array(
        F.when(~F.col("old_project_name").eqNullSafe(F.col("project_name")), _change("board_renamed", gid, F.col("old_project_name"), F.col("project_name"))),
        F.when(F.col("archived") & ~F.col("old_archived"), _change("board_archived", gid, F.lit("false"), text)),
        F.when(~F.col("archived") & F.col("old_archived"), _change("board_reopened", gid, F.lit("true"), text)))
    changes = F.concat(F.filter(whole, lambda c: c.isNotNull()), _item_changes("old_sections", "sections", "section"),
                       _named(_moved("old_sections", "sections"), F.col("sections"), "section_moved"), _item_changes("old_fields", "fields", "field"))
    known = F.coalesce(F.array_contains("stage_order", F.col("_c.new_value")), F.lit(False))
    return pairs.select("project_gid", "state", "as_of_date", "previous_as_of_date", "stage_order", F.explode(changes).alias("_c")).select(
        "project_gid", "state", "as_of_date", "previous_as_of_date", "_c.*",
        (F.col("_c.change").isin("section_added", "section_renamed") & ~known).alias("unranked"))
