"""The planning sheet: melting the wide grid and parsing its cells.

Row 2 holds sparse column groups, row 3 the column names and data starts
at row 4; the first two cells of a row key it (state name, code).  A
header is one row per (day, tab), so headers are broadcast and every data
row is melted in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.states import replace_invisibles, resolve_state
from rollcall.functions.text import strip_ws
from rollcall.operators.snapshots import latest_snapshot

HEADER_GROUP_ROW = 2
HEADER_NAME_ROW = 3
FIRST_DATA_ROW = 4
KEY_CELLS = 2
EXPECTED_STATES = 51


def _nonblank(c: Column) -> Column:
    return F.coalesce(strip_ws(c), F.lit("")) != ""


def grid_headers(grid: DataFrame) -> DataFrame:
    """Per (day, tab): the labelled columns with their index, name and group."""
    rows = grid.filter(F.col("row_no").isin(HEADER_GROUP_ROW, HEADER_NAME_ROW))
    hdr = rows.groupBy("as_of_date", "tab").agg(
        F.max(F.when(F.col("row_no") == HEADER_GROUP_ROW, F.col("cells"))).alias("_g"),
        F.max(F.when(F.col("row_no") == HEADER_NAME_ROW, F.col("cells"))).alias("_n"))
    idx = F.sequence(F.lit(0), F.greatest(F.size("_n") - 1, F.lit(0)))

    def group_at(i):
        seen = F.filter(F.transform(F.sequence(F.lit(0), i), lambda j: strip_ws(F.get(F.col("_g"), j))),
                        lambda x: x != "")
        return F.try_element_at(seen, F.lit(-1))
    cols = F.transform(idx, lambda i: F.struct(i.cast("long").alias("col_index"),
                                               strip_ws(F.get(F.col("_n"), i)).alias("col_name"),
                                               group_at(i).alias("col_group")))
    labelled = F.filter(cols, lambda c: (c["col_index"] >= KEY_CELLS) & (F.coalesce(c["col_name"], F.lit("")) != ""))
    return hdr.select("as_of_date", "tab", F.when(F.col("_n").isNotNull(), labelled).alias("columns"))


def data_rows(grid: DataFrame) -> DataFrame:
    """Rows from row 4 down whose first or second cell is non-blank; copies collapse."""
    rows = grid.filter(F.col("row_no") >= FIRST_DATA_ROW).select("as_of_date", "tab", "row_no", "cells").distinct()
    return rows.filter(_nonblank(F.get(F.col("cells"), 0)) | _nonblank(F.get(F.col("cells"), 1)))


def melt_tracker_grid(grid: DataFrame) -> DataFrame:
    """Wide sheet to one row per data row and labelled column, per tab and day.

    Ragged rows read as NULL cells, unlabelled columns and keyless rows are
    skipped.  Group labels carry forward from the last labelled group cell.
    """
    hdr = grid_headers(grid)
    rows = data_rows(grid).join(F.broadcast(hdr), on=["as_of_date", "tab"])
    melted = rows.select("as_of_date", "tab", "row_no", "cells", F.explode("columns").alias("c"))
    return melted.select(
        "as_of_date", F.col("tab").alias("phase"), F.col("row_no").alias("sheet_row"),
        F.nullif(F.get(F.col("cells"), 0), F.lit("")).alias("state_name_raw"),
        F.nullif(F.get(F.col("cells"), 1), F.lit("")).alias("state_abbrev_raw"),
        F.col("c.col_index").alias("col_index"), F.col("c.col_group").alias("col_group"),
        F.col("c.col_name").alias("col_name"),
        F.nullif(F.get(F.col("cells"), F.col("c.col_index").cast("int")), F.lit("")).alias("cell_value"))


def check_melt(grid: DataFrame, melted: DataFrame) -> None:
    """Fail loudly when a tab lacks its header rows or a snapshot melts to nothing."""
    tabs = grid.select("as_of_date", "tab").distinct()
    labelled = grid_headers(grid).filter(F.size("columns") > 0)
    missing = tabs.join(labelled, ["as_of_date", "tab"], "left_anti").limit(5).collect()
    if missing:
        raise ValueError(f"tabs without a header row of column names: {missing}")
    empty = (tabs.join(melted.select("as_of_date", F.col("phase").alias("tab")).distinct(), ["as_of_date", "tab"], "left_anti")
             .limit(5).collect())
    if empty:
        raise ValueError(f"tabs that melted to no rows: {empty}")


def latest_melt(grid: DataFrame) -> DataFrame:
    """Melted cells of each tab's newest snapshot."""
    return melt_tracker_grid(latest_snapshot(grid, scope=("tab",), drop=(), distinct=False))


def resolve_states(grid: DataFrame) -> DataFrame:
    """Conform the sheet's free-text state keys to two-letter codes, per data row."""
    rows = grid.filter(F.col("row_no") >= FIRST_DATA_ROW).select("as_of_date", "tab", "row_no", "cells").distinct()
    return rows.select("as_of_date", "tab", "row_no",
                       resolve_state(F.get(F.col("cells"), 1), F.get(F.col("cells"), 0)).alias("state"))


def grid_fill_profile(grid: DataFrame, expected: int = EXPECTED_STATES) -> DataFrame:
    """Per phase and column of the newest snapshot: state rows, filled cells, off-count flag."""
    melted = latest_melt(grid)
    prof = melted.groupBy("phase", "col_name").agg(
        F.count(F.lit(1)).alias("states"),
        F.count_if(_nonblank(F.col("cell_value"))).alias("filled"))
    return prof.withColumn("off_expected", F.col("states") != expected)


# A leading verdict word followed by a separator or the end of the cell.
VERDICT = r"(?i)^\s*(YES|NO|N/A|NA|PARTIAL|UNCLEAR|TBD)\s*(?:-|\x{2013}|\x{2014}|:|\(|$)"
URL = r"https?://[^\s]+"
URL_TAIL = "[).,;\u201d\u2019]+$"


def parse_tracker_cells(grid: DataFrame) -> DataFrame:
    """Verdict, ordered links, first URL and note of every cell of each phase's newest snapshot.

    Cells are cleaned of invisible characters first.  Each line with a URL
    is a link (label: the line without URLs and trailing colons or dashes);
    the other non-blank lines, verdict line included, form the note.
    """
    melted = latest_melt(grid).withColumn("state", resolve_state(F.col("state_abbrev_raw"), F.col("state_name_raw")))
    text = replace_invisibles(F.col("cell_value"))
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    links = F.filter(F.transform(lines, lambda ln: F.struct(
        F.nullif(strip_ws(F.regexp_replace(F.regexp_replace(ln, URL, ""), r"[\s:\-\x{2013}\x{2014}]+$", "")),
                 F.lit("")).alias("link_label"),
        F.regexp_replace(F.regexp_substr(ln, F.lit(URL)), URL_TAIL, "").alias("url"))),
        lambda s: s["url"].isNotNull())
    note_lines = F.filter(F.transform(lines, lambda ln: strip_ws(ln)),
                          lambda ln: (ln != "") & ~ln.rlike(URL))
    out = melted.select(
        "as_of_date", "phase", "sheet_row", "col_index", "state", "state_name_raw", "col_group", "col_name",
        "cell_value",
        F.upper(F.nullif(F.regexp_extract(text, VERDICT, 1), F.lit(""))).alias("verdict"),
        links.alias("links"))
    return out.select("*", F.size("links").cast("long").alias("link_count"),
                      F.try_element_at("links", F.lit(1))["url"].alias("first_url"),
                      F.nullif(F.array_join(note_lines, " | "), F.lit("")).alias("note"))


def _sql_ws():
    return r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"


MELT_TRACKER_GRID_SQL = r"""
with g as (select distinct as_of_date, tab, row_no, cells from tracker_grid),
h as (select as_of_date, tab, max(case when row_no = 2 then cells end) as gr, max(case when row_no = 3 then cells end) as nm
      from g group by 1, 2),
cols as (select as_of_date, tab, gr, unnest(range(2, len(nm))) as i, nm from h where nm is not null),
lab as (select as_of_date, tab, i, trim(regexp_replace(nm[i + 1], '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) as col_name,
          list_filter(list_transform(range(0, i + 1), lambda j: regexp_replace(coalesce(gr[j + 1], ''), '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), lambda x: x <> '') as gs
        from cols),
lab2 as (select * exclude (gs), case when len(gs) > 0 then gs[len(gs)] end as col_group from lab where col_name <> ''),
d as (select * from g where row_no >= 4 and (
        regexp_replace(coalesce(cells[1], ''), '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> ''
     or regexp_replace(coalesce(cells[2], ''), '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> ''))
select d.as_of_date, d.tab as phase, d.row_no as sheet_row, nullif(d.cells[1], '') as state_name_raw,
  nullif(d.cells[2], '') as state_abbrev_raw, cast(lab2.i as bigint) as col_index, lab2.col_group, lab2.col_name,
  nullif(d.cells[lab2.i + 1], '') as cell_value
from d join lab2 on lab2.as_of_date = d.as_of_date and lab2.tab = d.tab
"""

GRID_FILL_PROFILE_SQL = "with m as (" + MELT_TRACKER_GRID_SQL + r"""),
l as (select * from m where as_of_date = (select max(as_of_date) from tracker_grid t where t.tab = m.phase))
select phase, col_name, count(*) as states,
  count(*) filter (where regexp_replace(coalesce(cell_value, ''), '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '') as filled,
  count(*) <> 51 as off_expected
from l group by 1, 2
"""


def _resolve_states_sql() -> str:
    from rollcall.functions.states import ALIASES, STATES
    pairs = [(c, c) for c, _ in STATES] + [(n, c) for c, n in STATES] + list(ALIASES)
    values = ", ".join(f"('{k}', '{v}')" for k, v in pairs)
    clean = (r"trim(regexp_replace(regexp_replace(upper(translate({x}, chr(160) || chr(8239) || chr(8203) || chr(65279), '    ')), "
             r"'[.,]', '', 'g'), '[\s\x{{0B}}\p{{Z}}\x{{85}}\x{{1C}}-\x{{1F}}]+', ' ', 'g'))")
    return f"""
with lk(k, code) as (values {values}),
g as (select distinct as_of_date, tab, row_no, cells from tracker_grid where row_no >= 4)
select as_of_date, tab, row_no,
  coalesce((select code from lk where k = {clean.format(x='g.cells[2]')}),
           (select code from lk where k = {clean.format(x='g.cells[1]')})) as state
from g
"""


RESOLVE_STATES_SQL = _resolve_states_sql()
