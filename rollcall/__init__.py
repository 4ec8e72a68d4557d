"""rollcall: snapshot, identity and schema-harmonization jobs on Spark.

The library turns daily snapshots of operational extracts (account pulls,
shift signups, form-database captures, kanban boards, stored web pages and
a planning sheet) into current-state tables, all-time history, a unified
roster and activity feed, guarded upserts, exports and data-quality reports.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and distributes the work.
"""

from rollcall.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
