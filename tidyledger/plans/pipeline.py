"""Loads that write: the validated load, the plain sequential load, and loads on top of stored tables.

Every set of new rows is frozen before it is appended: new rows are computed from the table
they are appended to, so without freezing, re-reading them after the append would find nothing.
Stored rows and their keys are never changed; a rerun of the same lines adds only what is missing,
which is also how a load that stopped between appends is completed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.text import DEFAULT_COLLATION
from tidyledger.operators.relational import bounded_broadcast, known_if_empty, union_roles
from tidyledger.plans import loaders
from tidyledger.plans.schema import LOAD_ORDER, REPORT_ORDER, STAFF_ROLES
from tidyledger.plans.validation import violation_counts
from tidyledger.session import at_once, freeze
from tidyledger.sources.tables import Warehouse


@dataclass
class LoadReport:
    new_rows: dict[str, int]
    violations: dict[str, int]
    written: bool

    def rows(self) -> list[tuple[str, int, int, bool]]:
        return [(t, self.new_rows[t], self.violations[t], self.written) for t in REPORT_ORDER]


def validated_load(wh: Warehouse, lines: DataFrame, collation: str | None = DEFAULT_COLLATION) -> LoadReport:
    """Compute all seven new-row sets against the stored tables, validate them all, and append
    them parents first only when no table has a violation. Otherwise nothing is written."""
    stored = {name: known_if_empty(df) for name, df in wh.tables().items()}
    new, after = loaders.plain_load(lines, stored, collation)
    found = at_once(lambda t=t: violation_counts(t, new[t.name], stored[t.name], after) for t in LOAD_ORDER)
    stats = dict(zip((t.name for t in LOAD_ORDER), found, strict=True))
    counts = {name: n for name, (n, _) in stats.items()}
    bad = {name: b for name, (_, b) in stats.items()}
    written = all(v == 0 for v in bad.values())
    if written:
        for t in LOAD_ORDER:
            wh.append(t.name, new[t.name])
    return LoadReport(counts, bad, written)


def _new_rows(table: str, lines: DataFrame, tables: dict[str, DataFrame], collation: str | None,
              spellings: DataFrame, names: DataFrame | None) -> DataFrame:
    if table == "staff":
        return loaders.new_staff(spellings, tables["staff"], collation)
    if table == "services":
        return loaders.load_services(lines, tables["services"])
    if table == "patients":
        return loaders.load_patients(lines, tables["patients"])
    if table == "receipts":
        return loaders.load_receipts(lines, names, tables["receipts"])
    if table == "visits":
        return loaders.load_visits(lines, names, tables["visits"])
    if table == "diagnoses":
        return loaders.load_diagnoses(lines, tables["visits"], tables["diagnoses"])
    return loaders.load_service_details(lines, tables["visits"], tables["service_details"])


def plain_load_into(wh: Warehouse, lines: DataFrame, collation: str | None = DEFAULT_COLLATION,
                    stop_after: int | None = None) -> dict[str, int]:
    """The plain load with writes: the loaders run in load order, each appending its new rows
    before the next reads the tables. ``stop_after=k`` stops after the first k appends, as a
    load interrupted between tables would. Returns rows appended per table.

    Each append is one job that computes the new rows from the table as listed when the job was
    planned, so it never sees its own output, and a retried task recomputes the same rows.
    Surrogate keys are numbered from frozen rows, so retries keep them too. Rows added are the
    table's row count after the append minus before (Parquet counts come from file metadata).
    """
    added: dict[str, int] = {}
    spellings, names = freeze(union_roles(lines, STAFF_ROLES, "spelling")), None
    for i, spec in enumerate(LOAD_ORDER):
        if stop_after is not None and i >= stop_after:
            break
        tables = wh.tables()
        if spec.name == "receipts":
            names = bounded_broadcast(freeze(loaders.spelling_keys(spellings, tables["staff"], collation)))
        before = tables[spec.name].count()
        if not before:
            tables[spec.name] = tables[spec.name].filter(F.lit(False))
        wh.append(spec.name, _new_rows(spec.name, lines, tables, collation, spellings, names))
        added[spec.name] = wh.read(spec.name).count() - before
    return added
