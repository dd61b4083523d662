"""Stored sums of the facts, to which each refresh of the marts adds those of new loads.

``fact_sums`` holds a row per member and month, and the log knows the last commit whose
facts are in it.  A refresh reads only the facts of later loads.  Sums start anew once a
load has replaced the facts.  Facts that lie below the warehouse's own loads may be
changed by others, so they are summed every time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from pawstar.plans.marts import FactSummary
from pawstar.schema import FACT_COLUMNS, ddl
from pawstar.sources.commits import ConcurrentLoad, Part
from pawstar.sources.tables import FACT_SUMS, SUMMED_UPTO, Warehouse


def unsummed(now: Warehouse) -> tuple[list[Part], list[Part]]:
    """The stored sums that still hold, if any, and the fact loads that they lack."""
    loads, sums = now.parts("fact_sales"), now.parts(FACT_SUMS)
    upto = sums[-1].largest if sums else None
    if upto is None or (loads and loads[0].replaces and loads[0].number > upto):
        return [], loads
    return sums, [p for p in loads if p.number > upto]


def summed_facts(now: Warehouse) -> FactSummary:
    """All facts of ``now`` (see ``Warehouse.as_committed``), summed for the marts."""
    sums, new = unsummed(now)
    if new:
        total = FactSummary.sums(now.read_parts("fact_sales", new))
        if sums:
            total = FactSummary.added(total.unionByName(now.read_parts(FACT_SUMS, sums).drop(SUMMED_UPTO)))
        try:
            with now.load(f"sums-{uuid.uuid4().hex}", alone=[FACT_SUMS]) as load:
                load.replace(FACT_SUMS, total.withColumn(SUMMED_UPTO, F.lit(new[-1].number).cast("bigint")))
        except ConcurrentLoad:
            pass  # another refresh has stored its sums; these serve this one only
        sums = load.parts
    below = now.below("fact_sales", ddl(FACT_COLUMNS), now.parts("fact_sales"))
    if not sums:
        return FactSummary.of(now.read("fact_sales", ddl(FACT_COLUMNS)) if below is None else below)
    own = now.read_parts(FACT_SUMS, sums).drop(SUMMED_UPTO)
    return FactSummary(own) if below is None else FactSummary(FactSummary.added(own.unionByName(FactSummary.of(below).frame)))
