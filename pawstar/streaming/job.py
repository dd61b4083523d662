"""The continuous star load: messages -> dimension upserts -> facts.

Each micro-batch reads the star as last committed, whether a batch load or a micro-batch
did it, and stores what its messages change as one load: members, facts, rejected
messages, statuses, and the offsets of the messages themselves (see ``offsets``).  So it
is applied whole or not at all, and no message is applied twice, whatever becomes of the
checkpoint.  If another load comes between, the micro-batch starts again from its result.

A dimension's current member is the version committed last.  Each version keeps the
sequence of the message it came from, and older messages don't replace it: micro-batches
may arrive in any order.  After ``compact_every`` loads, the current members are written
whole, and reads start from there.  No file is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawstar.schema import DIMENSIONS, FACT_COLUMNS, RECORD_COLUMNS, WRITTEN_BY, DimensionSpec, ddl, dimension_ddl
from pawstar.session import run_concurrently, scratch_scope
from pawstar.sources.commits import ConcurrentLoad, until_alone
from pawstar.sources.tables import APPLIED_MESSAGES, ID_COLUMNS, Warehouse
from pawstar.streaming.events import accepted, classified_messages
from pawstar.streaming.lag import lag_per_batch
from pawstar.streaming.offsets import OFFSETS_SCHEMA, ledger_rows, merged, unapplied, with_place
from pawstar.streaming.upserts import apply_events

REJECT_SCHEMA = "msg_offset bigint, topic string, topic_partition int, partition_offset bigint, received_at timestamp, payload string, reason string"
STATUS_SCHEMA = "msg_offset bigint, status string, reason string"


def current_members(wh: Warehouse, spec: DimensionSpec, events: DataFrame | None = None) -> DataFrame:
    """The members, or those that ``events`` name, with the sequence of the message that
    wrote them, if one did."""
    named = None if events is None else events.select(*spec.key).distinct()
    return wh.read(spec.table, f"{dimension_ddl(spec)}, {WRITTEN_BY} bigint", among=named)


def current_star(wh: Warehouse, events: DataFrame | None = None) -> dict[str, DataFrame]:
    star = {spec.table: current_members(wh, spec, events) for spec in DIMENSIONS}
    star["fact_sales"] = wh.read("fact_sales", ddl(FACT_COLUMNS))
    return star


def compact(wh: Warehouse) -> None:
    """Write the current members and the applied offsets whole.  If another load comes
    between, everything stays as it is until the next time."""
    now = wh.as_committed()
    try:
        with now.load(f"{uuid.uuid4().hex}-compact") as load:
            tasks = {spec.table: (lambda spec=spec: load.replace(spec.table, current_members(now, spec))) for spec in DIMENSIONS}
            tasks[APPLIED_MESSAGES] = lambda: load.replace(APPLIED_MESSAGES, merged(now.read(APPLIED_MESSAGES, OFFSETS_SCHEMA)))
            run_concurrently(tasks)
    except ConcurrentLoad:
        pass


def apply_micro_batch(wh: Warehouse, messages: DataFrame, batch_id: int, compact_every: int = 20) -> None:
    """Apply those of ``messages`` to the star in ``wh`` that it hasn't seen yet; the
    intermediate files live only while the batch runs."""
    with scratch_scope(wh.spark, f"batch-{batch_id}"):
        prepared = classified_messages(with_place(messages))
        until_alone(lambda: _apply(wh.as_committed(), prepared, batch_id))
        if compact_every and wh.stored_loads(APPLIED_MESSAGES) >= compact_every:
            compact(wh)


def _apply(wh: Warehouse, prepared: DataFrame, batch_id: int) -> None:
    fresh = unapplied(prepared, wh.read(APPLIED_MESSAGES, OFFSETS_SCHEMA))
    if fresh is None:
        return
    bases = run_concurrently({table: (lambda table=table: wh.largest_id(table)) for table in ID_COLUMNS})
    events = accepted(fresh).select("msg_offset", *RECORD_COLUMNS)
    out = apply_events(events, current_star(wh, events), bases)  # other members take no part
    timed = fresh.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "processed_at": F.current_timestamp()})
    rejected = fresh.where(F.col("status") == "REJECTED")
    tables = {
        "fact_sales": out["facts"].select(*FACT_COLUMNS),
        "rejects": rejected.select(*(F.col(f.split()[0]).cast(f.split()[1]).alias(f.split()[0]) for f in REJECT_SCHEMA.split(", "))),
        "stream_lag": lag_per_batch(timed),
        "stream_status": fresh.select("msg_offset", "status", "reason"),
        APPLIED_MESSAGES: ledger_rows(fresh),
    }
    with wh.load(f"messages-{uuid.uuid4().hex}") as load:
        writes = {name: (lambda name=name, df=df: load.append(name, df)) for name, df in tables.items()}
        for spec in DIMENSIONS:
            writes[spec.table] = lambda spec=spec: load.append(spec.table, out[f"changed_{spec.table}"], versions=True)
        run_concurrently(writes)


def run_stream(
    messages: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True, compact_every: int = 20
):
    """Start the star load on a streaming DataFrame of messages.

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running.  Returns the streaming query.
    """
    writer = (
        messages.writeStream.foreachBatch(lambda df, batch_id: apply_micro_batch(wh, df, batch_id, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def star_counts(wh: Warehouse) -> dict[str, int]:
    star = current_star(wh)
    tasks = {spec.table: star[spec.table].count for spec in DIMENSIONS}
    tasks["fact_sales"] = star["fact_sales"].count
    tasks["rejects"] = wh.read("rejects", REJECT_SCHEMA).count
    return run_concurrently(tasks)


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
