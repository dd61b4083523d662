"""Entry points: one job per report or load, each taking ``(spark, warehouse)``.

``warehouse`` is a folder holding the tables as ``<name>.parquet``:
``mock_sales`` (raw sale text as read from the CSV files), ``sales_messages``
(the sale stream as consumed), and the stored star (``dim_*``,
``fact_sales``).  Jobs never modify the tables they read; loads that write
do so into a new folder under the session's shared checkpoint folder and
report what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawstar.plans import batch as B
from pawstar.plans import checks as C
from pawstar.plans import companions as CP
from pawstar.plans import corrections as CO
from pawstar.plans import customers as CU
from pawstar.plans import marts as M
from pawstar.plans import quality as Q
from pawstar.plans import snapshots as SN
from pawstar.plans import strict as S
from pawstar.plans.raw import type_raw_sales
from pawstar.schema import CUSTOMER, DIMENSIONS, FACT_COLUMNS, PRODUCT, SELLER, STORE, SUPPLIER, ddl, dimension_ddl
from pawstar.functions.parsing import batch_date
from pawstar.session import materialize, scratch_path, spread
from pawstar.sources.stream import read_message_files
from pawstar.sources.tables import Warehouse
from pawstar.streaming import events as E
from pawstar.streaming import job as SJ
from pawstar.streaming import lag as L
from pawstar.streaming import upserts as U


def open_warehouse(spark: SparkSession, warehouse: str) -> Warehouse:
    """The warehouse folder as a read-only table source."""
    return Warehouse(spark, warehouse)


def read_star(spark: SparkSession, warehouse: str | Warehouse) -> dict[str, DataFrame]:
    """The five dimensions and the facts by table name; a missing table reads as empty."""
    wh = warehouse if isinstance(warehouse, Warehouse) else open_warehouse(spark, warehouse)
    star = {d.table: wh.read(d.table, dimension_ddl(d)) for d in DIMENSIONS}
    star["fact_sales"] = wh.read("fact_sales", ddl(FACT_COLUMNS))
    return star


def _mart(name: str):
    def job(spark: SparkSession, warehouse: str) -> DataFrame:
        return M.MARTS[name](read_star(spark, warehouse))

    job.__name__ = name
    job.__doc__ = M.MARTS[name].__doc__ or getattr(M, name).__doc__
    return job


products_top10 = _mart("products_top10")
revenue_by_category = _mart("revenue_by_category")
product_rating_stats = _mart("product_rating_stats")
customers_top10 = _mart("customers_top10")
customers_by_country = _mart("customers_by_country")
customer_avg_check = _mart("customer_avg_check")
time_monthly = _mart("time_monthly")
time_yearly = _mart("time_yearly")
time_revenue_comp = _mart("time_revenue_comp")
time_avg_order = _mart("time_avg_order")
stores_top5 = _mart("stores_top5")
stores_geo = _mart("stores_geo")
stores_avg_check = _mart("stores_avg_check")
suppliers_top5 = _mart("suppliers_top5")
suppliers_avg_price = _mart("suppliers_avg_price")
suppliers_by_country = _mart("suppliers_by_country")
products_best = _mart("products_best")
products_worst = _mart("products_worst")
products_most_reviewed = _mart("products_most_reviewed")
rating_sales_corr = _mart("rating_sales_corr")


def sellers_top10(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten sellers with the largest revenue, with their sale count."""
    star = read_star(spark, warehouse)
    return M.sellers_top10(star["fact_sales"], star["dim_seller"])


# ---------------------------------------------------------------- batch loads

def raw_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """The raw sale text table, spread for row-wise typing."""
    return spread(open_warehouse(spark, warehouse).read("mock_sales"))


def load_raw_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """The typed raw sales table: one row per raw line, line id as ``source_id``."""
    return type_raw_sales(raw_sales(spark, warehouse))


def _insert_job(spec):
    def job(spark: SparkSession, warehouse: str) -> DataFrame:
        wh = open_warehouse(spark, warehouse)
        raw = type_raw_sales(raw_sales(spark, warehouse))
        return B.new_members_for(raw, wh.read(spec.table, dimension_ddl(spec)), spec)

    job.__name__ = f"insert_new_{spec.name}s"
    job.__doc__ = f"Insert-only load of new {spec.name} members, numbered after the stored ids."
    return job


insert_new_customers = _insert_job(CUSTOMER)
insert_new_sellers = _insert_job(SELLER)
insert_new_products = _insert_job(PRODUCT)
insert_new_stores = _insert_job(STORE)
insert_new_suppliers = _insert_job(SUPPLIER)


def load_facts_batch(spark: SparkSession, warehouse: str) -> DataFrame:
    """Facts for every raw row against the stored star plus this run's new members."""
    wh = open_warehouse(spark, warehouse)
    return B.plan_batch(raw_sales(spark, warehouse), B.star_inputs(wh)).facts


def _scratch_warehouse(spark: SparkSession, label: str, base: str | None) -> Warehouse:
    parent = open_warehouse(spark, base) if base else None
    return Warehouse(spark, scratch_path(spark, label), base=parent)


def initial_star_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """First load of the raw rows into an empty star; row count per star table."""
    raw = raw_sales(spark, warehouse)
    target = _scratch_warehouse(spark, "initial-star", None)
    counts = B.load_star(raw, target, "initial")
    return B.counts_frame(spark, counts, "table_name", "row_count")


def batch_load_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """A whole batch run on top of the stored star; rows written per table."""
    raw = raw_sales(spark, warehouse)
    target = _scratch_warehouse(spark, "batch-run", warehouse)
    counts = B.run_batch(raw, target, "run-1")
    return B.counts_frame(spark, counts, "table_name", "rows_written")


def refresh_marts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recompute and write the twenty marts; rows written per mart."""
    target = _scratch_warehouse(spark, "marts", warehouse)
    counts = B.refresh_marts(target, "overwrite")
    return B.counts_frame(spark, counts, "mart_name", "row_count")


# ---------------------------------------------------------------- stream loads

def publish_sales_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every raw row as one JSON message of strings, numbered in source order."""
    return E.encode_events(raw_sales(spark, warehouse))


def _messages(spark: SparkSession, warehouse: str) -> DataFrame:
    return spread(open_warehouse(spark, warehouse).read("sales_messages"))


def decode_sales_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Payloads decoded into the 50 text fields; undecodable ones kept whole."""
    decoded = E.decode_events(_messages(spark, warehouse))
    return decoded.select("msg_offset", "corrupt_payload", *E.MESSAGE_FIELDS)


def clean_sales_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Accepted messages with the stream cleaning rules and defaults applied."""
    return E.accepted(E.classified_messages(_messages(spark, warehouse))).select(*E.cleaned_columns())


def event_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per message: OK or REJECTED, with the reason for a skip or rejection."""
    return E.prepare_messages(_messages(spark, warehouse)).select("msg_offset", "status", "reason")


def _stream_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Accepted, cleaned messages, written once so that the wide decoding
    projection runs a single time per job."""
    return U.accepted_events(_messages(spark, warehouse))


def _upsert_job(spec):
    def job(spark: SparkSession, warehouse: str) -> DataFrame:
        wh = open_warehouse(spark, warehouse)
        final, _ = U.upsert_dimension(_stream_events(spark, warehouse), wh.read(spec.table, dimension_ddl(spec)), spec)
        return final

    job.__name__ = f"upsert_{spec.name}s_stream"
    job.__doc__ = f"The {spec.name} dimension after last-arrival-wins upserts from all messages."
    return job


upsert_customers_stream = _upsert_job(CUSTOMER)
upsert_sellers_stream = _upsert_job(SELLER)
upsert_products_stream = _upsert_job(PRODUCT)
upsert_stores_stream = _upsert_job(STORE)
upsert_suppliers_stream = _upsert_job(SUPPLIER)


def load_facts_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """New facts from accepted, dated messages, ids from the upserted dimensions."""
    wh = open_warehouse(spark, warehouse)
    return U.apply_events(_stream_events(spark, warehouse), B.star_inputs(wh))["facts"]


def _run_stream(spark: SparkSession, warehouse: str, target: Warehouse, files_per_batch: int | None = None) -> None:
    """Apply the message table to ``target`` as a stream, to the end of the available messages."""
    source = read_message_files(spark, open_warehouse(spark, warehouse).path("sales_messages"), files_per_batch)
    query = SJ.run_stream(source, target, scratch_path(spark, "stream-checkpoint"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_star_load(spark: SparkSession, warehouse: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the continuous load over the message table as a stream, to the end
    of the available messages; row count per star table and rejects."""
    target = _scratch_warehouse(spark, "stream-star", warehouse)
    _run_stream(spark, warehouse, target, files_per_batch)
    return SJ.counts_frame(spark, SJ.star_counts(target))


def stream_lag_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per micro-batch, messages applied and rejected and how long they had waited."""
    log = open_warehouse(spark, warehouse).read("message_log")
    status = E.prepare_messages(_messages(spark, warehouse)).select("msg_offset", "received_at", "status")
    return L.lag_per_batch(status.join(log, "msg_offset"))


def mixed_star_load(spark: SparkSession, warehouse: str, since: str = "2023-01-01") -> DataFrame:
    """Load the raw sales before ``since``, the message stream and the other raw sales
    into one warehouse, then refresh the marts; rows, ids and revenue of every table."""
    raw = raw_sales(spark, warehouse)
    early = F.coalesce(batch_date("sale_date") < F.lit(since).cast("date"), F.lit(False))
    target = _scratch_warehouse(spark, "mixed-star", warehouse)
    B.load_star(raw.where(early), target, "early")
    _run_stream(spark, warehouse, target)
    B.load_star(raw.where(~early), target, "late")
    B.refresh_marts(target)
    return SN.table_sizes(target)


def mart_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Row count and revenue of every mart as it stood after each load."""
    wh = open_warehouse(spark, warehouse)
    target = _scratch_warehouse(spark, "mart-history", None)
    return SN.mart_history(wh.read("star_loads"), wh.read("fact_loads"), read_star(spark, wh), target)


# ---------------------------------------------------------------- customers
def customer_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every version of each customer's attributes, with the time it held."""
    messages = E.accepted(E.classified_messages(_messages(spark, warehouse)))
    events = messages.select("msg_offset", "received_at", *CUSTOMER.columns)
    stored = read_star(spark, warehouse)["dim_customer"]
    target = _scratch_warehouse(spark, "customer-history", None)
    target.write("customer_history", CU.customer_history(events, stored))
    return target.read("customer_history")


def merge_duplicate_customers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge customers whose e-mails differ only by case or white space, and move their sales."""
    star = read_star(spark, warehouse)
    report, facts = CU.merge_duplicates(star["dim_customer"], star["fact_sales"])
    report = materialize(report, "merged-customers")
    target = _scratch_warehouse(spark, "merged-star", None)
    target.write("dim_customer", report.select(*CUSTOMER.stored_columns))
    target.write("fact_sales", facts)
    return report


def customer_retention(spark: SparkSession, warehouse: str) -> DataFrame:
    """How many customers of each starting month buy again in later months."""
    return CU.customer_retention(read_star(spark, warehouse)["fact_sales"])


def customer_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every customer's scores for recency, frequency and spending, from 1 to 5."""
    return CU.customer_scores(read_star(spark, warehouse)["fact_sales"])


def products_bought_together(spark: SparkSession, warehouse: str) -> DataFrame:
    """For each product the five others that most of its customers also bought."""
    return CP.products_bought_together(read_star(spark, warehouse)["fact_sales"])


# ---------------------------------------------------------------- corrections
def resolve_unknown_products(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the raw sales, then merge products that exist twice because brand, color and size were missing."""
    target = _scratch_warehouse(spark, "resolved-star", warehouse)
    B.load_star(raw_sales(spark, warehouse), target, "batch")
    return CO.merge_vague_products(target, "merge")


# ---------------------------------------------------------------- strict profile
def strict_load_violations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Constraint violations a strict load of the raw rows would raise, per table, rule and column."""
    return S.strict_load_violations(type_raw_sales(raw_sales(spark, warehouse)))


def strict_fact_lookup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Strict facts: exact key lookups against the stored dimensions, no defaults."""
    star = read_star(spark, warehouse)
    return S.strict_facts(type_raw_sales(raw_sales(spark, warehouse), keep_text=True), star)


def star_constraint_violations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every row of the stored star that breaks a key, not-NULL, foreign-key or length constraint."""
    return S.star_constraint_violations(read_star(spark, warehouse))


def strict_star_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """All-or-nothing load of the raw rows into an empty star; what each statement loaded."""
    raw = type_raw_sales(raw_sales(spark, warehouse), keep_text=True)
    target = _scratch_warehouse(spark, "strict-star", None)
    rows = S.load_star_strict(raw, target)
    return spark.createDataFrame(rows, "table_name string, loaded boolean, row_count bigint")


# ---------------------------------------------------------------- data quality
def raw_quality_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per raw column: NULL, blank, padded, untypable and over-long value counts."""
    return Q.raw_quality_profile(raw_sales(spark, warehouse))


def raw_bad_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quarantine list: one row per raw value that cannot be typed."""
    return Q.raw_bad_values(raw_sales(spark, warehouse))


def natural_key_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Natural keys whose raw rows disagree on attributes."""
    return Q.natural_key_conflicts(type_raw_sales(raw_sales(spark, warehouse)))


def near_duplicate_emails(spark: SparkSession, warehouse: str) -> DataFrame:
    """E-mail keys split only by case or surrounding white space."""
    return Q.near_duplicate_emails(raw_sales(spark, warehouse))


def unmatched_raw_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Raw rows whose dimension lookups would fail against the stored members, by reason."""
    return Q.unmatched_raw_keys(type_raw_sales(raw_sales(spark, warehouse)), read_star(spark, warehouse))


def customer_change_preview(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored customer attributes an overwrite upsert from the raw rows would change."""
    star = read_star(spark, warehouse)
    return Q.customer_change_preview(type_raw_sales(raw_sales(spark, warehouse)), star["dim_customer"])


def file_load_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per raw file: rows, repeated lines, sale-date usability and range, missing customer keys."""
    return Q.file_load_summary(raw_sales(spark, warehouse))


def batch_stream_disagreements(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per record column, rows typed differently by the batch and the stream rules."""
    return Q.batch_stream_disagreements(raw_sales(spark, warehouse))


# ---------------------------------------------------------------- checks
def check_products_top10(spark: SparkSession, warehouse: str) -> DataFrame:
    """Top-ten-products mart against its recomputation over sales with a product."""
    star = read_star(spark, warehouse)
    return C.check_products_top10(star["fact_sales"], star["dim_product"])


def check_revenue_by_category(spark: SparkSession, warehouse: str) -> DataFrame:
    """Revenue-by-category mart against its recomputation over sales with a product."""
    star = read_star(spark, warehouse)
    return C.check_revenue_by_category(star["fact_sales"], star["dim_product"])


def check_product_ratings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored product rating and reviews against their per-product grouped values."""
    return C.check_product_ratings(read_star(spark, warehouse)["dim_product"])
