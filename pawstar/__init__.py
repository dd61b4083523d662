"""pawstar: a Spark-native sales warehouse for a pet-supply retailer.

Raw sale records (CSV files or a JSON message stream) are typed, loaded into a
star schema of five dimensions and one fact table, and summarised into twenty
reporting marts.  Three load profiles are offered:

* ``batch``  - insert-only dimension loads and a fact load per run,
* ``stream`` - last-arrival-wins upserts applied per micro-batch,
* ``strict`` - an all-or-nothing load that reports constraint violations.

Everything runs as DataFrame / Structured Streaming jobs; see ``pawstar.jobs``
for one entry point per report or load.
"""

__all__ = ["schema", "jobs"]
