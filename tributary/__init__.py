"""tributary: multi-source ingestion and analytics as Spark DataFrame jobs.

Landed market JSON, CSV files and RSS/Atom feeds are keyed, gated against
what is already stored, normalised into one unified record table and merged
into versioned Parquet stores.  Run ledgers, drift logs and checkpoints are
ordinary tables queried with the same DataFrame API.

Sub-packages:

* ``functions``  -- column-level helpers (text, dates, JSON, ordering).
* ``sources``    -- scans of landed CSV, JSON and XML payloads.
* ``operators``  -- DataFrame -> DataFrame operators (normalise, merge,
  drift, record queries, run analytics).
* ``plans``      -- named jobs that read a folder of tables and compose
  operators; one per supported query.
* ``streaming``  -- the Structured Streaming load path.
"""

__all__ = ["session"]
