"""keyfall: Spark jobs for typing-game event telemetry.

The browser game sends every event of a game as one JSON-lines request; the
ingest side lands one gzip file per request in a raw zone.  The jobs here
validate those lines, quarantine bad ones, build the curated ``sessions`` and
``attempts`` tables and a multilingual word catalog, and compute leaderboards,
word statistics, typing metrics and data-quality reports.

Layout:

* ``functions``  -- column expressions (JSON typing, ISO time, text matching)
* ``sources``    -- readers for the tables, the raw zone and quarantine files
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``sinks``      -- partitioned, idempotent writers
* ``plans``      -- jobs composed from operators, one function per job
* ``streaming``  -- Structured Streaming versions of the load
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
