"""skyledger: incremental star-schema loading of weather observations on Spark.

Hourly weather observations arrive as JSON messages on a topic. skyledger
validates and lands them in a raw table, sets bad messages aside with a reason,
grows nine dimensions with stable surrogate keys and appends one fact row per
observation. The same DataFrame code serves backfills, repeated batches and
Structured Streaming micro-batches.

Sub-packages:

* ``functions``  -- column expressions: strict JSON reading, typed leaves,
  calendar attributes, hashing and rounding.
* ``operators``  -- DataFrame -> DataFrame steps: validation, raw ids, stamps,
  projections, dimensions and facts.
* ``sources``    -- the topic, the raw history, the fetcher's HTTP answers,
  snapshots, publishing and the JDBC sink.
* ``plans``      -- whole jobs: the warehouse, the star-schema loads and reports.
* ``streaming``  -- the same loads driven by Structured Streaming.
"""
