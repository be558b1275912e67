"""encore: a PySpark engine that turns a music service's raw JSON event logs and song
catalog into a checked star schema, plus the listening analytics built on it.

Layers:

* ``encore.functions``  Column expressions (play filter, epoch to second, calendar parts).
* ``encore.operators``  generic DataFrame operators (gap-free keys, latest row per key,
  inactivity sessions, graph ranking, sketches).
* ``encore.sources``    JSON staging of raw deliveries with quarantine of bad input.
* ``encore.plans``      the listening model: star tables, analytics, quality checks, loads.
* ``encore.streaming``  Structured Streaming jobs over arriving files and events.
"""

__version__ = "0.2.0"
