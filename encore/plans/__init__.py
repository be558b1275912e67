"""The listening model and its jobs.

* ``star``: the play view, the four dimensions and the songplays fact.
* ``staging``: raw deliveries into typed staging tables with quarantine; the refresh job.
* ``compaction``: many small catalog files packed into few large ones.
* ``loads``: the load modes on the users table, the sorted fact write, caller SQL.
* ``quality`` / ``checks``: constraint checks and the check suite over the star.
* ``listening``, ``catalog``, ``estimates``: analytics over the log and the catalog.
* ``graphs``, ``models``: artist PageRank, churn scoring, the hourly play forecast.
* ``recommendations``: songs that fit a listener and are new to them.

``sql/`` holds reference SQL (DuckDB dialect) stating what several jobs return; the tests
compare the jobs with it.
"""
