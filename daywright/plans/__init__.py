"""Built-in jobs that read a directory of input tables, grouped by domain.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
output also take a ``target`` directory, which defaults to a new one under the session's checkpoint
directory. If a job's result can be expressed in plain SQL, a reference query is stored next to it.

Business days follow the bank calendar, unless the session configures a published calendar (see
:mod:`daywright.sources.calendars`) or the job uses per-account schedules.
"""
