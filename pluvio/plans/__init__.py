"""Jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with
their declared schemas, runs the operators as one lazy plan and returns
the result DataFrame.  Jobs that must persist something (stores,
quarantines, models, snapshots) write under a fresh run folder in the
session's shared checkpoint storage and return what they wrote.
"""
