"""Batch jobs that persist their results.

A job takes ``(spark, source, target)``, publishes its changes to the warehouse at ``target`` and
returns a DataFrame describing the stored result. Passing the same warehouse as source and target
updates it in place. Without a target the job is a dry run, whose output is discarded when the
Spark application exits. Interrupted jobs can be safely rerun.
"""
