"""Entry points for every job and report. Each takes ``(spark, folder)``, where the folder is a ``Dataset``.

Use these to run a job or report against a snapshot. Jobs write only to scratch space, and each
function returns the output read back from there.
"""
