"""Jobs: each takes ``(spark, source_dir)``, composes the operators over the
snapshot in ``source_dir`` and returns the result as a DataFrame. Jobs whose
stage has an output write it (replacing the previous one) below the session's
shared folder and return what they wrote.
"""
