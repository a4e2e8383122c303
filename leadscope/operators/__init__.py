"""DataFrame -> DataFrame steps of the pipeline, composed with ``df.transform``."""
