"""The named retail jobs. Each module groups jobs over one subject; every job
is a function of a ``Tables`` bundle returning a DataFrame, and
``shelfwise.jobs`` exposes them as functions of (spark, source_dir)."""
