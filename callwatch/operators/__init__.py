"""DataFrame -> DataFrame operators over calls, messages, progress records
and sampled series."""
