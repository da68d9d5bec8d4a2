"""Jobs: each takes a SparkSession and a folder of Parquet tables
(topic_messages, call_archive, radio_codes, progress_reports, signal_series,
signal_samples) and returns its result as a DataFrame. Jobs that stream or
write tables work in a fresh folder under the session's shared checkpoint
folder and return what they wrote, read back."""
