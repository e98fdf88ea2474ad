"""Streaming jobs that process the registry's feeds incrementally.

Each call processes all available data, writes its tables and checkpoint to the ``out`` folder, and
returns the cumulative result. The next call with the same folder resumes from that checkpoint.
Feed data can arrive arbitrarily late, so jobs set no watermark and never drop late rows.
"""
