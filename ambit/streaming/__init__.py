"""Streaming jobs that incrementally update stored tables as files arrive.

Late data is never dropped, which rules out watermarks, and without them Spark's state store would grow
without bound. State is kept in sorted tables instead. Each micro-batch looks up the affected keys and
writes only the changed rows. The map data it needs is stored the same way.

Every job accepts a trigger `interval`, such as "1 minute", to run until stopped. Without one, it processes
the available files and returns. Restarting it with the same `out_dir` processes only the new files.
"""
