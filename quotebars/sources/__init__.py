"""Sources and sinks: topics, text files, the feed and tables.

Writers are append-only and never overwrite or delete a file, so an interrupted job cannot lose data.
"""
