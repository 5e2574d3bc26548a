"""Table readers and raw response parsers.

Parsers never raise on malformed input. They return one row per capture with a ``reject_reason`` column, which is
null for valid captures. ``pollbook.sinks.quarantine`` separates valid rows from rejected ones.
"""
