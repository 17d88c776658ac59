"""DataFrame-to-DataFrame operators, independent of paths and table names.

Operators count every input row unless documented as counting each key once. If a source may
deliver duplicate rows, pass it through ``counting.deduplicate_by_key`` first.

Most operators are lazy. Those that reuse an expensive intermediate result materialize it eagerly
in the shared directory; see ``plans.workspace``.
"""
