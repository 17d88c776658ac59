"""Operators that prepare training data for language models.

The rest of the library does not depend on this package. Text operators take a DataFrame with an
integer id and a text column; vector operators take one with an integer id and an array column.
"""

from tallymark.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
