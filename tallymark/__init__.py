"""Word counts and reproducible sampling estimates for large tables, on Apache Spark."""

from tallymark.functions.geometry import within_radius
from tallymark.operators.counting import tokenize, word_count
from tallymark.operators.estimates import hit_ratio
from tallymark.operators.sampling import uniform_draws
from tallymark.sources.listings import read_counts, write_counts
from tallymark.sources.stored_table import read_stored
from tallymark.sources.text_files import read_lines

__all__ = [
    "hit_ratio",
    "read_counts",
    "read_lines",
    "read_stored",
    "tokenize",
    "uniform_draws",
    "within_radius",
    "word_count",
    "write_counts",
]
