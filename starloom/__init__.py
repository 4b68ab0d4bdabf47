"""starloom: a star-schema warehouse built from Spark DataFrame operators.

Messy CSV extracts land as text, are cleaned and typed, deduplicated, loaded
into Type 1 and Type 2 dimensions and a fact with surrogate keys, checked,
summarised into a reporting mart and exported, all as Spark jobs.
"""

__version__ = "0.1.0"
