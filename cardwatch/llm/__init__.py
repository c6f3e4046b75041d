"""Building text corpora for language-model training, as Spark jobs.

Each module holds one operator; ``queries`` applies them to a folder of
landed tables and returns the results.
"""
