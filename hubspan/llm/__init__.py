"""Text preparation for language-model training, as Spark jobs over document tables.

One module per operation; ``reports`` holds the ready-to-run functions over a
table folder. Nothing else in the library imports this package.
"""
