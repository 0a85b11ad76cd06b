"""MLlib models of the catalogue: visibility classifiers and size clustering."""
