"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents and the names of their input columns. Unless documented
otherwise:

- null text is treated as an empty string, and invalid UTF-8 as replacement characters;
- texts are never truncated;
- every input row produces one output row, including duplicates and rows with a null id;
- empty input produces an empty result;
- extra columns are ignored or passed through, and overwritten if named like an output column.

Nothing else in the library imports this package.
"""
