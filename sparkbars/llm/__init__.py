"""Text corpus preparation for language-model training: extraction, filtering, deduplication, search and tokenization.

Nothing else in the library depends on this package. Unless its docstring says otherwise, every operator here

- treats null text as an empty string, and processes each text in full, using memory proportional to the longest one;
- returns one output row per input row, so duplicate rows and null ids are preserved and empty input gives empty output;
- overwrites any input column with the same name as an output column, and never reads other extra columns.
"""
