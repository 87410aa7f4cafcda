"""Text corpus preprocessing for language model training.

Operators named ``with_*`` add columns to the input DataFrame. Existing columns pass through unless
an output column of the same name overwrites them. Duplicate rows get duplicate results, empty input
gives empty output, and null text is treated as an empty string. Functions named ``fit_*`` train a
model of bounded size. :mod:`protkin.llm.queries` applies the operators to the tables in a data
directory.

The rest of the library does not depend on this subpackage.
"""
